"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words; each of its documents is expected
``target / source size`` times.  The expected copies are summed along the source,
one random offset is added, and a document is emitted once for every integer that the
running sum crosses in it.  Documents are ordered by size before the sum, so the words
taken stay within about one document of the target.  Of a few random offsets drawn for a
source, the one whose words come nearest the target is used, which matters for small sources.

The running sum is never taken over a whole source in one task: a source is cut into
blocks by size class and a hash of the id, documents are numbered inside their block,
and a table of block counts, whose length is bounded, supplies each block's start.

Size is the number of words.  Null or empty texts have size 0 and are sampled like
others; null sources form one source, which sorts last.  Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.tables import WORD, carry, read_corpus, stored, uncarry, whole_text, with_given_ids, with_own_ids

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SLOTS = 64
OFFSETS = 16


def word_count() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``: one row per source.

    The weights repeat along the sources in code point order.  A target stops at
    ``most_copies`` times its source's size and the excess is shared again by weight.
    That fills sources in order of size per weight: a source is full if its limit is
    below what its weight would get of all that the fuller ones before it leave.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    s = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    s = s.select(
        "*", F.sum("source_size").over(every).alias("all_words"),
        F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("filled"),
        F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)).alias("weight_left"),
    ).withColumn("full", F.col("most") * F.col("weight_left") <= F.col("weight") * (F.col("all_words") - F.col("filled")))
    left = F.col("all_words") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / open_weight)
    return s.select("source", "source_size", target.alias("target"))


def mixed(docs: DataFrame, weights: tuple = WEIGHTS, most_copies: int = MOST_COPIES,
          slots: int = SLOTS, seed: int = 0) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source`` and ``size``) and three more columns:
    ``source_size``, ``target`` and ``copies``, how often the mix holds the document."""
    docs = docs.withColumn("size_class", -F.round(F.log2(F.col("size") + 1) * 8).cast("int")) \
        .withColumn("slot", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slots)))
    blocks = docs.groupBy("source", "size_class", "slot").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("size_class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source", "size_class", "slot", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(1.0)
    starts = starts.select(F.col("source").alias("in_source"), F.col("size_class").alias("in_class"), F.col("slot").alias("in_slot"), "start")
    plan = starts.join(targets.withColumn("rate", rate), F.expr("in_source <=> source")).drop("source")
    place = Window.partitionBy("source", "size_class", "slot").orderBy("size", "doc_id")
    numbered = docs.withColumn("place", F.row_number().over(place)).join(
        plan, F.expr("source <=> in_source AND size_class = in_class AND slot = in_slot"))
    last = F.col("start") + F.col("place")

    def copies(offset: Column) -> Column:
        return F.floor(offset + last * F.col("rate")) - F.floor(offset + (last - 1) * F.col("rate"))

    steps = 1 << 20
    draws = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(n)), F.lit(steps)) / float(steps) for n in range(OFFSETS)]
    misses = numbered.groupBy("source").agg(F.least(*[
        F.struct(F.abs(F.sum(F.col("size") * copies(u)) - F.first("target")).alias("miss"), F.lit(n).alias("draw"))
        for n, u in enumerate(draws)])["draw"].alias("draw")).withColumn("offset", F.element_at(F.array(*draws), F.col("draw") + 1))
    chosen = misses.select(F.col("source").alias("of_source"), "offset")
    return numbered.join(chosen, F.expr("source <=> of_source")).withColumn("copies", copies(F.col("offset"))).drop(
        "size_class", "slot", "place", "in_source", "in_class", "in_slot", "start", "rate", "offset", "of_source")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as the sampling emits it.

    The sampling sees sizes only; texts are read once for their words and move once, to meet their copies.
    """
    rows, names = with_own_ids(carry(docs, "doc_id", "text", "source"))
    sizes = stored(rows.select("doc_id", "source", word_count().alias("size")), "document_sizes")
    copies = mixed(sizes, **options).where("copies > 0").select("doc_id", F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copies"))
    emitted = rows.join(copies, "doc_id").withColumn("copy", F.explode("copies"))
    return uncarry(with_given_ids(emitted, names, "doc_id"), docs, "doc_id", "text", "source")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
