"""Source divergence audit: how far the vocabularies of a language's sources lie apart.

Terms are runs of ASCII letters and characters beyond ASCII, with A-Z as a-z.  Each language keeps the terms
that enough of its documents use.  Every source then has a smoothed share of each kept term, in
billionths, and two sources differ by the sum of the differences of their shares over all kept terms.

Most terms are missing in most sources, where the share is the source's floor.  So two sources first
differ by their floors times the number of terms, and only terms they have correct that.  The corrections
come from a frequent-pattern tree: a term is a path through the sources that have it, in order, each
with its share; equal beginnings of paths are one node that counts its terms.  Every node is set
against each of its ancestors once, for all its terms together.  A task builds one tree per
batch, and the corrections of all trees add up.

A null lang or source is read as an empty one; a null text has no terms.  Ids play no part, and a repeated row
counts each time.  The sources of a language are listed on the driver; the result holds a row for every two of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.tables import read_corpus, stored

LEAST_DOCUMENTS = 30
MOST_TERMS = 50
#: Each byte as a term has it: A-Z lower-cased, everything but letters blank.
AS_TERMS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
HELD_AT_ONCE = 500_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source."""
    times, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in times.items():
            size, used = len(found), documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(found), pa.binary()),
                 pa.array(list(found.values()), pa.int64()), pa.array([used[t] for t in found], pa.int64())],
                ["lang", "source", "term", "times", "documents"])
        times.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            terms = text.as_py().translate(AS_TERMS).split()
            times[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, times.values())) > HELD_AT_ONCE:
            yield from rows()
    yield from rows()


def share(times: str, terms_of: str) -> Column:
    """A smoothed share in billionths: ``times`` of a term against all of ``terms_of``, in exact arithmetic."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10, 0)) * ({times} + 5)) div nullif({terms_of}, 0)")


def _levels(lengths: np.ndarray, numbers: np.ndarray, shares: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The tree of a batch of paths, a level at a time: source, share, number of terms and parent of each node."""
    begins = np.cumsum(lengths) - lengths
    path, parent, levels = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), []
    for depth in range(lengths.max(initial=0)):
        longer = lengths[path] > depth
        path, parent = path[longer], parent[longer]
        source, value = numbers[begins[path] + depth], shares[begins[path] + depth]
        order = np.lexsort((value, source, parent))
        new = np.ones(len(order), bool)
        new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (parent, source, value)], axis=0)
        first = order[new]
        levels.append((source[first], value[first], np.diff(np.append(np.flatnonzero(new), len(order))), parent[first]))
        parent[order] = np.cumsum(new) - 1
    return levels


def _corrections(floors: np.ndarray, languages: np.ndarray):
    """What the terms of a batch change in the difference of every two sources, given each source's floor and language."""
    def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.abs(a - b)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch.column("path")
            flat = path.flatten()
            levels = _levels(path.value_lengths().to_numpy(), *(flat.field(c).to_numpy() for c in ("number", "share")))
            pairs, changes = [], []
            for depth, (source, value, terms, parent) in enumerate(levels):
                # Both sources have the term: the node against each ancestor.
                for other, others_value, _, above in reversed(levels[:depth]):
                    one, two = other[parent], others_value[parent]
                    change = distance(value, two) - distance(value, floors[one]) - distance(floors[source], two) + distance(floors[source], floors[one])
                    pairs.append(one * len(floors) + source)
                    changes.append(terms * change)
                    parent = above[parent]
            # One source has the term: its shares against the floors of all others, by sums over the sorted shares.
            source, value, terms = (np.concatenate([level[i] for level in levels]) for i in range(3)) if levels else np.zeros((3, 0), np.int64)
            order = np.lexsort((value, source))
            source, value, terms = source[order], value[order], terms[order]
            for own in np.unique(source):
                here = slice(*np.searchsorted(source, [own, own + 1]))
                others = np.flatnonzero((languages == languages[own]) & (np.arange(len(floors)) != own))
                number, total = (np.concatenate([[0], np.cumsum(x)]) for x in (terms[here], terms[here] * value[here]))
                at, floor = np.searchsorted(value[here], floors[others]), floors[others]
                apart = floor * number[at] - total[at] + total[-1] - total[at] - floor * (number[-1] - number[at])
                pairs.append(np.minimum(own, others) * len(floors) + np.maximum(own, others))
                changes.append(apart - number[-1] * distance(floors[own], floor))
            pair, which = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]), return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, which, np.concatenate([np.zeros(0, np.int64), *changes]))
            one, two = np.divmod(pair, len(floors))
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(total)], ["one", "two", "change"])
    return rows


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank`` of two parts, ranked from the highest value.

    ``pair``: every other source of the language, and how far it lies from this one.  ``term``: the
    ``most_terms`` terms whose share in the source exceeds that in the whole language most.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term binary, times bigint, documents bigint") \
        .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("in_lang"),
                                                     F.collect_list(F.struct("source", "times")).alias("sources"))
                  .where(F.col("documents") >= least_documents).drop("documents"), "kept_terms")

    sizes = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("times").alias("size"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_size"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "terms", "lang_size")]
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left") \
        .select("lang", "source", *zero).selectExpr("lang", "source", "terms", "size + 5 * terms AS base", "lang_size + 5 * terms AS lang_base") \
        .withColumn("floor", F.coalesce(share("0", "base"), F.lit(0))).orderBy("lang", "source").collect()
    schema = "lang string, source string, terms bigint, base bigint, lang_base bigint, floor bigint, number bigint"
    listed = spark.createDataFrame([(*g, i) for i, g in enumerate(groups)], schema)
    floors = np.array([g.floor for g in groups], np.int64)
    _, language = np.unique(np.array([g.lang for g in groups], object), return_inverse=True) if groups else (None, np.zeros(0, np.int64))

    shares = kept.select("lang", "term", "in_lang", F.inline("sources")).join(listed, ["lang", "source"]) \
        .select("lang", "source", "term", "number", share("times", "base").alias("share"), share("in_lang", "lang_base").alias("in_lang"))
    terms = shares.where("share > in_lang").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                                   (F.col("share") - F.col("in_lang")).alias("value"))

    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "share"))).alias("path")).select("path")
    changes = paths.mapInArrow(_corrections(floors, language), "one bigint, two bigint, change bigint") \
        .groupBy("one", "two").agg(F.sum("change").alias("change"))
    other = listed.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("floor").alias("other_floor"))
    pairs = listed.join(other, "lang").where("number <> other") \
        .withColumns({"one": F.least("number", "other"), "two": F.greatest("number", "other")}).join(changes, ["one", "two"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                (F.col("terms") * F.abs(F.col("floor") - F.col("other_floor")) + F.coalesce("change", F.lit(0))).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the sources of the ``documents`` table."""
    return source_divergence(read_corpus(spark, tables_dir, "documents"))
