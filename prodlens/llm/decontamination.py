"""Benchmark decontamination: find passages of test items in training documents and remove them.

Texts are compared by words: runs of ASCII letters, digits and characters beyond ASCII, with A-Z as
a-z.  Every run of ``width`` words of an item is a window, and an item with fewer words is one
window as a whole.  The windows form a hash set that travels to every task; a document is scanned
once, word by word, and looks up each of its own windows by four of the words.  A candidate counts
only if all words are equal.  The set is broadcast in blocks of ``MOST_WINDOWS`` windows, so its size is
bounded; each further block costs one more scan of the documents.

A null or empty text has no words and no hits.  Rows with a null or repeated ``doc_id`` are judged one by
one.  Items of one ``item_id`` count as one item; items without an id hit too, but are not listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.tables import carry, read_corpus, stored, uncarry, whole_text, with_given_ids, with_own_ids

WIDTH = 10
MOST_WINDOWS = 400_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), NO_WORD), "")


def item_windows(items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct windows of all items: ``words``, and the ``items`` that hold them."""
    texts = items.select("item_id", normal_words(whole_text()).alias("all")).where(F.size("all") > 0)
    size = F.least(F.lit(width), F.size("all"))
    windows = F.transform(F.sequence(F.lit(1), F.size("all") - size + 1), lambda at: F.slice("all", at, size))
    return texts.select("item_id", F.explode(windows).alias("words")).groupBy("words").agg(F.collect_set("item_id").alias("items"))


def _key(words: str, start: Column, size: Column) -> Column:
    """Hash of a window's size and four of its words."""
    places = (F.lit(0), F.floor(size / 3), F.floor(size * 2 / 3), size - 1)
    return F.xxhash64(size, *[F.get(words, (start + place).cast("int")) for place in places])


def item_passages(docs: DataFrame, items: DataFrame, width: int = WIDTH, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """One row per document: ``doc_id, n_words, spans, items``.

    ``spans`` lists the windows found as ``start`` and ``end`` in words, ``items`` the items they come from.
    """
    rows, names = with_own_ids(docs.select("doc_id", "text"))
    return with_given_ids(_passages(rows, items, width, most_windows), names, "doc_id")


def _passages(docs: DataFrame, items: DataFrame, width: int, most_windows: int) -> DataFrame:
    windows = stored(item_windows(items, width), "item_windows")
    number, sizes = windows.agg(F.count(F.lit(1)), F.collect_set(F.size("words"))).first()
    sizes = sorted(sizes) or [width]  # ``width`` sizes at most
    blocks = -(-number // most_windows) or 1
    size = F.size("words").cast("bigint")
    windows = windows.select(_key("words", F.lit(0), size).alias("key"), F.col("words").alias("window"), "items")

    # One row per word and window size; row 0 also speaks for the document.
    scan = docs.select("doc_id", normal_words(whole_text()).alias("words"))
    scan = scan.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") * len(sizes), F.lit(1)) - 1)).alias("row"))
    start, size = F.col("row"), F.lit(sizes[0])
    if len(sizes) > 1:
        start, size = F.floor(F.col("row") / len(sizes)).cast("int"), F.get(F.array(*map(F.lit, sizes)), F.col("row") % len(sizes))
    scan = scan.select("doc_id", "words", "row", start.alias("start"), size.cast("bigint").alias("size"))
    scan = scan.withColumn("key", _key("words", F.col("start"), F.col("size")))

    def found(block: int) -> DataFrame:
        some = windows.where(F.pmod("key", F.lit(blocks)) == block)
        hit = F.col("window").isNotNull() & (F.slice("words", F.col("start") + 1, F.col("size").cast("int")) == F.col("window"))
        span = F.struct("start", (F.col("start") + F.col("size")).cast("int").alias("end"))
        return scan.join(F.broadcast(some), "key", "left").select(
            "doc_id", F.when(F.col("row") == 0, F.size("words")).alias("n_words"), F.when(hit, span).alias("span"),
            F.when(hit, F.col("items")).alias("items")).where("n_words IS NOT NULL OR span IS NOT NULL")

    return reduce(DataFrame.unionByName, map(found, range(blocks))).groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def words_covered(spans: str) -> Column:
    """Number of words inside any of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda done: done["words"].cast("bigint"))


def decontaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, most_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages of ``items``, all columns kept.

    A document loses the words found, each with the separators before it; one that would lose more than
    ``most_share`` of its words goes as a whole.
    """
    rows, names = with_own_ids(carry(docs, "doc_id", "text"))
    hits = _passages(rows.select("doc_id", "text"), items, width, MOST_WINDOWS).where(F.size("spans") > 0) \
        .select("doc_id", "spans", (words_covered("spans") > F.col("n_words") * most_share).alias("goes"))
    # A text is its separators and words in turn, beginning and ending with a separator that may be empty.
    words, between = F.array_remove(F.split("text", NO_WORD), ""), F.split("text", LETTERS)
    lost = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("words") - 1), lost)
    text = F.concat(F.array_join(F.transform(stay, lambda i: F.concat(F.get("between", i), F.get("words", i))), ""), F.element_at("between", -1))
    found = rows.join(hits, "doc_id", "left").where("goes IS NULL OR NOT goes")
    clean = found.where("spans IS NULL").select("doc_id", "text", "rest")
    cut = found.where("spans IS NOT NULL").select("doc_id", "rest", "spans", words.alias("words"), between.alias("between")) \
        .select("doc_id", text.alias("text"), "rest")
    return uncarry(with_given_ids(clean.unionByName(cut), names, "doc_id"), docs, "doc_id", "text")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats items of the ``benchmark`` table, by windows of ten words."""
    found = item_passages(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    covered = words_covered("spans")
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (covered > 0).alias("contaminated"))
