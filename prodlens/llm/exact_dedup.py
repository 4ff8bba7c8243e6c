"""Exact deduplication by sorting contents.

Texts are range-partitioned between sampled splitters and sorted, so equal texts lie
next to each other and each is compared in full with its neighbour.  A text that a
large share of all documents repeats would land in one range; the sort key therefore
holds a salt taken from the document's id.  It starts with the text's beginning and a hash,
so that the sampled splitters, which pass through the driver, stay short.  Each run of equal text and salt elects
one survivor, and the few survivors of a text then meet in a second, small step.

Null texts count as empty, and empty texts equal each other.  Of equal texts the row
with the largest (or smallest) ``doc_id`` stays; a null id loses to any other, and of
fully repeated rows one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from prodlens.llm.tables import carry, read_corpus, uncarry, whole_text

SALTS = 32
BEGINNING = 64


def _runs(docs: DataFrame, salts: int) -> tuple[DataFrame, WindowSpec]:
    """Rows range-partitioned by content and salt, and the window of equal neighbours."""
    key = ["beginning", "content_hash", "salt"]
    rows = docs.withColumn("content", whole_text()).withColumns({
        "beginning": F.substring("content", 1, BEGINNING), "content_hash": F.xxhash64("content"),
        "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts))})
    return rows.repartitionByRange(*key), Window.partitionBy(*key, "content")


def _winner(largest: bool) -> Column:
    return F.col("doc_id").desc_nulls_last() if largest else F.col("doc_id").asc_nulls_last()


def duplicate_groups(docs: DataFrame, largest: bool = False, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays for this text.
    """
    wins = _winner(largest)
    rows, run = _runs(docs.select("doc_id", "text"), salts)
    rows = rows.select(
        "doc_id", "salt",
        F.row_number().over(run.orderBy(wins)).alias("place"),
        F.count(F.lit(1)).over(run).alias("run_size"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    same_text = Window.partitionBy("text_sha256")
    first = F.first("doc_id").over(same_text.orderBy(wins))
    groups = rows.where("place = 1").select(
        "text_sha256", "salt", first.alias("keep_id"),
        F.sum("run_size").over(same_text).alias("group_size"),
        (F.row_number().over(same_text.orderBy(wins)) == 1).alias("leads"),
    )
    return rows.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("place") == 1)).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame, largest: bool = False, salts: int = SALTS) -> DataFrame:
    """The documents that stay, with all their columns."""
    rows = carry(docs, "doc_id", "text")
    for salted in (salts, 1):
        rows, run = _runs(rows, salted)
        rows = rows.withColumn("place", F.row_number().over(run.orderBy(_winner(largest)))).where("place = 1")
    return uncarry(rows, docs, "doc_id", "text")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents; the largest id of each stays."""
    return duplicate_groups(read_corpus(spark, tables_dir, "documents"), largest=True)
