"""Access to corpus tables and helpers that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.session import fresh_path

#: A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

ARROW_RECORDS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder; its schema is the files' own."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def small_batches(spark: SparkSession, records: int = 500) -> None:
    """Bound what one Arrow batch of whole texts holds in a Python worker."""
    spark.conf.set(ARROW_RECORDS, str(records))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def carry(docs: DataFrame, *used: str) -> DataFrame:
    """``used`` columns under their names and all others inside one column, ``rest``.

    An operator can then add columns of its own without meeting a name that the
    input already has.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias("_")).alias("rest"))


def uncarry(df: DataFrame, like: DataFrame, *used: str) -> DataFrame:
    """Undo :func:`carry`: exactly the columns of ``like``, in their order."""
    return df.select(*[F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in like.columns])


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` with a ``doc_id`` that is neither null nor repeated, and what it stands for.

    Mostly the ids are so already, and there is no second table.  Otherwise the rows are written
    with new numbers in the order of their ids, null last, and the table lists ``number, named``.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times")).where("doc_id IS NULL OR times > 1")
    if unclear.isEmpty():
        return docs, None
    rows = docs.withColumn("named", F.col("doc_id")).orderBy(F.col("doc_id").asc_nulls_last())
    rows = stored(rows.withColumn("doc_id", F.monotonically_increasing_id()), "numbered_rows")
    return rows.drop("named"), rows.select(F.col("doc_id").alias("number"), "named")


def with_given_ids(found: DataFrame, names: DataFrame | None, *columns: str) -> DataFrame:
    """Undo :func:`with_own_ids` in ``columns`` of a result."""
    order = found.columns
    for c in columns if names is not None else ():
        found = found.join(names, F.col(c) == F.col("number")).drop(c, "number").withColumnRenamed("named", c)
    return found.select(order)


def whole_text(text: str | Column = "text") -> Column:
    """The text, a null one as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
