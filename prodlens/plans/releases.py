"""Whole catalog releases: each delivery becomes visible with all its tables at once.

A release is loaded into a folder of its own (:func:`prodlens.plans.ingest.write_catalog`, with quarantine and
findings beside the tables) and published when all of it is there.  Readers who name no release get the
last one.  A load stopped at any table leaves the earlier release as it was, and running it again completes it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens import schemas
from prodlens.operators.deliveries import row_changes
from prodlens.plans.ingest import Catalog, read_catalog, write_catalog
from prodlens.plans.versions import Versions

CHANGES = "release int, table_name string, row_count bigint, rows_added bigint, rows_removed bigint"


def open_release(spark: SparkSession, root: str, release: int | None = None) -> Catalog:
    """The tables of one release, all from the same delivery; the last one published by default."""
    folder = Versions(spark, root).folder(release)
    if folder is None:
        raise ValueError(f"no release is published in {root}")
    return read_catalog(spark, folder)


def publish(spark: SparkSession, meta_lines: DataFrame, root: str, delivery: str, strict: bool = False) -> int:
    """Load a delivery and publish it as the next release; returns its number.

    A delivery that is already published is not loaded again.
    """
    releases = Versions(spark, root)
    before = releases.folder()

    def write(folder: str, release: int) -> None:
        tables = write_catalog(spark, meta_lines, folder, strict).tables()
        old = read_catalog(spark, before).tables() if before else {
            name: spark.createDataFrame([], schemas.CATALOG_TABLES[name]) for name in tables}
        changes = [row_changes(old[name], df, "review_id").select(F.lit(release).alias("release"), F.lit(name).alias("table_name"), "*")
                   for name, df in tables.items()]
        reduce(DataFrame.unionByName, changes).write.mode("overwrite").parquet(os.path.join(folder, "_changes"))

    return releases.add(delivery, write)


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per release and table: its rows, and how many came and went since the release before."""
    releases = Versions(spark, root)
    numbers = [number for number, _ in releases.published()]
    if not numbers:
        return spark.createDataFrame([], f"{CHANGES}, is_current boolean")
    return spark.read.schema(CHANGES).parquet(*[os.path.join(releases.folder(n), "_changes") for n in numbers]) \
        .withColumn("is_current", F.col("release") == numbers[-1])
