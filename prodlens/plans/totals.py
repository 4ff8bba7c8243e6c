"""Stored review totals that each delivery brings up to date, and reports that read them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from prodlens.operators import reports as rep
from prodlens.operators import totals as tot
from prodlens.operators.dump import ParsedDump
from prodlens.plans.versions import Versions

FIRST = "reviews"


class StoredTotals:
    """The totals under one folder: one version for the reviews they start from and one per delivery.

    An update that was stopped leaves the version before; run again, it completes.  A delivery already
    taken in is left out.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.versions = spark, Versions(spark, root)

    def current(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.versions.folder(), "totals"))

    def _add(self, name: str, totals: DataFrame, quarantine: DataFrame | None = None) -> None:
        def write(folder: str, _: int) -> None:
            if quarantine is not None:
                quarantine.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
            totals.write.mode("overwrite").parquet(os.path.join(folder, "totals"))
        self.versions.add(name, write)

    def start(self, reviews: DataFrame) -> None:
        """Count the reviews held before any delivery."""
        self._add(FIRST, tot.review_totals(reviews))

    def deliver(self, name: str, meta_lines: DataFrame) -> None:
        """Replace the reviews of every product the delivery has a valid record for."""
        parsed = ParsedDump(meta_lines).stored()
        self._add(name, tot.with_delivery(self.current(), parsed.products(), parsed.reviews()), parsed.malformed_records())

    def rating_count(self) -> DataFrame:
        return tot.rating_count(self.current())

    def most_helpful_products(self, catalog: DataFrame, k: int = 10, metric: str = "helpful") -> DataFrame:
        return rep.rank_products(tot.product_sums(self.current(), metric), catalog, k, metric)

    def top_reviewers_per_group(self, catalog: DataFrame, k: int = 10) -> DataFrame:
        return rep.rank_reviewers(self.current(), catalog, k)
