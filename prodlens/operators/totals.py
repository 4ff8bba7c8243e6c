"""Review totals per product and customer, from which the grouped reports follow without the reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["rating", "votes", "helpful"]
COLUMNS = ["product", "customer_id", "review_count", *[f"{m}_{part}" for m in MEASURES for part in ("count", "sum")]]


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per product and customer: review rows, and the number and sum of their ratings, votes and helpful votes."""
    return reviews.groupBy("product", "customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        *[c for m in MEASURES for c in (F.count(m).alias(f"{m}_count"), _sum(m).alias(f"{m}_sum"))]).select(*COLUMNS)


def with_delivery(totals: DataFrame, delivered: DataFrame, reviews: DataFrame) -> DataFrame:
    """``totals`` after a delivery: its ``reviews`` replace all those of the products ``delivered`` (column asin)."""
    kept = totals.join(delivered.select(F.col("asin").alias("product")).distinct(), "product", "left_anti")
    return kept.select(*COLUMNS).unionByName(review_totals(reviews))


def rating_count(totals: DataFrame) -> DataFrame:
    """Reviews and mean rating per product, as :func:`prodlens.operators.reports.rating_count` gives them."""
    return totals.groupBy("product").agg(F.sum("review_count").alias("total_reviews"),
                                         F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"))


def product_sums(totals: DataFrame, metric: str) -> DataFrame:
    """Per product the number of non-NULL values of ``metric`` and their sum, NULL if there are none."""
    number = F.sum(f"{metric}_count")
    return totals.groupBy("product").agg(F.when(number > 0, F.sum(f"{metric}_sum")).alias("metric_sum"), number.alias("metric_n"))
