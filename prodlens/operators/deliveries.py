"""Compare successive deliveries of the catalog and keep every version of a product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.operators.dump import ParsedDump

VALUES = ["id", "title", "product_group", "sales_rank", "review_number"]
COMPARED = ["title", "product_group", "sales_rank", "review_number"]


def review_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per asin, review rows without a partner in the other delivery.

    Rows are partners if product, day, customer and rating are equal; votes may have
    grown.  Both sides are counted per such key, so nothing is joined.
    """
    key = ["product", "review_date", "customer_id", "rating"]
    both = old.select(*key, F.lit(-1).alias("n")).unionByName(new.select(*key, F.lit(1).alias("n")))
    surplus = both.groupBy(*key).agg(F.sum("n").alias("n"))
    return surplus.groupBy(F.col("product").alias("asin")).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("reviews_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("reviews_removed"))


def delivery_changes(old: ParsedDump, new: ParsedDump) -> DataFrame:
    """One row per asin of either delivery: added, withdrawn, changed or same."""
    def listed(parsed: ParsedDump, side: str) -> DataFrame:
        return parsed.products_in_order().groupBy("asin").agg(
            F.min_by(F.struct(*COMPARED), F.struct("file", "line_no")).alias(side))

    products = listed(old, "old").join(listed(new, "new"), "asin", "full")
    added, removed = (F.coalesce(c, F.lit(0)) for c in ("reviews_added", "reviews_removed"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn")
              .when(~F.col("old").eqNullSafe(F.col("new")) | (added + removed > 0), "changed").otherwise("same"))
    return products.join(review_changes(old.reviews(), new.reviews()), "asin", "left").select(
        "asin", change.alias("change"), F.col("old.sales_rank").alias("old_rank"), F.col("new.sales_rank").alias("new_rank"),
        added.alias("reviews_added"), removed.alias("reviews_removed"))


def version_history(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Every version of each product over ``sources``, (name, products) in order of arrival.

    Each source lists an asin at most once.  A listing is a new version if it is the first
    or differs from the one before; a source that does not list a product changes nothing.
    """
    listings = reduce(DataFrame.unionByName, [
        df.select("asin", F.lit(i).alias("arrival"), F.lit(name).alias("source"), F.struct(*VALUES).alias("v"))
        for i, (name, df) in enumerate(sources)])
    arrivals = Window.partitionBy("asin").orderBy("arrival")
    versions = listings.withColumn("before", F.lag("v").over(arrivals)).where(~F.col("v").eqNullSafe(F.col("before")))
    return versions.select(
        "asin", F.row_number().over(arrivals).alias("version"), "source", *[f"v.{c}" for c in VALUES],
        F.lead("arrival").over(arrivals).isNull().alias("is_current"))


def row_changes(old: DataFrame, new: DataFrame, *ignored: str) -> DataFrame:
    """One row: rows of ``new``, those without a match in ``old``, and those of ``old`` without a match in ``new``.

    Rows match when all columns but the ``ignored`` ones are equal, NULL equal to NULL; each matches at most
    one.  Equal rows are counted before they are shuffled.
    """
    columns = [c for c in new.columns if c not in ignored]
    both = new.select(*columns, F.lit(1).alias("_is_new")).unionByName(old.select(*columns, F.lit(0).alias("_is_new")))
    more = F.sum(2 * F.col("_is_new") - 1)
    counts = both.groupBy(*columns).agg(F.sum("_is_new").alias("_rows"), more.alias("_more"))

    def total(value: str | Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return counts.agg(total("_rows").alias("row_count"), total(F.greatest("_more", F.lit(0))).alias("rows_added"),
                      total(F.greatest(-F.col("_more"), F.lit(0))).alias("rows_removed"))
