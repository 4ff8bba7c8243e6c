"""Upsert a new dump delivery into an existing catalog.

Delivered products replace same-key rows whole; the reviews of delivered
products are replaced by the delivery's reviews.  Review ids of delivered rows
follow the largest id of the reviews that are kept, so merging the same
delivery again gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.operators import catalog as cat
from prodlens.operators import dump as dp
from prodlens.plans.ingest import first_record_per_key


def merge_products(catalog: DataFrame, delivered: DataFrame) -> DataFrame:
    """Catalog rows whose key was not delivered, plus every delivered row."""
    kept = catalog.join(delivered.select("asin"), "asin", "left_anti")
    return kept.select(*cat.PRODUCT_COLUMNS).unionByName(delivered.select(*cat.PRODUCT_COLUMNS))


def merge_reviews(reviews: DataFrame, delivered_products: DataFrame, delivered_reviews: DataFrame) -> DataFrame:
    """Reviews of products not delivered, plus the delivery's reviews under new ids.

    The id offset is a scalar subquery over the kept reviews, not a join.
    """
    kept = reviews.join(delivered_products.select(F.col("asin").alias("product")), "product", "left_anti")
    offset = kept.select(F.coalesce(F.max("review_id") + 1, F.lit(0))).scalar()
    fresh = delivered_reviews.withColumn("review_id", F.col("review_id") + offset)
    cols = ["review_id", "product", "review_date", "customer_id", "rating", "votes", "helpful"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def merge_delivery(products: DataFrame, reviews: DataFrame, meta_lines: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Merged products (lazy); with ``out_dir``, also writes products, reviews and quarantine.

    Each output goes to its own folder by overwrite, so a rerun after a stop part
    way leaves the same result.
    """
    parsed = dp.ParsedDump(meta_lines)
    if out_dir is not None:
        parsed = parsed.stored()
    delivered = first_record_per_key(parsed.products_in_order())
    merged = merge_products(cat.catalog_products(products), delivered)
    if out_dir is not None:
        parsed.malformed_records().write.mode("overwrite").parquet(os.path.join(out_dir, "_quarantine"))
        merged.write.mode("overwrite").parquet(os.path.join(out_dir, "products"))
        merge_reviews(reviews, delivered, parsed.reviews()).write.mode("overwrite").parquet(os.path.join(out_dir, "reviews"))
    return merged
