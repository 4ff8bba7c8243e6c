"""The eight dashboard reports for one product, over shared inputs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.operators import catalog as cat
from prodlens.operators import categories as catg
from prodlens.operators import reports as rep
from prodlens.operators import totals as tot

REPORTS = ["top_reviews_best", "top_reviews_worst", "better_selling_similar", "daily_rating",
           "best_sellers_per_group", "most_helpful_products", "most_helpful_categories",
           "top_reviewers_per_group"]


def dashboard(products: DataFrame, reviews: DataFrame, similar_raw: DataFrame, category_paths: DataFrame,
              totals: DataFrame, asin: str = rep.DEFAULT_ASIN) -> dict[str, DataFrame]:
    """All eight result sets, lazily, with their default parameters.

    The grouped reports read ``totals`` (:func:`prodlens.operators.totals.review_totals`), so the reviews are
    grouped once for all of them; those of one product read its reviews.
    """
    catalog = cat.catalog_products(products)
    links = cat.resolve_similar(similar_raw, products)
    helpful = tot.product_sums(totals, "helpful")
    return {
        "top_reviews_best": rep.top_reviews_best(reviews, asin),
        "top_reviews_worst": rep.top_reviews_worst(reviews, asin),
        "better_selling_similar": rep.better_selling_similar(links, catalog, asin),
        "daily_rating": rep.daily_rating(reviews, products, asin),
        "best_sellers_per_group": rep.best_sellers_per_group(catalog),
        "most_helpful_products": rep.rank_products(helpful, catalog),
        "most_helpful_categories": rep.rank_categories(
            helpful, catalog, catg.product_leaf_categories(category_paths), catg.category_dimension(category_paths)),
        "top_reviewers_per_group": rep.rank_reviewers(totals, catalog),
    }


def deliver(results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report to its own folder; returns one row per report with the rows written."""
    parts = []
    for name, df in results.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        parts.append(df.sparkSession.read.schema(df.schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, parts)
