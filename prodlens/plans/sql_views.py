"""Register the catalog and its views by name and answer parameterised SQL.

Parameters are bound as values (named markers), never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodlens.operators import catalog as cat
from prodlens.operators import categories as catg
from prodlens.operators import reports as rep

GROUP_OVERVIEW_SQL = """
SELECT p.asin, p.title, p.sales_rank,
       coalesce(r.total_reviews, 0) AS total_reviews, r.avg_rating,
       coalesce(s.total_similar, 0) AS total_similar, coalesce(c.total_category, 0) AS total_category
FROM products p
LEFT JOIN rating_count r ON r.product = p.asin
LEFT JOIN similar_count s ON s.product_asin = p.asin
LEFT JOIN category_count c ON c.asin = p.asin
WHERE p.product_group = :product_group AND p.sales_rank > 0 AND p.sales_rank <= :max_rank
"""


def register_catalog(spark: SparkSession, products: DataFrame, reviews: DataFrame, similar_raw: DataFrame,
                     category_paths: DataFrame) -> list[str]:
    """Register tables and views under their catalog names; returns the names."""
    catalog = cat.catalog_products(products)
    links = cat.resolve_similar(similar_raw, products)
    leaves = catg.product_leaf_categories(category_paths)
    views = {
        "products": catalog,
        "reviews": reviews,
        "similar_raw": similar_raw,
        "similar_products": links,
        "categories_names": catg.category_dimension(category_paths),
        "categories_products": leaves,
        "categories_relations": catg.category_closure(category_paths),
        "similar_count": cat.similar_count(links),
        "category_count": catg.category_count(leaves),
        "rating_count": rep.rating_count(reviews),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def query(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL over the registered names with values bound to ``:name`` markers."""
    return spark.sql(text, args=params)
