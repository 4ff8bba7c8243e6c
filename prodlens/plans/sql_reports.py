"""The eight dashboard reports as SQL table functions with parameters.

After :func:`register_reports` a report is part of any SQL text, alone, joined to tables, or
called once per row of another (``LATERAL``):

    SELECT * FROM top_reviews_best('0012345679', 5)
    SELECT b.asin, r.* FROM best_sellers_per_group(10) b, LATERAL top_reviews_worst(b.asin, 1) r

A call returns the rows and columns that the report of the same name gives.  Spark plans a call per row as
one join.  Arguments are values; they are never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodlens.plans import sql_views

_TOP_REVIEWS = """
    SELECT review_id, helpful, rating
    FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY {rating}, helpful DESC NULLS FIRST, review_id) AS place
          FROM reviews WHERE product = of_asin)
    WHERE place <= most"""

# Per report: its parameters, the columns it returns, and its query over the catalog's views.
REPORTS = {
    "top_reviews_best": ("of_asin STRING, most INT DEFAULT 5", "review_id BIGINT, helpful INT, rating INT",
                         _TOP_REVIEWS.format(rating="rating DESC NULLS FIRST")),
    "top_reviews_worst": ("of_asin STRING, most INT DEFAULT 5", "review_id BIGINT, helpful INT, rating INT",
                          _TOP_REVIEWS.format(rating="rating ASC NULLS LAST")),
    "better_selling_similar": ("of_asin STRING", "product_asin STRING, similar_asin STRING", """
    SELECT l.product_asin, l.similar_asin
    FROM similar_products l JOIN products p ON p.asin = l.product_asin JOIN products s ON s.asin = l.similar_asin
    WHERE l.product_asin = of_asin AND s.sales_rank < p.sales_rank"""),
    "daily_rating": ("of_asin STRING", "review_date DATE, avg_rating DOUBLE", """
    SELECT r.review_date, avg(r.rating) AS avg_rating
    FROM reviews r JOIN products p ON p.asin = r.product WHERE r.product = of_asin GROUP BY r.review_date"""),
    "best_sellers_per_group": ("most INT DEFAULT 10", "product_group STRING, position INT, asin STRING, title STRING, sales_rank INT", """
    SELECT product_group, position, asin, title, sales_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY product_group ORDER BY sales_rank, asin) AS position
          FROM products WHERE sales_rank > 0)
    WHERE position <= most"""),
    "most_helpful_products": ("most INT DEFAULT 10", "asin STRING, title STRING, avg_helpful DOUBLE", """
    SELECT asin, title, avg_helpful
    FROM (SELECT p.asin, p.title, r.avg_helpful, row_number() OVER (ORDER BY r.avg_helpful DESC NULLS FIRST, p.asin) AS place
          FROM (SELECT product, avg(helpful) AS avg_helpful FROM reviews GROUP BY product) r JOIN products p ON p.asin = r.product)
    WHERE place <= most"""),
    "most_helpful_categories": ("most INT DEFAULT 5", "category_id STRING, title STRING, avg_helpful DOUBLE", """
    SELECT category_id, title, avg_helpful
    FROM (SELECT c.category_id, n.title, c.avg_helpful, row_number() OVER (ORDER BY c.avg_helpful DESC NULLS FIRST, c.category_id) AS place
          FROM (SELECT l.leaf_category AS category_id, try_divide(sum(r.total), sum(r.number)) AS avg_helpful
                FROM (SELECT product, sum(helpful) AS total, count(helpful) AS number FROM reviews GROUP BY product) r
                JOIN products p ON p.asin = r.product JOIN categories_products l ON l.asin = p.asin GROUP BY l.leaf_category) c
          LEFT JOIN categories_names n ON n.category_id = c.category_id)
    WHERE place <= most"""),
    "top_reviewers_per_group": ("most INT DEFAULT 10", "product_group STRING, customer_id STRING, review_count BIGINT", """
    SELECT product_group, customer_id, review_count
    FROM (SELECT *, row_number() OVER (PARTITION BY product_group ORDER BY review_count DESC, customer_id) AS place
          FROM (SELECT p.product_group, r.customer_id, sum(r.number) AS review_count
                FROM (SELECT product, customer_id, count(*) AS number FROM reviews GROUP BY product, customer_id) r
                JOIN products p ON p.asin = r.product GROUP BY p.product_group, r.customer_id))
    WHERE place <= most"""),
}

BEST_REVIEWS_OF_BEST_SELLERS_SQL = """
SELECT b.product_group, b.position, b.asin, b.title, b.sales_rank,
       row_number() OVER (PARTITION BY b.asin ORDER BY r.rating DESC NULLS FIRST, r.helpful DESC NULLS FIRST, r.review_id) AS review_position,
       r.review_id, r.rating, r.helpful
FROM best_sellers_per_group(:sellers) b, LATERAL top_reviews_best(b.asin, :reviews) r"""


def register_reports(spark: SparkSession, products: DataFrame, reviews: DataFrame, similar_raw: DataFrame,
                     category_paths: DataFrame) -> list[str]:
    """Register the catalog's views and the reports over them for this session; returns the reports' names."""
    sql_views.register_catalog(spark, products, reviews, similar_raw, category_paths)
    for name, (parameters, columns, query) in REPORTS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE ({columns}) RETURN {query}")
    return list(REPORTS)
