"""The dashboard reports and the three catalog views.

Reviews are pre-aggregated on (product, ...) before they meet the product table,
so a product holding a large share of all reviews reaches the join as a handful
of rows; top-k per group uses ``row_number`` under a limit, which Spark plans as
a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.ordering import asc, desc
from prodlens.operators.catalog import CATALOG_CTE_SQL, RESOLVE_SIMILAR_SQL
from prodlens.operators.categories import PRODUCT_LEAF_CATEGORIES_SQL, CATEGORY_DIMENSION_SQL

DEFAULT_ASIN = "0012345679"


def _top_reviews(reviews: DataFrame, asin: str, k: int, metric: str, best: bool) -> DataFrame:
    rating_key = desc("rating") if best else asc("rating")
    return (reviews.where(F.col("product") == F.lit(asin))
            .select("review_id", metric, "rating")
            .orderBy(rating_key, desc(metric), asc("review_id"))
            .limit(k))


def top_reviews_best(reviews: DataFrame, asin: str = DEFAULT_ASIN, k: int = 5,
                     metric: str = "helpful") -> DataFrame:
    """A product's k highest-rated reviews, most helpful (or most voted) first within a rating."""
    return _top_reviews(reviews, asin, k, metric, best=True)


def top_reviews_worst(reviews: DataFrame, asin: str = DEFAULT_ASIN, k: int = 5,
                      metric: str = "helpful") -> DataFrame:
    """A product's k lowest-rated reviews, most helpful (or most voted) first within a rating."""
    return _top_reviews(reviews, asin, k, metric, best=False)


def top_reviews_sql(best: bool, metric: str, asin: str = DEFAULT_ASIN, k: int = 5) -> str:
    rating = "rating DESC NULLS FIRST" if best else "rating ASC NULLS LAST"
    return (f"SELECT review_id, {metric}, rating FROM reviews WHERE product = '{asin}' "
            f"ORDER BY {rating}, {metric} DESC NULLS FIRST, review_id ASC NULLS LAST LIMIT {k}")


TOP_REVIEWS_BEST_SQL = top_reviews_sql(True, "helpful")
TOP_REVIEWS_WORST_SQL = top_reviews_sql(False, "helpful")
TOP_REVIEWS_BEST_VOTES_SQL = top_reviews_sql(True, "votes")
TOP_REVIEWS_WORST_VOTES_SQL = top_reviews_sql(False, "votes")


def better_selling_similar(similar_products: DataFrame, catalog: DataFrame,
                           asin: str = DEFAULT_ASIN) -> DataFrame:
    """Resolved links of one product whose target has a strictly lower sales rank.

    NULL ranks never qualify; 0 and -1 are numbers and outsell any positive rank.
    """
    source = (catalog.where(F.col("asin") == F.lit(asin))
              .select(F.col("asin").alias("product_asin"), F.col("sales_rank").alias("own_rank")))
    targets = catalog.select(F.col("asin").alias("similar_asin"), F.col("sales_rank").alias("target_rank"))
    links = similar_products.where(F.col("product_asin") == F.lit(asin))
    return (links.join(source, "product_asin")
            .join(targets, "similar_asin")
            .where(F.col("target_rank") < F.col("own_rank"))
            .select("product_asin", "similar_asin"))


BETTER_SELLING_SIMILAR_SQL = f"""
WITH {CATALOG_CTE_SQL}, links AS ({RESOLVE_SIMILAR_SQL})
SELECT l.product_asin, l.similar_asin FROM links l
JOIN catalog p ON p.asin = l.product_asin JOIN catalog s ON s.asin = l.similar_asin
WHERE l.product_asin = '{DEFAULT_ASIN}' AND s.sales_rank < p.sales_rank"""


def better_selling_similar_all(similar_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every resolved link whose target outsells its catalog source, with both ranks."""
    ranks = catalog.select("asin", "sales_rank")
    return (similar_products
            .join(ranks.select(F.col("asin").alias("product_asin"), F.col("sales_rank").alias("product_rank")),
                  "product_asin")
            .join(ranks.select(F.col("asin").alias("similar_asin"), F.col("sales_rank").alias("similar_rank")),
                  "similar_asin")
            .where(F.col("similar_rank") < F.col("product_rank"))
            .select("product_asin", "similar_asin", "product_rank", "similar_rank"))


BETTER_SELLING_SIMILAR_ALL_SQL = f"""
WITH {CATALOG_CTE_SQL}, links AS ({RESOLVE_SIMILAR_SQL})
SELECT l.product_asin, l.similar_asin, p.sales_rank AS product_rank, s.sales_rank AS similar_rank FROM links l
JOIN catalog p ON p.asin = l.product_asin JOIN catalog s ON s.asin = l.similar_asin
WHERE s.sales_rank < p.sales_rank"""


def daily_rating(reviews: DataFrame, products: DataFrame, asin: str = DEFAULT_ASIN) -> DataFrame:
    """Mean rating per review day of one listed product, in date order (not cumulative)."""
    listed = products.where(F.col("asin") == F.lit(asin)).select(F.col("asin").alias("product")).limit(1)
    return (reviews.where(F.col("product") == F.lit(asin))
            .join(listed, "product", "left_semi")
            .groupBy("review_date").agg(F.avg("rating").alias("avg_rating"))
            .orderBy(asc("review_date")))


DAILY_RATING_SQL = f"""
SELECT review_date, avg(rating) AS avg_rating FROM reviews
WHERE product = '{DEFAULT_ASIN}' AND '{DEFAULT_ASIN}' IN (SELECT asin FROM products)
GROUP BY review_date ORDER BY review_date NULLS LAST"""


def best_sellers_per_group(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest positive sales ranks in each product group, ties broken by asin."""
    w = Window.partitionBy("product_group").orderBy(asc("sales_rank"), asc("asin"))
    return (catalog.where(F.col("sales_rank") > 0)
            .select("product_group", "asin", "title", "sales_rank", F.row_number().over(w).alias("position"))
            .where(F.col("position") <= k)
            .select("product_group", "position", "asin", "title", "sales_rank"))


BEST_SELLERS_PER_GROUP_SQL = f"""
WITH {CATALOG_CTE_SQL}, ranked AS (
  SELECT product_group, asin, title, sales_rank,
         CAST(row_number() OVER (PARTITION BY product_group ORDER BY sales_rank, asin) AS INTEGER) AS position
  FROM catalog WHERE sales_rank > 0)
SELECT product_group, position, asin, title, sales_rank FROM ranked WHERE position <= 10"""


def product_metric_sums(reviews: DataFrame, metric: str) -> DataFrame:
    """Per reviewed product: review rows, and the sum and count of non-NULL ``metric``."""
    return reviews.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(metric).cast("bigint").alias("metric_sum"),
        F.count(metric).alias("metric_n"))


def most_helpful_products(reviews: DataFrame, catalog: DataFrame, k: int = 10,
                          metric: str = "helpful") -> DataFrame:
    """The k catalog products with the highest mean ``metric`` per review.

    Reviews are summed per product first, so the join sees one row per product.
    """
    return rank_products(product_metric_sums(reviews, metric), catalog, k, metric)


def rank_products(sums: DataFrame, catalog: DataFrame, k: int = 10, metric: str = "helpful") -> DataFrame:
    """The same from each product's ``metric_sum`` and ``metric_n``."""
    out = f"avg_{metric}"
    return (sums.join(catalog.select(F.col("asin").alias("product"), "title"), "product")
            .select(F.col("product").alias("asin"), "title",
                    (F.col("metric_sum") / F.col("metric_n")).cast("double").alias(out))
            .orderBy(desc(out), asc("asin"))
            .limit(k))


def most_helpful_products_sql(metric: str, k: int = 10) -> str:
    return f"""
WITH {CATALOG_CTE_SQL}
SELECT c.asin, c.title, avg(r.{metric}) AS avg_{metric} FROM reviews r JOIN catalog c ON c.asin = r.product
GROUP BY c.asin, c.title ORDER BY avg_{metric} DESC NULLS FIRST, c.asin LIMIT {k}"""


MOST_HELPFUL_PRODUCTS_SQL = most_helpful_products_sql("helpful")
MOST_HELPFUL_PRODUCTS_VOTES_SQL = most_helpful_products_sql("votes")


def most_helpful_categories(reviews: DataFrame, catalog: DataFrame, leaf_categories: DataFrame,
                            names: DataFrame, k: int = 5, metric: str = "helpful") -> DataFrame:
    """The k leaf categories with the highest mean ``metric``, pooled over their reviews.

    A review counts once in every leaf of its product.  Per-product sums meet the
    links, and the leaf mean is the ratio of summed sums to summed counts, never a
    mean of product means.
    """
    return rank_categories(product_metric_sums(reviews, metric), catalog, leaf_categories, names, k, metric)


def rank_categories(sums: DataFrame, catalog: DataFrame, leaf_categories: DataFrame, names: DataFrame, k: int = 5,
                    metric: str = "helpful") -> DataFrame:
    """The same from each product's ``metric_sum`` and ``metric_n``."""
    out = f"avg_{metric}"
    sums = sums.withColumnRenamed("product", "asin")
    links = leaf_categories.join(catalog.select("asin"), "asin", "left_semi")
    per_leaf = (links.join(sums, "asin")
                .groupBy("leaf_category")
                .agg(F.sum("metric_sum").alias("s"), F.sum("metric_n").alias("n")))
    return (per_leaf.join(names.withColumnRenamed("category_id", "leaf_category"), "leaf_category", "left")
            .select(F.col("leaf_category").alias("category_id"), "title",
                    (F.col("s") / F.col("n")).cast("double").alias(out))
            .orderBy(desc(out), asc("category_id"))
            .limit(k))


def most_helpful_categories_sql(metric: str, k: int = 5) -> str:
    return f"""
WITH {CATALOG_CTE_SQL}, links AS ({PRODUCT_LEAF_CATEGORIES_SQL}), names AS ({CATEGORY_DIMENSION_SQL})
SELECT l.leaf_category AS category_id, any_value(n.title) AS title, avg(r.{metric}) AS avg_{metric}
FROM links l JOIN catalog c ON c.asin = l.asin JOIN reviews r ON r.product = l.asin
LEFT JOIN names n ON n.category_id = l.leaf_category
GROUP BY l.leaf_category ORDER BY avg_{metric} DESC NULLS FIRST, category_id LIMIT {k}"""


MOST_HELPFUL_CATEGORIES_SQL = most_helpful_categories_sql("helpful")
MOST_HELPFUL_CATEGORIES_VOTES_SQL = most_helpful_categories_sql("votes")


def top_reviewers_per_group(reviews: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most review rows in each product group (ties by customer_id)."""
    return rank_reviewers(reviews.groupBy("product", "customer_id").agg(F.count(F.lit(1)).alias("review_count")), catalog, k)


def rank_reviewers(per_product: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The same from each customer's ``review_count`` per product."""
    groups = catalog.select(F.col("asin").alias("product"), "product_group")
    counts = (per_product.select("product", "customer_id", F.col("review_count").alias("n")).join(groups, "product")
              .groupBy("product_group", "customer_id").agg(F.sum("n").alias("review_count")))
    w = Window.partitionBy("product_group").orderBy(desc("review_count"), asc("customer_id"))
    return (counts.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= k)
            .select("product_group", "customer_id", "review_count"))


TOP_REVIEWERS_PER_GROUP_SQL = f"""
WITH {CATALOG_CTE_SQL}, counts AS (
  SELECT c.product_group, r.customer_id, count(*) AS review_count
  FROM reviews r JOIN catalog c ON c.asin = r.product GROUP BY c.product_group, r.customer_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_group ORDER BY review_count DESC, customer_id) AS rn FROM counts)
SELECT product_group, customer_id, review_count FROM ranked WHERE rn <= 10"""


RATING_COUNT_SQL = """
SELECT product, count(*) AS total_reviews, avg(rating) AS avg_rating FROM reviews GROUP BY product"""


def rating_count(reviews: DataFrame) -> DataFrame:
    """Loaded reviews and mean rating per reviewed product, listed or not."""
    return reviews.groupBy("product").agg(F.count(F.lit(1)).alias("total_reviews"),
                                          F.avg("rating").alias("avg_rating"))
