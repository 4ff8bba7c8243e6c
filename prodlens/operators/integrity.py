"""Integrity checks that stand in for database constraints.

Each check returns the offending rows; a strict load fails when any check
returns a row.  All checks are aggregates or anti joins, never collects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions import category as cat
from prodlens.operators.categories import CATEGORY_NODES_SQL, LEAF_LINKS_SQL
from prodlens.schemas import KEY_MAX_CHARS
from prodlens.session import tasks_for


def _key_violations(df: DataFrame, relation: str, keys: list[str], rows: int | None) -> DataFrame:
    """Mostly every row has a key of its own, so a task holds as many groups as it gets rows; their number is bounded."""
    tasks = tasks_for(df.sparkSession, df.count() if rows is None else rows)
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.select(*keys).repartition(tasks, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | any_null)
            .select(F.lit(relation).alias("relation"), F.concat_ws("|", *parts).alias("key_text"),
                    "occurrences"))


def check_primary_keys(products: DataFrame, reviews: DataFrame, similar_raw: DataFrame,
                       category_paths: DataFrame, rows: int | None = None) -> DataFrame:
    """Key values held by more than one row, or with a NULL part, per keyed relation.

    ``rows`` is about how many rows the largest relation has; without it they are counted.
    """
    links = category_paths.select("asin", cat.leaf_id(F.col("path")).alias("leaf_category"))
    checks = [
        _key_violations(products, "products", ["asin"], rows),
        _key_violations(reviews, "reviews", ["review_id"], rows),
        _key_violations(similar_raw, "similar_raw", ["product_asin", "similar_asin"], rows),
        _key_violations(links, "category_links", ["asin", "leaf_category"], rows),
    ]
    return reduce(DataFrame.unionByName, checks)


CHECK_PRIMARY_KEYS_SQL = f"""
SELECT 'products' AS relation, coalesce(asin, '') AS key_text, count(*) AS occurrences FROM products
GROUP BY asin HAVING count(*) > 1 OR asin IS NULL
UNION ALL
SELECT 'reviews', coalesce(CAST(review_id AS VARCHAR), ''), count(*) FROM reviews
GROUP BY review_id HAVING count(*) > 1 OR review_id IS NULL
UNION ALL
SELECT 'similar_raw', coalesce(product_asin, '') || '|' || coalesce(similar_asin, ''), count(*) FROM similar_raw
GROUP BY product_asin, similar_asin HAVING count(*) > 1 OR product_asin IS NULL OR similar_asin IS NULL
UNION ALL
SELECT 'category_links', coalesce(asin, '') || '|' || coalesce(leaf_category, ''), count(*) FROM ({LEAF_LINKS_SQL})
GROUP BY asin, leaf_category HAVING count(*) > 1 OR asin IS NULL OR leaf_category IS NULL"""


def check_foreign_keys(products: DataFrame, reviews: DataFrame, similar_raw: DataFrame,
                       category_paths: DataFrame) -> DataFrame:
    """References to product keys that no product row holds, with their row counts.

    Referring values are counted first (map-side combined), so the anti join sees
    one row per distinct value.
    """
    known = products.select(F.col("asin").alias("value")).distinct()
    refs = [("reviews.product", reviews, "product"),
            ("similar_raw.product_asin", similar_raw, "product_asin"),
            ("similar_raw.similar_asin", similar_raw, "similar_asin"),
            ("category_paths.asin", category_paths, "asin")]
    found = [
        (df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value"))
         .agg(F.count(F.lit(1)).alias("occurrences"))
         .join(known, "value", "left_anti")
         .select(F.lit(name).alias("reference"), F.col("value").alias("missing_value"), "occurrences"))
        for name, df, c in refs]
    return reduce(DataFrame.unionByName, found)


def _fk_sql(name: str, table: str, col: str) -> str:
    return (f"SELECT '{name}' AS reference, {col} AS missing_value, count(*) AS occurrences FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL) "
            f"GROUP BY {col}")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _fk_sql("reviews.product", "reviews", "product"),
    _fk_sql("similar_raw.product_asin", "similar_raw", "product_asin"),
    _fk_sql("similar_raw.similar_asin", "similar_raw", "similar_asin"),
    _fk_sql("category_paths.asin", "category_paths", "asin")])


def check_domains(products: DataFrame, reviews: DataFrame, similar_raw: DataFrame,
                  category_paths: DataFrame, max_chars: int = KEY_MAX_CHARS) -> DataFrame:
    """Columns with values outside the declared limits, and how many rows violate.

    Key text longer than ``max_chars`` characters, and a NULL ``products.id``.
    """
    def too_long(c):
        return F.length(c) > F.lit(max_chars)

    node_ids = category_paths.select(F.explode(cat.path_node_ids(F.col("path"))).alias("category_id"))
    counts = [
        ("products.asin", products, too_long(F.col("asin"))),
        ("reviews.customer_id", reviews, too_long(F.col("customer_id"))),
        ("similar_raw.product_asin", similar_raw, too_long(F.col("product_asin"))),
        ("similar_raw.similar_asin", similar_raw, too_long(F.col("similar_asin"))),
        ("category_paths.category_id", node_ids, too_long(F.col("category_id"))),
        ("products.id", products, F.col("id").isNull()),
    ]
    parts = [df.where(cond).agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(name).alias("column_name"), "violations") for name, df, cond in counts]
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


CHECK_DOMAINS_SQL = f"""
WITH n AS ({CATEGORY_NODES_SQL}), c AS (
  SELECT 'products.asin' AS column_name, count(*) AS violations FROM products WHERE length(asin) > 50
  UNION ALL SELECT 'reviews.customer_id', count(*) FROM reviews WHERE length(customer_id) > 50
  UNION ALL SELECT 'similar_raw.product_asin', count(*) FROM similar_raw WHERE length(product_asin) > 50
  UNION ALL SELECT 'similar_raw.similar_asin', count(*) FROM similar_raw WHERE length(similar_asin) > 50
  UNION ALL SELECT 'category_paths.category_id', count(*) FROM n WHERE length(category_id) > 50
  UNION ALL SELECT 'products.id', count(*) FROM products WHERE id IS NULL)
SELECT * FROM c WHERE violations > 0"""
