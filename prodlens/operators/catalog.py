"""The product dimension and resolution of similar-product links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_COLUMNS = ["id", "asin", "title", "product_group", "sales_rank", "review_number"]

# DuckDB text of the catalog: per asin, the row with the smallest id.
CATALOG_CTE_SQL = """catalog AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY asin ORDER BY id) = 1)"""

CATALOG_PRODUCTS_SQL = f"WITH {CATALOG_CTE_SQL} SELECT id, asin, title, product_group, sales_rank, review_number FROM catalog"


def catalog_products(products: DataFrame) -> DataFrame:
    """One row per asin: the whole row with the smallest id (the first listing).

    ``min_by`` over a struct is a plain aggregate, so it combines map-side and a
    key listed many times never gathers its rows in one task.
    """
    rest = [c for c in PRODUCT_COLUMNS if c != "asin"]
    return (products.groupBy("asin")
            .agg(F.min_by(F.struct(*rest), F.col("id")).alias("r"))
            .select("r.id", "asin", *[f"r.{c}" for c in rest if c != "id"]))


def is_discontinued(df: DataFrame):
    return (F.col("title").isNull() & F.col("product_group").isNull()
            & F.col("sales_rank").isNull() & F.col("review_number").isNull())


def known_asins(products: DataFrame) -> DataFrame:
    return products.select("asin").distinct()


RESOLVE_SIMILAR_SQL = """
SELECT DISTINCT product_asin, similar_asin FROM similar_raw
WHERE similar_asin IN (SELECT asin FROM products)"""


def resolve_similar(similar_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct links whose target is a known product (discontinued ones included).

    The existence test is a left-semi join; AQE turns it into a broadcast when the
    product keys are small enough at runtime and splits skewed targets otherwise.
    """
    return (similar_raw.select("product_asin", "similar_asin").distinct()
            .join(known_asins(products).withColumnRenamed("asin", "similar_asin"),
                  "similar_asin", "left_semi")
            .select("product_asin", "similar_asin"))


DANGLING_SIMILAR_EDGES_SQL = """
SELECT product_asin, similar_asin, count(*) AS occurrences FROM similar_raw
WHERE similar_asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
GROUP BY product_asin, similar_asin"""


def dangling_similar_edges(similar_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Links dropped by ``resolve_similar``, with how often each was listed."""
    return (similar_raw.groupBy("product_asin", "similar_asin")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .join(known_asins(products).withColumnRenamed("asin", "similar_asin"),
                  "similar_asin", "left_anti")
            .select("product_asin", "similar_asin", "occurrences"))


DISCONTINUED_SIMILAR_TARGETS_SQL = f"""
WITH {CATALOG_CTE_SQL}
SELECT DISTINCT s.product_asin, s.similar_asin FROM similar_raw s JOIN catalog c ON c.asin = s.similar_asin
WHERE c.title IS NULL AND c.product_group IS NULL AND c.sales_rank IS NULL AND c.review_number IS NULL"""


def discontinued_similar_targets(similar_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct links whose target is a discontinued catalog product."""
    gone = catalog.where(is_discontinued(catalog)).select(F.col("asin").alias("similar_asin"))
    return (similar_raw.select("product_asin", "similar_asin").distinct()
            .join(gone, "similar_asin", "left_semi")
            .select("product_asin", "similar_asin"))


SIMILAR_COUNT_SQL = f"""
WITH links AS ({RESOLVE_SIMILAR_SQL})
SELECT product_asin, count(*) AS total_similar FROM links GROUP BY product_asin"""


def similar_count(similar_products: DataFrame) -> DataFrame:
    """Out-degree over resolved (distinct) links."""
    return similar_products.groupBy("product_asin").agg(F.count(F.lit(1)).alias("total_similar"))


SIMILAR_IN_DEGREE_SQL = f"""
WITH links AS ({RESOLVE_SIMILAR_SQL})
SELECT similar_asin, count(DISTINCT product_asin) AS in_degree FROM links GROUP BY similar_asin"""


def similar_in_degree(similar_products: DataFrame) -> DataFrame:
    """Distinct sources listing each product (links are already distinct)."""
    return similar_products.groupBy("similar_asin").agg(F.count(F.lit(1)).alias("in_degree"))


LOAD_TOTALS_SQL = """
SELECT count(*) AS product_count, sum(review_number) AS review_number_sum FROM products"""


def load_totals(products: DataFrame) -> DataFrame:
    """Row count and declared review total of a product load."""
    return products.agg(F.count(F.lit(1)).alias("product_count"),
                        F.sum("review_number").cast("bigint").alias("review_number_sum"))
