"""Declared schemas of the catalog relations and the raw dump lines.

Keys keep leading zeros, so schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("sales_rank", T.IntegerType()),
    T.StructField("review_number", T.IntegerType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("helpful", T.IntegerType()),
])

SIMILAR_RAW = T.StructType([
    T.StructField("product_asin", T.StringType()),
    T.StructField("similar_asin", T.StringType()),
])

SIMILAR_PRODUCTS = SIMILAR_RAW

CATEGORY_PATHS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("path_pos", T.IntegerType()),
    T.StructField("path", T.StringType()),
])

CATEGORIES_NAMES = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("category_id", T.StringType()),
])

CATEGORIES_PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("leaf_category", T.StringType()),
])

CATEGORIES_RELATIONS = T.StructType([
    T.StructField("parent_id", T.StringType()),
    T.StructField("child_id", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])

META_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The relations of a validated catalog, by table name.
CATALOG_TABLES = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "similar_raw": SIMILAR_RAW,
    "similar_products": SIMILAR_PRODUCTS,
    "categories_names": CATEGORIES_NAMES,
    "categories_products": CATEGORIES_PRODUCTS,
    "categories_relations": CATEGORIES_RELATIONS,
}

# Key columns of each keyed relation.
PRIMARY_KEYS = {
    "products": ["asin"],
    "reviews": ["review_id"],
    "similar_raw": ["product_asin", "similar_asin"],
    "similar_products": ["product_asin", "similar_asin"],
    "categories_names": ["category_id"],
    "categories_products": ["asin", "leaf_category"],
    "categories_relations": ["parent_id", "child_id"],
}

# Longest text a key column may hold.
KEY_MAX_CHARS = 50
