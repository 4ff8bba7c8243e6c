"""The catalog as named tables at one location, for sessions that come later.

Tables with a product key are stored in buckets of that key, all in the same number, so joining them by
product moves no rows.  While writing, a bucket that holds much, such as that of a product with very many
reviews, is dealt over several tasks and files.  How the tables lie is stored beside them.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens import schemas
from prodlens.operators import catalog as cat
from prodlens.operators import categories as catg
from prodlens.plans.ingest import TABLE_ORDER

BUCKETS = 32
PRODUCT_KEYS = {"products": "asin", "reviews": "product", "similar_raw": "product_asin", "similar_products": "product_asin",
                "categories_products": "asin"}


def _database(location: str) -> str:
    """A name for the tables of one location, the same in every session."""
    return "catalog_" + hashlib.sha256(location.encode()).hexdigest()[:16]


def create_catalog(products: DataFrame, reviews: DataFrame, similar_raw: DataFrame, category_paths: DataFrame,
                   location: str, buckets: int = BUCKETS) -> None:
    """Write the seven tables to ``location``; a rerun replaces them."""
    spark, database = products.sparkSession, _database(location)
    tables = {
        "products": cat.catalog_products(products),
        "reviews": reviews,
        "similar_raw": similar_raw,
        "categories_names": catg.category_dimension(category_paths),
        "categories_products": catg.product_leaf_categories(category_paths),
        "categories_relations": catg.category_closure(category_paths),
        "similar_products": cat.resolve_similar(similar_raw, products),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in tables.items():
        path = os.path.join(location, name)
        if name not in PRODUCT_KEYS:
            df.write.mode("overwrite").parquet(path)
            continue
        key = PRODUCT_KEYS[name]
        bucket = F.pmod(F.hash(key), F.lit(buckets))  # Spark's own rule for buckets
        df.repartitionByRange(bucket, F.xxhash64(*df.columns)).write.mode("overwrite").bucketBy(buckets, key).sortBy(key) \
            .option("path", path).saveAsTable(f"{database}.{name}")
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(os.path.join(location, "_layout"))


def open_catalog(spark: SparkSession, location: str) -> None:
    """Make the tables at ``location`` known to this session by name."""
    database = _database(location)
    buckets = spark.read.schema("buckets int").parquet(os.path.join(location, "_layout")).first().buckets
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLE_ORDER:
        path, schema = os.path.join(location, name), schemas.CATALOG_TABLES[name]
        if name in PRODUCT_KEYS:
            key, columns = PRODUCT_KEYS[name], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
            quoted = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
                      f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{quoted}'")
            spark.table(f"{database}.{name}").createOrReplaceTempView(name)
        else:
            spark.read.schema(schema).parquet(path).createOrReplaceTempView(name)


def describe_catalog(spark: SparkSession, location: str) -> DataFrame:
    """One row per table and column, read by name in a session of its own."""
    session = spark.newSession()
    open_catalog(session, location)

    def columns(name: str) -> DataFrame:
        table, rows = session.table(name), F.count(F.lit(1))
        facts = [F.struct(F.lit(name).alias("table_name"), F.lit(c.name).alias("column_name"), F.lit(i).alias("position"),
                          F.lit(c.dataType.simpleString()).alias("data_type"), rows.alias("row_count"),
                          (rows - F.count(c.name)).alias("null_count"))
                 for i, c in enumerate(table.schema, start=1)]
        return table.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))

    return reduce(DataFrame.unionByName, [columns(name) for name in TABLE_ORDER])
