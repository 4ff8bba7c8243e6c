"""CSV staging round trip of the catalog relations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens import schemas
from prodlens.operators import catalog as cat
from prodlens.operators import categories as catg
from prodlens.operators.deliveries import row_changes
from prodlens.sources import staging_csv as csv

STAGED = ["products", "reviews", "similar_raw", "categories_names", "categories_products", "categories_relations"]


def staged_relations(products: DataFrame, reviews: DataFrame, similar_raw: DataFrame,
                     category_paths: DataFrame) -> dict[str, DataFrame]:
    """The six relations staged as CSV, the category ones derived from the paths."""
    return {
        "products": products.select(*cat.PRODUCT_COLUMNS),
        "reviews": reviews,
        "similar_raw": similar_raw,
        "categories_names": catg.category_dimension(category_paths),
        "categories_products": catg.product_leaf_categories(category_paths),
        "categories_relations": catg.category_closure(category_paths),
    }


def export(spark: SparkSession, relations: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write one headered CSV folder per relation; returns data rows written per relation."""
    return spark.createDataFrame(list(csv.export_tables(relations, out_dir).items()), "table_name string, row_count bigint")


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _contents(df: DataFrame) -> list[Column]:
    """Row count and two sums of row hashes: equal for equal rows in any order, empty text read as NULL.

    A NULL leaves a hash as it was, so each column also says whether it is NULL.
    """
    values = [F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema]
    parts = [part for value in values for part in (value, value.isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")) for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *[total.alias(name) for total, name in zip(sums, ("one", "two"))]]


def is_bad_row(err: Exception) -> bool:
    """True for the parse failure of a value outside its column type."""
    text = str(err).upper()
    return "MALFORMED" in text or "FAILFAST" in text


def import_tables(spark: SparkSession, relations: dict[str, DataFrame], csv_dir: str,
                  load_dir: str) -> DataFrame:
    """Load each staging folder into its typed table, one table at a time.

    A value outside its type fails that table only (it is not written); tables
    loaded before stay loaded.  Returns per table the rows loaded and the rows
    that differ from the source relation, empty text read as NULL on both sides
    (0 for a lossless round trip).  Each side is summed up in one pass, the loaded one while it is
    written; rows are compared only if the sums differ.
    """
    results = []
    for name, source in relations.items():
        schema = schemas.CATALOG_TABLES[name]
        target = os.path.join(load_dir, name)
        staged, seen = csv.read_csv(spark, os.path.join(csv_dir, name), schema), Observation()
        try:
            staged.observe(seen, *_contents(staged)).write.mode("overwrite").parquet(target)
        except Exception as err:
            if not is_bad_row(err):
                raise
            results.append((name, 0, None))
            continue
        source = source.select(*schema.fieldNames())
        loaded, mismatched = seen.get, 0
        if source.agg(*_contents(source)).first().asDict() != loaded:
            changes = row_changes(_empty_as_null(source), _empty_as_null(spark.read.schema(schema).parquet(target))).first()
            mismatched = changes.rows_added + changes.rows_removed
        results.append((name, loaded["rows"], mismatched))
    return spark.createDataFrame(results, "table_name string, row_count bigint, mismatched_rows bigint")
