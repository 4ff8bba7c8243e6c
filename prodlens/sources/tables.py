"""Read the catalog relations from Parquet with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from prodlens import schemas

INPUT_TABLES = {
    "products": schemas.PRODUCTS,
    "reviews": schemas.REVIEWS,
    "similar_raw": schemas.SIMILAR_RAW,
    "category_paths": schemas.CATEGORY_PATHS,
    "meta_lines": schemas.META_LINES,
    "meta_lines_later": schemas.META_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input relation, read with its declared schema (never inferred).

    Column selection and filters applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input relations of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "products")

    @property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "reviews")

    @property
    def similar_raw(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "similar_raw")

    @property
    def category_paths(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "category_paths")

    @property
    def meta_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "meta_lines")

    @property
    def meta_lines_later(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "meta_lines_later")
