"""CSV staging files: one headered folder per relation, and typed loading back.

Dialect: comma separators, a header row, fields holding a comma, quote or line
break quoted with the quote doubled inside, NULL as an empty field, UTF-8 text
kept as is (no trimming).  Loading binds columns by position to the declared
schema and fails a table on the first value that does not fit its type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "enforceSchema": "true",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write one headered folder; returns the data rows written, counted on the way."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return seen.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of one staging folder; the header is skipped, columns bind by position."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each relation as a headered CSV folder of its name; returns the data rows of each."""
    return {name: write_csv(df, os.path.join(out_dir, name)) for name, df in tables.items()}
