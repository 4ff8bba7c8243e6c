"""Read raw dump text files (plain or gzip, Latin-1, LF or CRLF) as numbered lines.

Output has the shape of ``meta_lines``: ``(file, line_no, line)``, ``line_no``
1-based within its file, and ``file`` the file's full path, so files of one name in
different folders stay apart.  Lines are decoded from their raw bytes as Latin-1
(the text reader keeps bytes as they are, so the binary cast recovers them).
Line numbers come without a global sort: within one input split rows keep file
order and their ``monotonically_increasing_id`` values are consecutive, so a
line's position is its id minus the split's first id, plus the lines of earlier
splits of the same file from a small per-split summary.  A gzip file is one
split, read by one task; the parse that follows is spread by the line scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    raw = spark.read.text(paths, lineSep="\n")
    rows = raw.select(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"))
    splits = rows.groupBy("file", "_start").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "_start", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(splits, ["file", "_start"])
            .select("file", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), "line"))
