"""Versions of a stored result, of which readers see only those that are complete.

``ROOT/version=N`` holds version N, and ``ROOT/published`` one row per version that readers may see.  A version
is written whole before its row is added, and adding one row is a single new file, so a reader finds
either the version before or the new one.  A version that was stopped part way has no row; the next
writer takes its number and overwrites what it left.  One writer at a time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

LOG = "version int, name string"


class Versions:
    """The versions under one folder; each has a name, such as that of the delivery it came with."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._log = os.path.join(root, "published")

    def published(self) -> list[tuple[int, str]]:
        """Number and name of every version, oldest first."""
        try:
            return sorted(map(tuple, self.spark.read.schema(LOG).parquet(self._log).collect()))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def folder(self, version: int | None = None) -> str | None:
        """Where a published version lies, the last one by default; None if there is none yet."""
        known = [number for number, _ in self.published()]
        if version is None:
            return self._folder(known[-1]) if known else None
        if version not in known:
            raise ValueError(f"version {version} is not published in {self.root}")
        return self._folder(version)

    def _folder(self, version: int) -> str:
        return os.path.join(self.root, f"version={version}")

    def add(self, name: str, write: Callable[[str, int], None]) -> int:
        """Let ``write(folder, version)`` write the next version, then publish it; a name already published is left as it is."""
        known = self.published()
        for number, other in known:
            if other == name:
                return number
        version = known[-1][0] + 1 if known else 1
        write(self._folder(version), version)
        self.spark.createDataFrame([(version, name)], LOG).coalesce(1).write.mode("append").parquet(self._log)
        return version
