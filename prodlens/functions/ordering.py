"""Sort keys with the NULL placement of a classic SQL database.

There NULL sorts last ascending and first descending, the opposite of Spark's
defaults, so every report spells the placement out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_first()
