"""Text helpers for the dump's line format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, carriage returns and other line-end
# characters included (``trim`` alone keeps ``\r``).
_EDGE_SPACE = r"^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$"


def strip(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def tokens(stripped: Column) -> Column:
    """Tokens separated by runs of white space, of already stripped text."""
    return F.filter(F.split(stripped, r"\s+"), lambda t: t != F.lit(""))


def after_label(stripped: Column, label: str) -> Column:
    """Stripped text after a line's leading label, or NULL when the label is absent."""
    return F.when(stripped.startswith(F.lit(label)),
                  strip(F.substring(stripped, len(label) + 1, 1 << 30)))


def is_digits(text: Column) -> Column:
    return text.rlike(r"^[0-9]+$")


def to_int(text: Column) -> Column:
    """Value of optionally signed digits; NULL for anything else or an overflow."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def to_long(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    return text.try_cast("double")


def parse_dump_date(text: Column) -> Column:
    """``year-month-day`` without zero padding; an impossible date gives NULL."""
    return F.when(text.rlike(r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$"), text.try_cast("date"))
