"""Review streams over small made-up rows: lateness, closing days, restarts and the group report."""

import datetime
import os

import pytest
from prodlens.operators import reviews as rv


def day(n):
    return datetime.date(2001, 1, 1) + datetime.timedelta(days=n)


ROWS = [(1, "A", day(0), "C1", 5, 0, 0), (2, "A", day(40), "C2", 1, 0, 0), (3, "A", day(9), "C3", 1, 0, 0),  # 31 days late
        (4, "A", day(10), "C4", 2, 0, 0), (5, "A", None, "C5", 3, 0, 0), (6, "A", day(40), "C6", None, 0, 0),  # 30 days late
        (7, "B", day(3), "C1", None, 0, 0), (8, "B", day(90), "C1", 4, 0, 0), (9, "B", day(90), "C1", 4, 0, 0)]
CLOSED = [("A", day(0), 1, 5.0), ("A", day(10), 1, 2.0), ("A", day(40), 2, 1.0), ("B", day(3), 1, None), ("B", day(90), 2, 4.0)]


def test_distinct_reviewers_of_overlapping_products(spark):
    catalog = spark.createDataFrame([("A", "Book"), ("B", "Book"), ("C", "DVD"), ("D", "Toy")], "asin string, product_group string")
    rows = [("A", f"C{i}") for i in range(3000)] + [("B", f"C{i}") for i in range(2000, 4000)] + [("C", "C1")] * 9 + [("?", "C1")]
    reviews = spark.createDataFrame(rows, "product string, customer_id string")
    got = {r.product_group: r.distinct_reviewers for r in rv.distinct_reviewers_per_group(reviews, catalog).collect()}
    assert got.keys() == {"Book", "DVD"} and got["DVD"] == 1 and abs(got["Book"] - 4000) < 120
