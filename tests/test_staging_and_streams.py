"""CSV staging round trip with awkward text, and streaming restarts."""

import datetime
import os

from prodlens import schemas
from prodlens.plans import staging
from prodlens.sources import staging_csv


def test_csv_round_trip_is_lossless(spark, scratch):
    # Invented rows with commas, quotes, a line break, backslashes, edge spaces, NULLs and empty text.
    rows = [(1, "0000000001", 'Café, "the" book', "Book", 5, 3),
            (2, "0000000002", "two\nlines \\ back", None, -1, None),
            (3, "0000000003", "  spaced  ", "", 0, 0),
            (4, "0000000004", None, None, None, None)]
    products = spark.createDataFrame(rows, schemas.PRODUCTS)
    csv_dir = os.path.join(scratch, "csv")
    staging_csv.export_tables({"products": products}, csv_dir)
    out = staging.import_tables(spark, {"products": products}, csv_dir, os.path.join(scratch, "load"))
    assert [tuple(r) for r in out.collect()] == [("products", 4, 0)]


def test_bad_value_fails_only_its_table(spark, scratch):
    good = spark.createDataFrame([("a", "b")], schemas.SIMILAR_RAW)
    # The staged depth column holds text that does not fit its integer type.
    bad = spark.createDataFrame([("x", "y", "deep")], "parent_id string, child_id string, depth string")
    csv_dir = os.path.join(scratch, "csv")
    staging_csv.export_tables({"similar_raw": good, "categories_relations": bad}, csv_dir)
    rels = {"similar_raw": good,
            "categories_relations": spark.createDataFrame([], schemas.CATEGORIES_RELATIONS)}
    out = {r.table_name: (r.row_count, r.mismatched_rows) for r in
           staging.import_tables(spark, rels, csv_dir, os.path.join(scratch, "load")).collect()}
    assert out["similar_raw"] == (1, 0)
    assert out["categories_relations"] == (0, None)


def review_rows(start, n):
    d = datetime.date(2001, 1, 1)
    return [(start + i, f"P{i % 3}", d + datetime.timedelta(days=i % 5), f"C{i % 4}", 1 + i % 5, i, i % 2)
            for i in range(n)]
