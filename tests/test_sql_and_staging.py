"""Reports called from SQL text, and the CSV staging's counts and comparison."""

import os

import pytest
from pyspark.sql import functions as F

from prodlens import jobs, schemas
from prodlens.operators import reports as rep
from prodlens.plans import sql_reports, staging
from prodlens.sources import staging_csv
from tests.compare import same_rows

CALLS = {
    "top_reviews_best": ("'{asin}', 3", {"asin": rep.DEFAULT_ASIN, "k": 3}), "top_reviews_worst": ("'{asin}'", {"asin": rep.DEFAULT_ASIN}),
    "better_selling_similar": ("'{asin}'", {"asin": rep.DEFAULT_ASIN}), "daily_rating": ("'{asin}'", {"asin": rep.DEFAULT_ASIN}),
    "best_sellers_per_group": ("4", {"k": 4}), "most_helpful_products": ("", {}), "most_helpful_categories": ("7", {"k": 7}),
    "top_reviewers_per_group": ("", {})}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    t = jobs.Tables(spark, folder)
    assert sql_reports.register_reports(spark, t.products, t.reviews, t.similar_raw, t.category_paths) == list(CALLS)
    return folder


@pytest.mark.parametrize("name", CALLS)
def test_a_call_equals_its_report(spark, tables, name):
    arguments, options = CALLS[name]
    got = spark.sql(f"SELECT * FROM {name}({arguments.format(asin=rep.DEFAULT_ASIN)})")
    expected = getattr(jobs, name)(spark, tables, **options)
    assert got.columns == expected.columns
    ok, message = same_rows(got.collect(), expected.collect())
    assert ok, message


def test_reports_call_reports(spark, tables):
    rows = jobs.sql_report_functions(spark, tables, sellers=2, reviews=3).collect()
    sellers = jobs.best_sellers_per_group(spark, tables, k=2).collect()
    expected = [(*s, place, r.review_id, r.rating, r.helpful) for s in sellers
                for place, r in enumerate(jobs.top_reviews_best(spark, tables, s.asin, 3).collect(), 1)]
    assert len(expected) > 2 and sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))


def test_an_argument_is_a_value(spark, tables):
    assert spark.sql("SELECT * FROM top_reviews_best(:asin)", args={"asin": "x' OR 'a' = 'a"}).isEmpty()


def test_export_counts_what_it_writes(spark, scratch):
    # Invented rows; one holds a line break, so a file has more lines than rows.
    links = spark.createDataFrame([("a", "b"), ("two\nlines", None), ("a", "b")], schemas.SIMILAR_RAW)
    nothing = spark.createDataFrame([], schemas.CATEGORIES_NAMES)
    counts = staging.export(spark, {"similar_raw": links, "categories_names": nothing}, scratch).collect()
    assert {tuple(r) for r in counts} == {("similar_raw", 3), ("categories_names", 0)}
    header = spark.read.text(os.path.join(scratch, "similar_raw")).first()[0]
    assert header == "product_asin,similar_asin"


@pytest.mark.parametrize("staged, differing", [
    ([("a", "b"), ("a", "b"), ("c", None)], 0), ([("a", "b"), ("c", None)], 1), ([("a", "b"), ("a", "b"), ("a", "b"), ("c", None)], 1),
    ([("a", "b"), ("a", "b"), (None, "c")], 2), ([("a", "b"), ("a", "x"), ("c", None)], 2)])
def test_import_finds_changed_lost_and_doubled_rows(spark, scratch, staged, differing):
    source = spark.createDataFrame([("a", "b"), ("a", "b"), ("c", "")], schemas.SIMILAR_RAW)
    staging_csv.export_tables({"similar_raw": spark.createDataFrame(staged, schemas.SIMILAR_RAW)}, scratch)
    rows = staging.import_tables(spark, {"similar_raw": source.orderBy(F.rand(3))}, scratch, os.path.join(scratch, "load")).collect()
    assert [tuple(r) for r in rows] == [("similar_raw", len(staged), differing)]
