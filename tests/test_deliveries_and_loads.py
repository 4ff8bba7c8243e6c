"""Deliveries, checked loads, named tables, and recommendations over small invented rows."""

import os

import pytest
from pyspark.sql import functions as F

from prodlens import jobs, schemas
from prodlens.operators import deliveries, similarity
from prodlens.operators.dump import ParsedDump
from prodlens.plans import ingest, named_tables
from prodlens.sources.dump_text import read_dump_text


def block(id_, asin, rank=5, reviews=(), title="Some title"):
    return [f"Id:   {id_}", f"ASIN: {asin}", f"  title: {title}", "  group: Book", f"  salesrank: {rank}", "  similar: 0",
            "  categories: 1", "   |Books[1]|Maps[2]",
            f"  reviews: total: {len(reviews)}  downloaded: {len(reviews)}  avg rating: 4",
            *[f"    2001-1-{d}  customer: {c}  rating: {r}  votes:   {v}  helpful:   0" for d, c, r, v in reviews], ""]


def lines(spark, *blocks):
    text = ["# header", "Total items: 1", ""] + [line for b in blocks for line in b]
    return spark.createDataFrame([("dump.txt", i, line) for i, line in enumerate(text, 1)], schemas.META_LINES)


def test_delivery_changes(spark):
    old = lines(spark, block(1, "A1", reviews=[(1, "C1", 5, 0), (1, "C1", 5, 0)]), block(2, "A2"), block(3, "A3"), block(4, "A4", rank=9))
    new = lines(spark, block(1, "A1", reviews=[(1, "C1", 5, 7), (2, "C2", 3, 0)]), block(2, "A2"), block(4, "A4", rank=8), block(5, "A5"))
    rows = {tuple(r) for r in deliveries.delivery_changes(ParsedDump(old), ParsedDump(new)).collect()}
    assert rows == {("A1", "changed", 5, 5, 1, 1), ("A2", "same", 5, 5, 0, 0), ("A3", "withdrawn", 5, None, 0, 0),
                    ("A4", "changed", 9, 8, 0, 0), ("A5", "added", None, 5, 0, 0)}


def test_version_history(spark):
    def listing(*rows):
        return spark.createDataFrame([(i, a, t, None, r, None) for i, a, t, r in rows], schemas.PRODUCTS)
    first, second = listing((1, "A", "x", 1), (2, "B", None, None)), listing((1, "A", "x", 2), (2, "B", None, None))
    third = listing((1, "A", "x", 1), (3, "C", "", 1))
    rows = {(r.asin, r.version, r.source, r.sales_rank, r.is_current)
            for r in deliveries.version_history([("a", first), ("b", second), ("c", third), ("again", third)]).collect()}
    assert rows == {("A", 1, "a", 1, False), ("A", 2, "b", 2, False), ("A", 3, "c", 1, True), ("B", 1, "a", None, True),
                    ("C", 1, "c", 1, True)}


def test_strict_load_writes_nothing_and_lenient_load_keeps_findings(spark, scratch):
    long_key = lines(spark, block(1, "K" * 60))
    strict, lenient = os.path.join(scratch, "strict"), os.path.join(scratch, "lenient")
    with pytest.raises(ingest.IntegrityError):
        ingest.ingest(spark, long_key, strict, strict=True)
    assert not os.path.exists(strict)
    for _ in range(2):  # a rerun leaves the same tables
        counts = {r.table_name: r.row_count for r in ingest.ingest(spark, long_key, lenient).collect()}
        assert counts["products"] == 1 and counts["categories_names"] == 2
    found = spark.read.parquet(os.path.join(lenient, "_violations")).collect()
    assert [tuple(r) for r in found] == [("products.asin", None, 1)]


def test_files_of_one_name_stay_apart(spark, scratch):
    for folder, asin in (("a", "A1"), ("b", "B1")):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "dump.txt"), "w", encoding="latin-1", newline="") as f:
            f.write("\r\n".join(["#", "#", "", *block(1, asin, title="Café", reviews=[(1, "C", 5, 0)])]) + "\r\n")
    assert read_dump_text(spark, [f"{scratch}/a", f"{scratch}/b"]).select("file").distinct().count() == 2
    rows = ingest.ingest_text(spark, [f"{scratch}/a", f"{scratch}/b"], os.path.join(scratch, "out")).collect()
    assert {(r.asin, r.title, r.similar_links, r.leaf_categories, r.review_rows) for r in rows} == {
        ("A1", "Café", 0, 1, 1), ("B1", "Café", 0, 1, 1)}


def test_named_tables_are_found_by_a_later_session(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    once = sorted(map(tuple, jobs.catalog_schema_create(spark, tables, scratch).collect()))
    assert once == sorted(map(tuple, jobs.catalog_schema_create(spark, tables, scratch).collect()))
    later = spark.newSession()
    named_tables.open_catalog(later, scratch)
    assert {r[0]: r[4] for r in once}["reviews"] == later.sql("SELECT count(*) FROM reviews").first()[0]
    assert ("products", "sales_rank", 5, "int") in {r[:4] for r in once}


def test_stored_tables_join_by_product_without_a_shuffle(spark, data_root, scratch):
    jobs.catalog_schema_create(spark, os.path.join(data_root, "sf0.001"), scratch)
    later = spark.newSession()
    later.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    named_tables.open_catalog(later, scratch)
    joined = later.sql("SELECT p.title, r.rating, s.similar_asin FROM products p JOIN reviews r ON r.product = p.asin "
                       "LEFT JOIN similar_products s ON s.product_asin = p.asin")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() > later.table("reviews").count() / 2


def test_dashboard_counts_equal_the_single_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = {r.report: r.row_count for r in jobs.catalog_dashboard(spark, tables).collect()}
    assert rows == {name: getattr(jobs, name)(spark, tables).count() for name in rows} and len(rows) == 8


def test_equal_titles_and_letters_that_grow_when_lowered(spark):
    titles = ["İstanbul b c d e", "e d c b İSTANBUL", "İstanbul b c d e", "one two three four five", None]
    catalog = spark.createDataFrame([(f"A{i}", t) for i, t in enumerate(titles)], "asin string, title string")
    words = {r.asin: len(r.words) for r in similarity.title_words(catalog).collect()}
    assert words["A0"] == 5
    pairs = {tuple(r) for r in similarity.title_near_duplicates(catalog).where(F.col("asin_a") == "A0").collect()}
    assert ("A0", "A2", 1.0) in pairs
