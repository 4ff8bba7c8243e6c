"""Releases that appear whole, and stored review totals, over small made-up deliveries."""

import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from prodlens import jobs, schemas
from prodlens.operators import catalog as cat
from prodlens.operators import reports as rep
from prodlens.operators import totals as tot
from prodlens.plans import ingest, releases
from prodlens.plans.totals import StoredTotals
from tests.compare import same_rows
from tests.test_deliveries_and_loads import block, lines


@pytest.fixture(scope="module")
def deliveries(spark):
    old = lines(spark, block(1, "A1", reviews=[(1, "C1", 5, 0), (1, "C1", 5, 0), (2, "C2", 3, 1)]), block(2, "A2"), block("x", "A9"))
    new = lines(spark, block(1, "A1", reviews=[(1, "C1", 5, 0)]), block(3, "A3", reviews=[(4, "C2", 1, 1)]))
    return old, new


def contents(catalog):
    return {name: sorted(map(str, df.collect())) for name, df in catalog.tables().items()}


def test_releases_are_seen_whole(spark, scratch, deliveries, monkeypatch):
    old, new = deliveries
    assert releases.publish(spark, old, scratch, "old") == 1
    first = contents(releases.open_release(spark, scratch))
    build = ingest.build_catalog
    for table in ("products", "categories_relations"):
        def broken(*args, **options):
            catalog = build(*args, **options)
            column = getattr(catalog, table).columns[0]
            stop = F.raise_error(F.lit("stopped")).cast(schemas.CATALOG_TABLES[table][column].dataType)
            setattr(catalog, table, getattr(catalog, table).withColumn(column, stop))
            return catalog
        monkeypatch.setattr(ingest, "build_catalog", broken)
        monkeypatch.setattr(ingest, "violations", lambda *_: spark.range(0))
        with pytest.raises(SparkRuntimeException):
            releases.publish(spark, new, scratch, "new")
        assert contents(releases.open_release(spark, scratch)) == first
        monkeypatch.undo()
    for _ in range(2):  # the second run finds the delivery published
        assert releases.publish(spark, new, scratch, "new") == 2
    assert contents(releases.open_release(spark, scratch, 1)) == first
    assert [r.asin for r in releases.open_release(spark, scratch).products.orderBy("asin").collect()] == ["A1", "A3"]
    history = {(r.release, r.table_name): tuple(r)[2:] for r in releases.release_history(spark, scratch).collect()}
    assert len(history) == 14
    assert history[1, "reviews"] == (3, 3, 0, False) and history[2, "reviews"] == (2, 1, 2, True)
    assert history[2, "products"] == (2, 2, 2, True)  # A1 declares fewer reviews than before
    assert history[2, "categories_names"] == (2, 0, 0, True)
    faults = spark.read.parquet(os.path.join(scratch, "version=1", "_quarantine")).collect()
    assert [r.reason for r in faults] == ["bad_id"]


def test_no_release_yet(spark, scratch):
    assert releases.release_history(spark, scratch).isEmpty()
    with pytest.raises(ValueError):
        releases.open_release(spark, scratch)


def test_totals_follow_deliveries(spark, scratch, deliveries):
    held = [(0, "A1", None, "C9", 4, None, 2), (1, "A2", None, "C9", None, 1, None), (2, "A3", None, "C9", 5, 1, 1), (3, "?", None, "C9", 2, 3, 1)]
    stored = StoredTotals(spark, scratch)
    stored.start(spark.createDataFrame(held, schemas.REVIEWS))
    assert {tuple(r) for r in stored.current().collect()} == {
        ("A1", "C9", 1, 1, 4, 0, 0, 1, 2), ("A2", "C9", 1, 0, 0, 1, 1, 0, 0), ("A3", "C9", 1, 1, 5, 1, 1, 1, 1), ("?", "C9", 1, 1, 2, 1, 3, 1, 1)}
    stored.deliver("old", deliveries[0])
    expected = {("A1", "C1", 2, 2, 10, 2, 0, 2, 0), ("A1", "C2", 1, 1, 3, 1, 1, 1, 0), ("A3", "C9", 1, 1, 5, 1, 1, 1, 1), ("?", "C9", 1, 1, 2, 1, 3, 1, 1)}
    assert {tuple(r) for r in stored.current().collect()} == expected
    for name in ("old", "old again"):
        stored.deliver(name, deliveries[0])
        assert {tuple(r) for r in stored.current().collect()} == expected


def test_reports_from_totals_equal_those_from_reviews(spark, data_root, scratch):
    tables = jobs.Tables(spark, os.path.join(data_root, "odd"))
    stored, catalog = StoredTotals(spark, scratch), cat.catalog_products(tables.products)
    stored.start(tables.reviews)
    for got, expected in [
            (stored.rating_count(), rep.rating_count(tables.reviews)),
            (stored.most_helpful_products(catalog), rep.most_helpful_products(tables.reviews, catalog)),
            (stored.top_reviewers_per_group(catalog), rep.top_reviewers_per_group(tables.reviews, catalog))]:
        assert got.columns == expected.columns
        ok, message = same_rows(got.collect(), expected.collect())
        assert ok, message
    sums = tot.product_sums(stored.current(), "votes")
    assert sums.where("metric_n = 0 AND metric_sum IS NOT NULL").isEmpty()
