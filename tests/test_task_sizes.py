"""Rows are dealt over more tasks where there are more of them."""

import datetime

from prodlens import schemas, session
from prodlens.operators import integrity as integ
from prodlens.operators import reviews as rv


def test_key_check_takes_more_tasks_for_more_keys(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    products = spark.createDataFrame([(i, f"P{i % 299}", None, None, None, None) for i in range(300)], schemas.PRODUCTS)
    others = [spark.createDataFrame([], s) for s in (schemas.REVIEWS, schemas.SIMILAR_RAW, schemas.CATEGORY_PATHS)]
    found = integ.check_primary_keys(products, *others)
    assert [tuple(r) for r in found.collect()] == [("products", "P0", 2)]
    assert found.rdd.getNumPartitions() >= 30


def test_arrival_days_take_more_tasks_for_more_reviews(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    day = datetime.date(2001, 1, 1)
    reviews = spark.createDataFrame([(i, f"P{i}", day, "C", 1, 0, 0) for i in range(300)], schemas.REVIEWS)
    arrivals = rv.with_arrival_day(reviews)
    assert arrivals.where(arrivals.arrival_day == day).count() == 300
    assert arrivals.rdd.getNumPartitions() >= 30
