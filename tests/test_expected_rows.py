"""Queries whose rows are written out by hand: merged deliveries, nested records, SQL over views, and the sample."""

import datetime
import os

from prodlens import jobs, schemas
from prodlens.operators import reviews as rv
from prodlens.operators.dump import ParsedDump
from prodlens.plans import merge, sql_views
from tests.test_deliveries_and_loads import block, lines


def test_delivery_replaces_products_and_their_reviews(spark, scratch):
    day = datetime.date(2001, 1, 1)
    products = spark.createDataFrame([(1, "A1", "old", "Book", 9, 1), (2, "A2", "kept", "DVD", 3, 1), (7, "A2", "listed again", "DVD", 1, 0)], schemas.PRODUCTS)
    reviews = spark.createDataFrame([(4, "A1", day, "C1", 1, 0, 0), (5, "A2", day, "C1", 2, 0, 0), (6, "?", day, "C1", 3, 0, 0)], schemas.REVIEWS)
    delivery = lines(spark, block(1, "A1", title="new", reviews=[(2, "C2", 5, 1), (3, "C3", 4, 0)]), block(3, "A3"), block("x", "A2"))
    expected = {(1, "A1", "new", "Book", 5, 2), (2, "A2", "kept", "DVD", 3, 1), (3, "A3", "Some title", "Book", 5, 0)}
    for _ in range(2):  # applying it again changes nothing
        merge.merge_delivery(products, reviews, delivery, scratch)
        assert {tuple(r) for r in spark.read.parquet(os.path.join(scratch, "products")).collect()} == expected
        got = spark.read.parquet(os.path.join(scratch, "reviews")).orderBy("review_id").collect()
        assert [(r.review_id, r["product"], r.customer_id, r.rating) for r in got] == [
            (5, "A2", "C1", 2), (6, "?", "C1", 3), (7, "A1", "C2", 5), (8, "A1", "C3", 4)]
    assert [r.reason for r in spark.read.parquet(os.path.join(scratch, "_quarantine")).collect()] == ["bad_id"]


def test_nested_record(spark):
    live = ["Id: 1", "ASIN: A1", "  title: T", "  group: Book", "  salesrank: 5", "  similar: 2  A2  A3", "  categories: 2",
            "   |Books[1]|Maps[2]", "   |[3]", "  reviews: total: 2  downloaded: 1  avg rating: 5",
            "    2001-1-2  customer: C1  rating: 5  votes:   3  helpful:   2", ""]
    got = {r.asin: r.asDict(recursive=True) for r in
           ParsedDump(lines(spark, live, ["Id: 2", "ASIN: A2", "  discontinued product", ""], block("x", "A3"))).nested().collect()}
    assert got == {
        "A1": {"id": 1, "asin": "A1", "discontinued": False, "title": "T", "product_group": "Book", "sales_rank": 5, "similar": ["A2", "A3"],
               "categories": [[{"title": "Books", "category_id": "1"}, {"title": "Maps", "category_id": "2"}], [{"title": None, "category_id": "3"}]],
               "reviews": [{"review_date": datetime.date(2001, 1, 2), "customer_id": "C1", "rating": 5, "votes": 3, "helpful": 2}]},
        "A2": {"id": 2, "asin": "A2", "discontinued": True, "title": None, "product_group": None, "sales_rank": None, "similar": [],
               "categories": [], "reviews": []}}


def test_sql_over_views_with_bound_values(spark):
    products = spark.createDataFrame([(1, "A", "x", "Book", 5, 0), (2, "B", "y", "Book", 50, 0), (3, "C", "z", "DVD", 5, 0), (4, "D", "w", "Book", 0, 0)],
                                     schemas.PRODUCTS)
    reviews = spark.createDataFrame([(1, "A", None, "C", 4, 0, 0), (2, "A", None, "C", 1, 0, 0)], schemas.REVIEWS)
    links = spark.createDataFrame([("A", "B"), ("A", "?"), ("A", "B")], schemas.SIMILAR_RAW)
    paths = spark.createDataFrame([("A", 0, "|R[1]|L[2]"), ("A", 1, "|R[1]")], schemas.CATEGORY_PATHS)
    names = sql_views.register_catalog(spark, products, reviews, links, paths)
    assert len(names) == 10 and all(spark.catalog.tableExists(n) for n in names)

    def overview(**values):
        return sorted(map(tuple, sql_views.query(spark, sql_views.GROUP_OVERVIEW_SQL, **values).collect()))

    assert overview(product_group="Book", max_rank=60) == [("A", "x", 5, 2, 2.5, 1, 2), ("B", "y", 50, 0, None, 0, 0)]
    assert overview(product_group="Book", max_rank=5) == [("A", "x", 5, 2, 2.5, 1, 2)]
    assert overview(product_group="Book' OR 'a' = 'a", max_rank=60) == []


def test_sample_is_repeatable_and_even(spark, data_root):
    tables = jobs.Tables(spark, os.path.join(data_root, "sf0.01"))
    reviews, catalog = tables.reviews, jobs.catalog_products(spark, tables.tables_dir)

    def sample(fraction, seed=7, rows=reviews):
        return {r.review_id: r.product_group for r in rv.review_sample_per_group(rows, catalog, fraction, seed).collect()}

    tenth, everything = sample(0.1), sample(1.0)
    assert tenth == sample(0.1, rows=reviews.repartition(5)) != sample(0.1, seed=8)
    assert tenth.keys() <= sample(0.3).keys() <= everything.keys()
    assert len(everything) == reviews.join(catalog, reviews["product"] == catalog["asin"]).count() and not sample(0.0)
    for group in set(everything.values()):
        size = sum(g == group for g in everything.values())
        if size > 500:
            assert abs(sum(g == group for g in tenth.values()) - size / 10) < 5 * (size * 0.09) ** 0.5
