"""Product pages, fair ratings and common reviewers over small made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest

from prodlens import schemas
from prodlens.operators.affinity import co_reviewed_products
from prodlens.operators.fair_ratings import adjusted_product_ratings
from prodlens.operators.pages import product_pages

RATED = "customer_id string, product string, rating int"


def test_page_of_each_product(spark):
    catalog = spark.createDataFrame([(1, "A", "Tea", "Book", 5, 9), (2, "B", None, None, None, None), (3, "C", "", "DVD", 0, 1)], schemas.PRODUCTS)
    reviews = spark.createDataFrame([(i, "A", None, "C1", r, 0, h) for i, (r, h) in enumerate(
        [(5, 1), (5, 1), (1, 9), (None, 0), (7, 0), (5, None), (3, 2)])] + [(9, "?", None, "C1", 5, 0, 0)], schemas.REVIEWS)
    links = spark.createDataFrame([("A", "C"), ("A", "B"), ("A", "A"), ("C", "A"), ("?", "A")], schemas.SIMILAR_PRODUCTS)
    paths = spark.createDataFrame([("A", 1, "|[7]|Maps[8]"), ("A", 0, "|Books[1]|Maps [old][2]"), ("A", 2, "|Books[1]|Maps [old][2]"), ("C", 0, "||")],
                                  schemas.CATEGORY_PATHS)
    got = {r.asin: tuple(r)[1:] for r in product_pages(catalog, reviews, links, paths, k=4).collect()}
    assert got == {
        "A": ("Tea", "Book", 5, [["Books", "Maps [old]"], [None, "Maps"], ["Books", "Maps [old]"]], [("B", None, None), ("C", "", 0)],
              [1, 0, 1, 0, 3], [(3, None, 0), (4, 7, 0), (5, 5, None), (0, 5, 1)]),
        "B": (None, None, None, [], [], [0] * 5, []), "C": ("", "DVD", 0, [], [("A", "Tea", 5)], [0] * 5, [])}


def exact_ratings(rows, weight):
    """Least squares by a dense solve."""
    rows = [r for r in rows if r[2] is not None]
    names = sorted({("c", c) for c, _, _ in rows} | {("p", p) for _, p, _ in rows})
    mean, system, right = np.mean([r for _, _, r in rows]), weight * np.eye(len(names)), np.zeros(len(names))
    for c, p, rating in rows:
        at = [names.index(("c", c)), names.index(("p", p))]
        system[np.ix_(at, at)] += 1
        right[at] += rating - mean
    return {name: mean + x for (kind, name), x in zip(names, np.linalg.solve(system, right)) if kind == "p"}


@pytest.mark.parametrize("weight", [5.0, 0.5])
def test_fair_ratings_equal_an_exact_solution(spark, weight):
    draw = random.Random(3)
    rows = [(f"C{draw.randrange(30)}", f"P{min(draw.randrange(25), draw.randrange(25))}", draw.choice([1, 2, 3, 4, 5, 5, None])) for _ in range(400)]
    rows.append(("harsh", "alone", 1))
    got = {r.product: r for r in adjusted_product_ratings(spark.createDataFrame(rows, RATED), weight).collect()}
    exact = exact_ratings(rows, weight)
    assert got.keys() == exact.keys() and all(abs(got[p].adjusted_rating - exact[p]) < 2e-5 for p in exact)
    ratings = [r for _, p, r in rows if p == "P3" and r is not None]
    assert got["P3"].rating_count == len(ratings) and got["P3"].avg_rating == pytest.approx(np.mean(ratings))


def test_fair_ratings_without_ratings(spark):
    assert adjusted_product_ratings(spark.createDataFrame([("C", "P", None)], RATED)).isEmpty()


@pytest.mark.parametrize("least", [1, 2, 4])
def test_common_reviewers_with_customers_who_review_everything(spark, least):
    draw = random.Random(6)
    rows = [(f"busy{c}", f"P{p:02d}") for c in range(3) for p in range(20)]
    rows += [(f"C{draw.randrange(40)}", f"P{draw.randrange(22):02d}") for _ in range(260)]
    reviews = spark.createDataFrame(rows, "customer_id string, product string")
    products = spark.createDataFrame([(f"P{p:02d}",) for p in range(21)], "asin string")
    links = spark.createDataFrame([("P01", "P00"), ("P00", "P01"), ("P05", "P05")], schemas.SIMILAR_PRODUCTS)
    of = {f"P{p:02d}": {c for c, x in rows if x == f"P{p:02d}"} for p in range(21)}
    expected = {(a, b, len(of[a] & of[b]), len(of[a]), len(of[b]), len(of[a] & of[b]) / len(of[a] | of[b]), (a, b) == ("P00", "P01"))
                for a, b in combinations(sorted(of), 2) if len(of[a] & of[b]) >= least}
    got = [tuple(r) for r in co_reviewed_products(reviews, products, links, least).collect()]
    assert len(got) == len(expected) and set(got) == expected
