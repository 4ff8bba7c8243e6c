"""Graph algorithms against brute force on small graphs the test builds."""

import random

import numpy as np

import pytest

from prodlens.operators import graph as gr
from prodlens.operators import similarity as sim

# Invented product keys; "g" is isolated, "h" only listed by others, a self link and a repeat.
LINKS = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "e"), ("a", "b"), ("f", "c"), ("b", "h")]
PRODUCTS = ["a", "b", "c", "d", "e", "f", "g", "h"]


def frames(spark):
    links = spark.createDataFrame(sorted(set(LINKS)), "product_asin string, similar_asin string")
    products = spark.createDataFrame([(i, p) for i, p in enumerate(PRODUCTS)], "id bigint, asin string")
    return links, products


def test_components(spark):
    links, products = frames(spark)
    got = {r.asin: (r.component, r.component_size) for r in gr.similar_components(links, products).collect()}
    assert got == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "f": ("a", 5), "h": ("a", 5),
                   "d": ("d", 2), "e": ("d", 2), "g": ("g", 1)}


def test_pagerank_that_has_not_settled_is_an_error(spark):
    with pytest.raises(RuntimeError, match="after 2 steps"):
        gr.similar_pagerank(*frames(spark), max_steps=2)


def test_pagerank_matches_power_iteration(spark):
    links, products = frames(spark)
    got = {r.asin: r.rank for r in gr.similar_pagerank(links, products).collect()}
    idx = {p: i for i, p in enumerate(PRODUCTS)}
    edges = [(idx[u], idx[v]) for u, v in set(LINKS) if u != v]
    n = len(PRODUCTS)
    out = np.zeros(n)
    for u, _ in edges:
        out[u] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = np.zeros(n)
        for u, v in edges:
            s[v] += r[u] / out[u]
        r = 0.15 / n + 0.85 * (s + r[out == 0].sum() / n)
    for p, i in idx.items():
        assert abs(got[p] - r[i]) <= 1e-6 * r[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_hop_distance(spark):
    links, _ = frames(spark)
    got = {r.asin: r.hops for r in gr.similar_hop_distance(links, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "h": 2}


def test_reciprocal_and_two_hop(spark):
    links, _ = frames(spark)
    both = spark.createDataFrame([("x", "y"), ("y", "x"), ("x", "y"), ("z", "z")], "product_asin string, similar_asin string")
    assert [tuple(r) for r in gr.reciprocal_similar_pairs(both).collect()] == [("x", "y")]
    got = sorted(tuple(r) for r in gr.two_hop_similar(links).collect())
    assert got == [("a", "c", 1), ("a", "h", 1), ("b", "a", 1), ("c", "b", 1), ("f", "a", 1)]


def test_near_duplicates_match_all_pairs(spark):
    # Invented titles: editions of one work, a near miss and short titles that never take part.
    titles = [("1", "The Great Harbor Kingdom Stories Volume One"),
              ("2", "The Great Harbor Kingdom Stories Volume One (Paperback)"),
              ("3", "the great harbor kingdom stories volume one"),
              ("4", "The Great Harbor Kingdom Tales Volume Two"),
              ("5", "Short title"), ("6", None), ("7", "Café Ångström Déjà vu night songs")]
    catalog = spark.createDataFrame(titles, "asin string, title string")
    got = {(r.asin_a, r.asin_b): r.similarity for r in sim.title_near_duplicates(catalog, 0.8).collect()}
    words = {a: set(w.lower() for w in __import__("regex").findall(r"[\p{L}\p{Nd}]+", t))
             for a, t in titles if t}
    expect = {}
    for a in words:
        for b in words:
            if a < b and len(words[a]) >= 5 and len(words[b]) >= 5:
                j = len(words[a] & words[b]) / len(words[a] | words[b])
                if j >= 0.8:
                    expect[(a, b)] = j
    assert got.keys() == expect.keys()
    for k in got:
        assert abs(got[k] - expect[k]) < 1e-12


def test_titles_of_common_words_meet_only_when_alike(spark):
    """Invented titles of few different words: every word stands in hundreds of them, but hardly any two are alike."""
    draw = random.Random(3)
    titles = {tuple(sorted(draw.sample(range(60), draw.randint(8, 24)))) for _ in range(3000)}
    titles |= {t[1:] for t in list(titles)[:200]} | {(*t[:-1], 60) for t in list(titles)[:200]}
    sets = [set(t) for t in titles]
    catalog = spark.createDataFrame([(f"{i:04}", " ".join(f"w{w}" for w in t)) for i, t in enumerate(titles)], "asin string, title string")
    got = {(int(r.asin_a), int(r.asin_b)) for r in sim.title_near_duplicates(catalog).collect()}
    assert got == {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 10 * len(a & b) >= 9 * len(a | b)}
    assert len(got) > 200
    assert sim.candidate_pairs(sim.title_words(catalog), 0.9).count() < 3 * len(titles)


@pytest.mark.parametrize("size", [300, 1000])
def test_components_of_long_chains(spark, size):
    """The least key lies at one end and the others fall towards it: labels travel the whole chain."""
    keys = [0, *range(size - 1, 0, -1)]
    edges = spark.createDataFrame(list(zip(keys, keys[1:])), "a bigint, b bigint")
    found = gr.connected_components(edges).collect()
    assert sorted(r.vertex for r in found) == list(range(1, size))
    assert {r.component for r in found} == {0}
