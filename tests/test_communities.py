"""Communities against the rules that a right division keeps, worked out link by link."""

import os
from collections import Counter, defaultdict

import pandas as pd

from prodlens import jobs


def assert_right(got, links, vertices):
    """``got`` maps each vertex to its community; links are pairs in any direction."""
    links = {tuple(sorted(x)) for x in links if None not in x and x[0] != x[1]}
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    assert got.keys() == set(vertices) | near.keys()
    members = defaultdict(set)
    for v, c in got.items():
        members[c].add(v)
    for name, group in members.items():
        assert name == min(group)
        seen, todo = {name}, [name]
        while todo:
            new = near[todo.pop()] & group - seen
            seen |= new
            todo += new
        assert seen == group
    ends, total = 2 * len(links), Counter()
    for v, c in got.items():
        total[c] += len(near[v])
    between = Counter(frozenset((got[a], got[b])) for a, b in links if got[a] != got[b])
    for pair, n in between.items():
        a, b = pair
        assert ends * n <= total[a] * total[b]
    restless = 0
    for v, others in near.items():
        votes, k = Counter(got[o] for o in others), len(others)
        stay = ends * votes[got[v]] - k * (total[got[v]] - k)
        restless += any(ends * n - k * total[c] > stay for c, n in votes.items() if c != got[v])
    assert restless <= 0.01 * len(got)


def test_catalog_communities_keep_the_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = jobs.similar_communities(spark, folder).collect()
    products = {r.asin for r in jobs.Tables(spark, folder).products.select("asin").collect()}
    assert_right({r.asin: r.community for r in found}, [tuple(r) for r in jobs.resolve_similar(spark, folder).collect()], products)
