"""Benchmark decontamination, importance resampling and the source audit against plain readings of their rules."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from prodlens.llm import decontamination, divergence, resampling

DOCS = "doc_id bigint, text string, lang string, source string, rest int, spans string, rank int"
ODD = [None, "", " ", "\n\t", "--", "one", "One", "é ▁ 漢\x00 \r\n  end ", "x" * 50_000, "a b " * 9000, "a b " * 9000]


def invented(seed, n, words=40, vocabulary=60):
    """Made-up texts with capitals, digits and punctuation."""
    draw = random.Random(seed)
    return ["".join(draw.choice([" ", ", ", "\n", " -- "]) + draw.choice([str.upper, str.title, str])(f"wé{draw.randrange(vocabulary)}")
                    for _ in range(draw.randrange(1, words))) for _ in range(n)]


def documents(spark, texts, ids=None):
    """Rows whose further columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, ("en", None, "de")[k % 3], (None, "a", "b", "c", "")[k % 5], 7, "s", 1)
                                  for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))], DOCS)


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, lower(text))


@pytest.fixture(scope="module")
def items(spark):
    texts = invented(9, 30) + ["one", "", None, "a b a b", "x" * 50_000]
    return spark.createDataFrame([(i % 33, t) for i, t in enumerate(texts)] + [(None, "end")], "item_id bigint, text string")


def passages(text, items, width):
    """Word places of ``text`` inside a window of any item, and the items."""
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(width, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), hit, found - {None}


@pytest.mark.parametrize("width, most_windows", [(3, 100_000), (2, 300)])
def test_item_passages(spark, items, width, most_windows):
    texts = ODD + invented(1, 60) + [f"Before it. {t} And after!" for t in invented(9, 5)]
    docs = documents(spark, texts, [None, 3, 3, *range(3, len(texts))])
    known = [tuple(r) for r in items.collect()]
    got = decontamination.item_passages(docs, items, width, most_windows)
    got = got.withColumn("covered", decontamination.words_covered("spans")).collect()
    expected = [(r.doc_id, *passages(r.text, known, width)) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_words, r.covered, tuple(sorted(r["items"]))) for r in got) == \
        Counter((i, n, len(hit), tuple(sorted(found))) for i, n, hit, found in expected)


def test_decontaminated_texts(spark, items):
    item = "Which river, of all, runs through the old town?"
    few = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    docs = documents(spark, [f"(So they asked) {item} Nobody knew the answer, and nobody went to look for it.", item, "Clean text. ", None, ""])
    got = decontamination.decontaminated(docs, few, width=5)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [
        (0, "(So they asked? Nobody knew the answer, and nobody went to look for it."), (2, "Clean text. "), (3, None), (4, "")]


def test_no_items_or_no_documents(spark, items):
    docs = documents(spark, ODD)
    assert all(r.n_words == len(words(t)) and not r.spans for r, t in
               zip(decontamination.item_passages(docs, items.limit(0)).orderBy("doc_id").collect(), ODD))
    assert decontamination.item_passages(docs.limit(0), items).isEmpty()
    assert resampling.draws(docs.limit(0), items).isEmpty()
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def expected_draws(rows, target, percent, least, longest, buckets):
    def codes(text):
        w = words(text)
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(c for x in texts for c in codes(x)[1]) for texts in ([x for _, x in rows], target))
    big_s, big_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    found = []
    for i, text in rows:
        n, own = codes(text)
        weight = sum(math.floor(1000 * math.log((t[c] + 1) * big_s / ((s[c] + 1) * big_t))) for c in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((r for r in found if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): k for k, r in enumerate(fit[:len(fit) * percent // 100], 1)}
    return Counter((*r[:1], *r[2:], ranks.get(id(r))) for r in found)


@pytest.mark.parametrize("longest", [1, 3])
def test_draws(spark, items, longest):
    texts = ODD + invented(2, 300)
    docs = documents(spark, texts, [None, 5, 5, *range(3, len(texts))])
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = resampling.draws(docs, items, percent=30, least_words=8, longest=longest, buckets=50)
    assert Counter(map(tuple, got.collect())) == expected_draws(rows, [r.text for r in items.collect()], 30, 8, longest, 50)
    drawn = resampling.resampled(docs, items, percent=30, least_words=8, longest=longest, buckets=50)
    assert drawn.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in drawn.collect()) == sorted(
        (r.doc_id, texts[r.doc_id]) for r in got.where("rank > 0").collect())


def expected_divergence(rows, least, most):
    times, documents_of, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        groups[lang].add(source)
        times[lang, source].update(found)
        documents_of[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents_of[lang].items() if n >= least]

        def shares(count):
            base = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // base for t in kept}

        p = {s: shares(times[lang, s]) for s in sources}
        q = shares(sum((times[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if times[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [2, 5, 10_000])
def test_source_divergence(spark, least):
    draw = random.Random(4)
    texts = ODD + [" ".join(draw.choice("Abc dé fgh Ij k-l m0n öp q r s t u v w".split()) * draw.choice([1, 2]) for _ in range(draw.randrange(9)))
                   for _ in range(200)]
    docs = documents(spark, texts)
    rows = [(r.text, r.lang or "", r.source or "") for r in docs.collect()]
    got = divergence.source_divergence(docs.repartition(3), least, 4).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected_divergence(rows, least, 4)
