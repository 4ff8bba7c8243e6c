"""Corpus operators on small rows, against brute force, exact round trips and odd input."""

import hashlib
import itertools
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers.models import Unigram

import corpus_pipeline
from prodlens.llm import exact_dedup, mixing, near_dedup, passages, scoring, search, sharding, tokens, toxicity, url_rules
from prodlens.llm.pieces import Lattice, Vocabulary, load_vocabulary

DOCS = "doc_id bigint, text string, lang string, source string, size int"


def documents(spark, rows):
    """Rows of id and text; the extra column has a name that operators use themselves."""
    return spark.createDataFrame([(i, t, ("en", None)[(i or 0) % 7 == 0], (None, "a", "b")[(i or 0) % 3], 7) for i, t in rows], DOCS)


def sentences(seed, n, words=40):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(400)}" for _ in range(words)) for _ in range(n)]


ODD = [None, "", " ", "\n\t", "one", "One", "é ▁ 漢\x00 \r\n  end ", "x" * 50_000, "a b " * 9000]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, list(enumerate(ODD + ODD + sentences(1, 5)))).union(documents(spark, [(3, ODD[3])]))


@pytest.fixture(scope="module")
def nothing(spark):
    return documents(spark, [(0, "")]).limit(0)


@pytest.mark.parametrize("largest", [True, False])
def test_exact_duplicates(odd, largest):
    texts = [(r.doc_id, r.text or "") for r in odd.collect()]
    rows = exact_dedup.duplicate_groups(odd, largest, salts=3).collect()
    pick, groups = (max if largest else min), {}
    for i, t in texts:
        groups.setdefault(hashlib.sha256(t.encode()).hexdigest(), []).append(i)
    assert len(rows) == len(texts)
    assert all(r.keep_id == pick(groups[r.text_sha256]) and r.group_size == len(groups[r.text_sha256]) for r in rows)
    kept = sorted(r.doc_id for r in rows if r.kept)
    assert kept == sorted(map(pick, groups.values()))
    stays = exact_dedup.distinct_documents(odd, largest, salts=3)
    assert stays.columns == odd.columns and sorted(r.doc_id for r in stays.collect()) == kept


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    rows = [(i, f"s{i % 4}" if i % 5 else None, draw.randrange(0, 60) if i % 4 else 400) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.mixed(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mixed(docs).collect()))
    by = {}
    for r in got:
        assert 0 <= r.copies <= 3
        by.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.copies * r.size
    assert math.isclose(sum(t for t, _, _ in by.values()), sum(r[2] for r in rows))
    assert all(t <= 3 * s + 1e-6 and abs(taken - t) <= 400 for t, taken, s in by.values())


def test_mix_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 5)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 970, "b": 30, None: 15})


def test_mix_emits_whole_rows(spark, odd):
    """Rows with repeated ids come as often as the sampling says, with their own text."""
    mix = mixing.mixed_documents(odd)
    want = mixing.mixed(odd.drop("size").withColumn("size", mixing.word_count())).where("copies > 0")
    assert mix.columns == odd.columns and {r.source for r in mix.collect()} == {r.source for r in want.collect()}
    assert mix.select("doc_id", "text").distinct().exceptAll(odd.select("doc_id", "text").distinct()).count() == 0


def test_rebalancing_evens_shards():
    draw = random.Random(2)
    size = {s: draw.randrange(1, 900) for s in range(2000)}
    first = sharding.rebalance({s: s % 5 for s in size}, size, 5)
    grown = sharding.rebalance(first, size, 6)
    for slots, shards in ((first, 5), (grown, 6)):
        total = Counter()
        for s, shard in slots.items():
            total[shard] += size[s]
        fullest, gap = max(total, key=total.get), max(total.values()) - min(total.values())
        assert len(total) == shards and gap < 900
        assert gap <= min(size[s] for s in slots if slots[s] == fullest)  # no single move helps
    assert sum(first[s] != grown[s] for s in size) < len(size) / 3


def test_near_groups_equal_brute_force(spark, odd):
    draw, texts = random.Random(3), sentences(4, 25)
    for t in texts[:12]:
        for _ in range(6):
            words = t.split()
            for _ in range(draw.randrange(0, 4)):
                words[draw.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    rows = list(enumerate(texts + ODD))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_groups(documents(spark, rows), 4, 0.7, most_shingles=300).collect()}
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and len(sets[a] & sets[b]) >= 0.7 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    stays = near_dedup.without_near_duplicates(odd)
    assert stays.columns == odd.columns and stays.count() < odd.count()


@pytest.mark.parametrize("keep_first, most_around", [(True, 4096), (False, 4096), (True, 1), (False, 1)])
def test_repeated_passages_equal_brute_force(spark, keep_first, most_around):
    shared, own = sentences(6, 2, 90), sentences(7, 12, 50)
    texts = [own[i] + shared[i % 2][i * 3:] + own[-i] for i in range(8)] + [own[8] * 3, own[9], own[9], "ab" * 400, None, "É" + shared[0]]
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    places = {}
    for i, b in data.items():
        for p in range(len(b) - 255):
            places.setdefault(b[p:p + 256], []).append((i, p))
    gone = {i: set() for i in data}
    for found in places.values():
        for i, p in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[i].update(range(p, p + 256))
    spans = passages.repeated_spans(documents(spark, list(enumerate(texts))), 256, keep_first, most_around).collect()
    got = {i: set() for i in data}
    for r in spans:
        got[r.doc_id].update(range(r.begin, r.end))
    assert got == gone


def test_tokens_round_trip(odd):
    vocabulary = load_vocabulary()
    both = tokens.decoded(tokens.encoded(odd, vocabulary), vocabulary)
    assert both.where("NOT text <=> decoded").count() == 0
    assert both.where("text = '' AND size(token_ids) > 0").count() == 0


def test_lattice_equals_all_segmentations():
    vocabulary = load_vocabulary()
    score = dict(zip(vocabulary.pieces, vocabulary.scores))
    units = [" the", " onthe", " é漢x", "  a", " "]

    def ways(text):
        if not text:
            yield 0.0
        for n in range(1, len(text) + 1):
            if (s := score.get(text[:n], vocabulary.byte_score * len(text[:n].encode()) if n == 1 else None)) is not None:
                yield from (s + rest for rest in ways(text[n:]))

    lattice = Lattice(vocabulary)
    lattice.read(units)
    found = [list(ways(u)) for u in units]
    assert np.allclose(lattice.likelihood(), [math.log(sum(map(math.exp, w))) for w in found])
    by_id = dict(zip(vocabulary.ids, vocabulary.scores)) | dict.fromkeys(vocabulary.byte_ids, vocabulary.byte_score)
    ids, sizes = lattice.best()
    best = [sum(by_id[i] for i in part) for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert np.allclose(best, [max(w) for w in found])


def test_scores_prefer_known_text(spark):
    rows = list(enumerate(["the cat sat on the mat"] * 30 + ["the mat sat on the cat", "zq xv kj wq pf gz", None]))
    docs = documents(spark, rows).withColumn("held_out", F.col("doc_id") >= 30)
    got = {r.doc_id: r for r in scoring.scored(docs, load_vocabulary()).collect()}
    assert len(got) == 33 and got[0].train_tokens == 210
    assert (got[30].n_tokens, got[30].n_known, got[31].n_known, got[32].n_tokens) == (7, 7, 1, 1)
    assert got[31].score < got[30].score < got[32].score < 0
    counts = {"the": 60, "cat": 30, "sat": 30, "on": 30, "mat": 30, "": 30}
    base = sum(math.log10((counts[w] + 0.5) / (210 + 3.5)) for w in ["the", "cat", "sat", "on", "the", "mat", ""])
    assert got[0].base_score == pytest.approx(base)


@pytest.mark.parametrize("frequent", [1, 1 << 16])
def test_scores_by_a_plain_reading(spark, monkeypatch, frequent):
    """The same scores with all words frequent and with all rare, from counts and word likelihoods by hand."""
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    rows = [(i, t, lang, i % 4 == 1) for i, (t, lang) in enumerate(
        [("a b a", "en"), ("a a a zz", "en"), ("c d", "de"), ("b", "de"), ("", "de"), ("a c yy c", None), (None, "fr"), ("d d", None)] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    got = {r.doc_id: r.score for r in scoring.scored(docs, load_vocabulary()).collect()}

    counts, texts = {}, Counter(lang for _, _, lang, out in rows if not out)
    for _, text, lang, out in rows:
        counts.setdefault(lang, Counter()).update({} if out else [*(text or "").split(), None])
    total = sum(counts.values(), Counter())
    seen = [w for w in total if w is not None]
    fitted = scoring.fitted_pieces(spark.createDataFrame([(w,) for w in seen], "word string"), load_vocabulary())
    lattice = Lattice(fitted)
    words = sorted({w for _, t, _, _ in rows for w in (t or "").split()})
    lattice.read([" " + w for w in words])
    likelihood = dict(zip(words, np.exp(lattice.likelihood())))
    n, distinct = total.total(), len(total)
    end = (total[None] + 1) / (n + 2)

    def p(word, lang):
        base = end if word is None else (1 - end) * likelihood[word]
        overall = (total[word] + (distinct + 1) * base) / (n + distinct + 1)
        own = len([w for w in counts[lang] if counts[lang][w]]) + 1
        return (counts[lang][word] + own * overall) / (counts[lang].total() + own)

    def text_in(tokens, lang):
        score = 0
        for urn in scoring.URNS:
            drawn, chance = Counter(), 1
            for k, w in enumerate(tokens):
                chance *= (urn * p(w, lang) + drawn[w]) / (urn + k)
                drawn[w] += 1
            score += chance / len(scoring.URNS)
        return score

    assert all(sum(p(w, lang) for w in (None, *seen)) < 1 for lang in counts)
    for i, text, lang, _ in rows:
        tokens = [*(text or "").split(), None]
        chance = sum((texts[k] + 1) * text_in(tokens, k) for k in counts) / sum(texts[k] + 1 for k in counts)
        assert got[i] == pytest.approx(math.log10(chance), rel=1e-6)


def test_every_language_has_its_own_counts(spark):
    # Invented languages of unlike size, the last two with 3 texts each; all their words are rare beside the first one's.
    rows = [(k * 1000 + i, " ".join(f"{'abcdefghij'[k]}{(i * 7 + j) % 40}" for j in range(20)), f"l{k}", False)
            for k in range(10) for i in range(3 if k > 7 else 20)]
    rows += [(20_000 + i, "common " * 20_000, "l0", False) for i in range(100)]
    rows += [(30_000, "i1 i2 i3 i4 i5 i6", None, True), (30_001, "i1 i2 i3 j4 j5 j6", None, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    got = {r.doc_id: r.score for r in scoring.scored(docs, load_vocabulary()).where("doc_id >= 30000").collect()}
    assert got[30_000] > got[30_001] + 2


def test_search_equals_brute_force(spark):
    draw = random.Random(8)
    rows = [(i, [float(draw.randrange(-4, 5)) / 8 for _ in range(6)]) for i in range(150)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [math.inf] * 6), (904, [1.0, 2.0])]
    vectors = search.whole_vectors(spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<float>"))
    got = sorted(map(tuple, search.nearest(vectors.where("vec_id % 20 = 0"), vectors).collect()))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in range(0, 150, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_toxicity_on_held_out_documents(spark):
    """Texts and categories are made up for the test."""
    draw, rows, labels = random.Random(9), [], []
    for i, text in enumerate(sentences(10, 600)):
        insult, threat = i % 4 == 0, i % 8 == 0
        text = text.translate(str.maketrans("0123456789", "abcdefghij"))
        rows.append((i, text + " Blockhead!" * insult + " beware" * threat))
        labels.append((i, int(insult), int(threat)))
    docs = documents(spark, rows + [(1000, None), (1001, "")])
    known = spark.createDataFrame(labels, "doc_id bigint, insult int, threat int")
    chain = toxicity.ClassifierChain(("insult", "threat")).fit(docs, known.where("doc_id < 400"))
    got = {r.doc_id: r for r in chain.transform(docs).collect()}
    right = sum((got[i].p_insult > 0.5) == a and (got[i].p_threat > 0.5) == b for i, a, b in labels[400:])
    assert right >= 196 and len(got) == 602 and got[1000].p_insult == got[1001].p_insult < 0.5
    assert toxicity.ClassifierChain().fit(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).models == []


def test_url_rules(spark):
    urls = ["http://a.EXAMPLE.org/es/x?q", "https://example.org/en/1", "x://notexample.org/es/", "http://org", "b.com/de/", None,
            "http://z.com/de/1#t", "http://com/fr/", "http://u.net/fr/", "http://example.org/es", "http://a.example.org/es/x"]
    listed = spark.createDataFrame(list(url_rules.RULES), "host string, path string, verdict string")
    pages = url_rules.with_host_and_path(spark.createDataFrame(list(enumerate(urls + urls[:2])), "page_id bigint, url string"))
    got = {r.page_id: r for r in url_rules.judged(pages, listed, at_once=2).collect()}
    for i, r in got.items():
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES if ("." + r.host).endswith("." + h) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), urls[i % len(urls)]
    assert len(got) == 13 and got[0].host == "a.example.org" and got[0].path == "/es/x" and got[5].host == ""


def test_large_group_of_near_copies():
    """Sets just too different to link, and one chain of links through as many: all pairs are told apart in a few seconds."""
    draw = np.random.default_rng(5)
    common, own = np.arange(400), 1000 + np.arange(800 * 40).reshape(800, 40)
    apart = [np.concatenate([np.sort(draw.choice(common, 360, replace=False)), more]) for more in own]
    linked = [np.arange(5000 + 5 * i, 5400 + 5 * i) for i in range(800)]
    sets = [*apart, *linked]
    begin = time.process_time()
    groups = near_dedup.similar_groups(sets, [len(s) for s in sets], 0.85)
    assert time.process_time() - begin < 6
    assert len(set(groups[:800])) == 800 and len(set(groups[800:])) == 1 and not set(groups[:800]) & set(groups[800:])


def test_null_and_repeated_ids(spark):
    """Each row counts for itself, under the id it came with."""
    long = sentences(11, 1, 150)[0]
    docs = documents(spark, [(1, long), (1, long), (None, long), (None, None), (3, "two words"), (3, long + " more"), (4, "two")])
    left = passages.without_repeats(docs, keep_first=False).select("doc_id", F.length("kept")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, 0), (1, 0), (None, 0), (None, 0), (3, 9), (3, 5), (4, 3)])
    groups = [(r.doc_id, r.component_id) for r in near_dedup.near_groups(docs).collect()]
    assert Counter(groups) == Counter([(1, 1), (1, 1), (None, 1), (None, None), (3, 3), (3, 1), (4, 4)])
    stays = near_dedup.without_near_duplicates(docs)
    assert Counter(r.doc_id for r in stays.collect()) == Counter([1, None, 3, 4]) and stays.columns == docs.columns
    scores = scoring.scored(docs.withColumn("held_out", F.lit(False)), load_vocabulary()).collect()
    assert sorted(r.n_tokens for r in scores) == [1, 2, 3, 151, 151, 151, 152]
    assert len({r.score for r in scores if r.n_tokens == 151}) == 1
    vectors = spark.createDataFrame([(0, [1.0]), (None, [9.0]), (1, [2.0]), (1, [2.0]), (2, []), (3, [])], "vec_id bigint, embedding array<double>")
    whole = search.whole_vectors(vectors)
    assert sorted(map(tuple, search.nearest(whole.where("vec_id IN (0, 2)"), whole).collect())) == [(0, 1, 1, 2 * 256 ** 2), (2, 1, 3, 0)]


def test_empty_tables(nothing):
    assert exact_dedup.duplicate_groups(nothing).count() == exact_dedup.distinct_documents(nothing).count() == 0
    assert mixing.mixed_documents(nothing).count() == near_dedup.near_groups(nothing).count() == 0
    assert passages.without_repeats(nothing).count() == tokens.encoded(nothing, load_vocabulary()).count() == 0
    assert scoring.scored(nothing.withColumn("held_out", F.lit(False)), load_vocabulary()).count() == 0


def test_pipeline_stages(spark, odd, scratch):
    spark.createDataFrame([(i, 1, int(i > 20)) for i in range(23)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    odd.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).where("token_ids IS NULL AND text IS NOT NULL").count() == 0


def test_unigram_ids_equal_those_of_the_usual_encoder(spark):
    """A small made-up vocabulary of scores, read by another library's encoder too."""
    draw = random.Random(12)
    pieces = sorted({"▁", *"abcd", *(draw.choice(["", "▁"]) + "".join(draw.choices("abcd", k=draw.randrange(1, 5))) for _ in range(60))})
    scores = [-draw.uniform(2, 9) - (len(p) == 1) * 4 for p in pieces]
    usual = Unigram([("<unk>", -99.0), *zip(pieces, scores)], 0)
    vocabulary = Vocabulary([p.replace("▁", " ") for p in pieces], np.arange(1, len(pieces) + 1), np.array(scores), np.arange(1000, 1256), -99.0)
    texts = [" ".join("".join(draw.choices("abcd", k=draw.randrange(1, 12))) for _ in range(draw.randrange(1, 9))) for _ in range(50)]
    got = {r.doc_id: r.token_ids for r in tokens.encoded(documents(spark, list(enumerate(texts))), vocabulary).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [usual.token_to_id(t.value) for word in text.split() for t in usual.tokenize("▁" + word)]


def test_slot_map_is_edited_from_version_to_version(spark, odd, nothing, scratch):
    def shards_after(docs, shards):
        slot_map = sharding.balanced_map(spark, sharding.sized(docs, 64), scratch, shards, 64)
        return slot_map, sharding.placed(docs, slot_map, 64).collect()

    docs = documents(spark, list(enumerate(sentences(13, 400))))
    first, rows = shards_after(docs, 4)
    sizes, of_slots = Counter(), Counter()
    for r in rows:
        sizes[r.shard] += r.size
        of_slots[r.virtual_slot] += r.size
    # Whole slots move, so shards come as near as the size of one.
    assert len(rows) == 400 and max(sizes.values()) - min(sizes.values()) < max(of_slots.values())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    before = dict(map(tuple, first.collect()))
    grown, rows = shards_after(docs, 5)
    moved = {s for s, shard in map(tuple, grown.collect()) if before[s] != shard}
    assert {r.shard for r in rows} == set(range(5)) and len(moved) < 64 / 3
    assert dict(map(tuple, sharding.read_map(spark, scratch, 1).collect())) == before

    # Null texts, repeated rows and ids; then a table without rows leaves the map as it was.
    _, rows = shards_after(odd, 5)
    expected = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in odd.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    last = sharding.read_map(spark, scratch).collect()
    empty, rows = shards_after(nothing, 5)
    assert not rows and sorted(empty.collect()) == sorted(last)
