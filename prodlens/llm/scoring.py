"""Log probability of texts under a subword language model learnt from the corpus.

The probability of a word starts from an existing vocabulary of pieces: their scores
weigh every way to split the word, and the forward recursion over the lattice sums all
of them.  The training words re-weigh the pieces once by how often each is expected in
them, so the pieces' shares, and with them those of all words, add up to one.  The end of a
text has a fixed share of that base, as large as in training, and the words have the rest.  On
top lie the counts of the words and ends themselves, first of the whole corpus, then of the text's
language: a count has the share of what was seen, and the base the share that new words had while
learning.  In a text, a word that came once is likely to come again: each
token is drawn from an urn that returns it with a copy, averaged over a few urn sizes.
The probability of a text is the mean over the languages, weighed by their numbers of texts.  Languages
whose part would be negligible by the text's frequent words (``NEGLIGIBLE``) are left out, which can only lower it.
Training texts without a ``lang`` form a language of their own.

The corpus is counted whole.  Frequent words, those with more than one in
``FREQUENT`` tokens and so fewer than that in number, travel with the job; all others
meet their weights in a join.  Both follow the same formula, so the line between them changes no score.

Words are lower-cased (A-Z) runs of anything but white space, and each text ends in one
more token.  A null or empty text has only that token.  Rows with a null or repeated id are
scored, and learnt from, one by one.  Training texts are those whose
``held_out`` is false.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.pieces import Lattice, Vocabulary, load_vocabulary
from prodlens.llm.tables import read_corpus, stored, with_given_ids, with_own_ids
from prodlens.llm.words import lists, parts, split_words

FREQUENT = 1 << 16
URNS = (100.0, 1_000.0, 10_000.0)
READ_AT_ONCE = 20_000
NEGLIGIBLE = 15.0


@dataclass
class Totals:
    """Tokens and distinct tokens in training, overall and per language, and the texts of each language."""

    tokens: int
    distinct: int
    by_language: np.ndarray
    distinct_by_language: np.ndarray
    ends: np.ndarray

    def base(self, count):
        """log10 probability of a token by its count alone."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def _end_share(self) -> float:
        return (self.ends.sum() + 1) / (self.tokens + 2)

    # A token's log probability in a language is overall() + shift() + gain(), and one that the
    # language lacks gains nothing: only the languages that have a word are kept with it.

    def overall(self, times, base):
        """Log probability in the whole corpus of tokens that came ``times``, over a log ``base``."""
        new = self.distinct + 1
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(times), np.log(new) + base) - np.log(self.tokens + new)

    def words(self, times, likelihood):
        """The same for words, given the log likelihood of their letters."""
        return self.overall(times, likelihood + np.log1p(-self._end_share()))

    def shift(self) -> np.ndarray:
        """What each language leaves to tokens that are new in it."""
        new = self.distinct_by_language + 1
        return np.log(new / (self.by_language + new))

    def gain(self, count, language, overall):
        """What a token's ``count`` in a language adds."""
        return np.log1p(count / ((self.distinct_by_language[language] + 1) * np.exp(overall)))

    def end(self) -> np.ndarray:
        """Log probability that a text ends, per language."""
        overall = self.overall(self.ends.sum(), np.log(self._end_share()))
        return overall + self.shift() + self.gain(self.ends, np.arange(len(self.ends)), overall)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series above 8; smaller arguments are raised first."""
    x = np.asarray(x, float)
    lift = np.zeros_like(x)
    for k in range(8):
        lift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - lift


def word_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Each text's distinct words: text, hash, number, and a place where the word stands."""
    words = split_words(texts)
    order = np.lexsort((words.hashes, words.text))
    text, hashes = words.text[order], words.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    cut = np.flatnonzero(new)
    return text[cut], hashes[cut], np.diff(np.append(cut, len(text))), order[cut]


def _count_words(names: list[str | None]):
    """Words of a batch with their training counts, a row per language; words of held-out texts alone have one row and count 0."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words = split_words(batch.column("text"))
            known, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            language = pc.index_in(batch.column("lang"), value_set=pa.array(names, pa.string())).fill_null(0).to_numpy(zero_copy_only=False)
            train = ~batch.column("held_out").to_numpy(zero_copy_only=False)[words.text]
            pairs, times = np.unique(which[train] * len(names) + language[words.text[train]], return_counts=True)
            word, spoken = np.divmod(pairs, len(names))
            unseen = np.setdiff1d(np.arange(len(known)), word)
            text = [words.data[words.starts[i]:words.ends[i]].tobytes().lower().decode() for i in first]
            word, none = np.concatenate([word, unseen]).astype(np.int64), np.zeros(len(unseen), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known.view(np.int64)[word]), pa.array(text, pa.string()).take(pa.array(word)),
                 pa.array(np.concatenate([spoken, none]).astype(np.int32)), pa.array(np.concatenate([times, none]).astype(np.int64))],
                ["hash", "word", "language", "n"])
    return rows


def _lattices(batches: Iterator[pa.RecordBatch], lattice: Lattice) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, READ_AT_ONCE):
            part = batch.slice(at, READ_AT_ONCE)
            lattice.read([" " + w for w in part.column("word").to_pylist()])
            yield part


def fitted_pieces(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """The vocabulary with its pieces weighed by their expected number in ``words``."""
    size = len(vocabulary.pieces) + 1

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(vocabulary), np.zeros(size)
        for _ in _lattices(batches, lattice):
            total += lattice.expected_pieces()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "times"])

    found = words.select("word").mapInArrow(expect, "piece bigint, times double").groupBy("piece").agg(F.sum("times").alias("times"))
    times = np.full(size, 0.01)
    for row in found.collect():  # one row per piece of the vocabulary at most
        times[row.piece] += row.times
    logs = np.log(times / times.sum())
    return replace(vocabulary, scores=logs[:-1], byte_score=float(logs[-1] - np.log(256)))


def _drawn_again(urn: float, logs, count):
    """What the draws after a token's first add to the log probability of ``count`` draws from an urn."""
    x = urn * np.exp(logs)
    return log_gamma(x + count) - log_gamma(x + 1)


def _drawn_again_sql(urn: float) -> Column:
    """The same for the columns ``log_p`` and ``count``."""
    def add(total: Column, k: Column) -> Column:
        return total + F.log(urn * F.exp("log_p") + k)
    return F.when(F.col("count") > 1, F.aggregate(F.sequence(F.lit(1), F.col("count") - 1), F.lit(0.0), add)).otherwise(0.0)


@dataclass
class Frequent:
    """The frequent words by hash, each with its languages, and what texts look like by them alone."""

    hashes: np.ndarray
    times: np.ndarray
    overall: np.ndarray
    sizes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    shift: np.ndarray
    prior: np.ndarray

    def __post_init__(self):
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.keys = np.repeat(np.arange(len(self.sizes)), self.sizes) * len(self.shift) + self.languages

    def read(self, texts: pa.Array):
        """Each text's distinct words, where the frequent ones stand, and the languages worth reading each text in."""
        text, hashes, count, _ = word_counts(texts)
        hashes = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        hit = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        inside, which, c = text[hit], at[hit], count[hit]
        size = self.sizes[which]
        word = np.repeat(np.arange(len(which)), size)
        entry = np.arange(len(word)) + np.repeat(self.begins[which] - (np.cumsum(size) - size), size)
        n, several = len(texts), len(self.shift)
        gained = np.bincount(inside[word] * several + self.languages[entry], c[word] * self.gains[entry], n * several).reshape(n, several)
        likely = gained + np.bincount(inside, c, n)[:, None] * self.shift + self.prior
        return text, hashes, count, at, hit, np.nonzero(likely >= likely.max(1, initial=-np.inf)[:, None] - NEGLIGIBLE)

    def logs(self, which: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Log probability of frequent words, each in one language."""
        own = which * len(self.shift) + language
        at = np.minimum(np.searchsorted(self.keys, own), max(len(self.keys) - 1, 0))
        gain = np.where(self.keys[at] == own, self.gains[at], 0.0) if len(self.keys) else 0.0
        return self.overall[which] + self.shift[language] + gain


def _per_reading(text: np.ndarray, reading: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeat the words of each text for each of its readings: numbers of the words and of the readings."""
    size = np.bincount(reading, minlength=n)
    times = size[text]
    word = np.repeat(np.arange(len(text)), times)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(times) - times, times)
    return word, (np.cumsum(size) - size)[text[word]] + nth


def scored(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for ``docs`` with
    ``doc_id, text, lang, held_out``."""
    docs, names = with_own_ids(docs.select("doc_id", "text", "lang", "held_out"))
    texts = docs.where("NOT held_out").groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # one row per language
    names_of = [r.lang for r in texts] or [None]
    ends = np.array([r["count"] for r in texts] or [0])

    words = stored(docs.mapInArrow(_count_words(names_of), "hash bigint, word string, language int, n bigint")
                   .groupBy("hash", "language").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
                   .groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("times"),
                                        F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("language", "n")))).alias("counts")), "word_counts")
    seen = words.where("times > 0")
    by_language, distinct_by_language = ends.copy(), (ends > 0).astype(np.int64)
    for row in seen.select(F.inline("counts")).groupBy("language").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect():
        by_language[row.language] += row.n
        distinct_by_language[row.language] += row.distinct
    totals = Totals(int(by_language.sum()), seen.count() + int(ends.any()), by_language, distinct_by_language, ends)
    fitted = fitted_pieces(seen, vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(fitted)
        for part in _lattices(batches, lattice):
            overall = totals.words(part.column("times").to_numpy(), lattice.likelihood())
            counts = part.column("counts")
            size, each = counts.value_lengths().to_numpy(), counts.flatten()
            language = each.field("language").to_numpy()
            gains = totals.gain(each.field("n").to_numpy(), language, np.repeat(overall, size))
            yield pa.RecordBatch.from_arrays([part.column("hash"), part.column("times"), pa.array(overall), lists(language, size), lists(gains, size)],
                                             ["hash", "times", "overall", "languages", "gains"])

    weighed = stored(words.mapInArrow(weigh, "hash bigint, times bigint, overall double, languages array<int>, gains array<double>"), "word_weights")
    often = F.col("times") > totals.tokens / FREQUENT
    rows = weighed.where(often).orderBy("hash").toPandas()  # fewer than FREQUENT rows
    frequent = Frequent(
        rows.hash.to_numpy(np.int64), rows.times.to_numpy(np.int64), rows.overall.to_numpy(float), np.array([len(x) for x in rows.languages], np.int64),
        np.concatenate([np.zeros(0, np.int64), *rows.languages]).astype(np.int64), np.concatenate([np.zeros(0), *rows.gains]),
        totals.shift(), np.log((ends + 1) / (ends + 1).sum()))
    end_logs = totals.end()

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            text, hashes, count, _, hit, (reading, language) = frequent.read(batch.column("text"))
            text, hashes, count = text[~hit], hashes[~hit], count[~hit]
            word, place = _per_reading(text, reading, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[word])), pa.array(hashes[word]), pa.array(language[place].astype(np.int32)),
                 pa.array(count[word].astype(np.int32))], ["doc_id", "hash", "language", "count"])

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            n, several = batch.num_rows, len(ends)
            text, _, count, at, hit, (reading, language) = frequent.read(batch.column("text"))
            tokens, distinct = np.bincount(text, count, n) + 1, np.bincount(text, minlength=n) + 1
            text, at, count = text[hit], at[hit], count[hit]
            word, place = _per_reading(text, reading, n)
            logs, size = frequent.logs(at[word], language[place]), len(reading)
            # Sums over the rare words come per text and language.
            rare = batch.column("rare")
            where = np.repeat(np.arange(n), rare.value_lengths().fill_null(0).to_numpy()) * several + rare.flatten().field("language").to_numpy()
            where = np.searchsorted(reading * several + language, where)
            of_rare = [np.bincount(where, rare.flatten().field(c).to_numpy(), size) for c in ("first", *(f"again_{i}" for i in range(len(URNS))))]
            first = np.bincount(place, logs, size) + end_logs[language] + frequent.prior[language] + of_rare[0]
            urns = [first + distinct[reading] * np.log(s) + np.bincount(place, _drawn_again(s, logs, count[word]), size) + again
                    + log_gamma(np.full(size, s)) - log_gamma(s + tokens[reading]) for s, again in zip(URNS, of_rare[1:])]
            score = np.full(n, -np.inf)
            np.logaddexp.at(score, reading, np.logaddexp.reduce(urns) - np.log(len(URNS)))
            base = np.bincount(text, count * totals.base(frequent.times[at]), n) + totals.base(ends.sum()) + batch.column("rare_base").to_numpy()
            n_known = np.bincount(text, count, n).astype(np.int64) + int(ends.any()) + batch.column("rare_known").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens.astype(np.int64)), pa.array(n_known), pa.array(np.full(n, totals.tokens)),
                 pa.array(base), pa.array(score / np.log(10))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = docs.select("doc_id", "text")
    base = F.log10((F.col("times") + 0.5) / (totals.tokens + 0.5 * (totals.distinct + 1)))
    gain = F.coalesce(F.get("gains", F.array_position("languages", F.col("language")).cast("int") - 1), F.lit(0.0))
    log_p = F.col("overall") + F.get(F.array(*map(F.lit, frequent.shift.tolist())), F.col("language")) + gain
    sums = {"first": F.sum("log_p"), **{f"again_{i}": F.sum(_drawn_again_sql(s)) for i, s in enumerate(URNS)}}
    rare = texts.mapInArrow(others, "doc_id bigint, hash bigint, language int, count int").join(weighed.where(~often), "hash") \
        .select("doc_id", "language", "count", "times", log_p.alias("log_p")).groupBy("doc_id", "language").agg(
            F.sum(F.when(F.col("times") > 0, F.col("count")).otherwise(0)).alias("known"), F.sum(F.col("count") * base).alias("base"),
            *[total.alias(name) for name, total in sums.items()]) \
        .groupBy("doc_id").agg(F.first("known").alias("rare_known"), F.first("base").alias("rare_base"),
                               F.collect_list(F.struct("language", *sums)).alias("rare"))
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    found = texts.join(rare, "doc_id", "left").select("doc_id", "text", zero("rare_known", "bigint"), zero("rare_base", "double"), "rare") \
        .mapInArrow(facts, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return with_given_ids(found, names, "doc_id")


def text_probabilities(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Score every document with a model learnt from four fifths of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    split = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = scored(docs.withColumn("held_out", F.coalesce(split, F.lit(False))), load_vocabulary(vocabulary_file))
    return found.withColumn("held_out", F.coalesce(split, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
