"""Importance resampling: draw the documents that look most like a target text collection.

Texts are compared by hashed n-grams of words.  A table of 256 bytes lower-cases A-Z and blanks
everything but ASCII letters, digits and bytes beyond ASCII, so splitting at blanks gives the
words; the CRC-32 of a word is the seed that the next word extends to an n-gram.  Counters reduce
each batch before its counts meet those of others.  A bucket's gain is the log ratio of its smoothed
shares in the target and in the documents, a document's weight the mean gain of its n-grams, and its
score adds Gumbel noise to the weight: the highest scores are then a random draw in proportion
to the weights.  The noise comes from ``seed`` and ``doc_id``, so a rerun draws the same.

Ranks come from the number of documents per score, a table of one row per score (thousandths of a
logarithm, so some 100,000 rows at most), and a numbering of equal scores by ``doc_id``.

A null text is empty; it has no features and weight 0.  Rows with a null or repeated ``doc_id`` are
drawn one by one, a null id with the noise of an empty name and last among equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.tables import carry, read_corpus, stored, uncarry, with_given_ids, with_own_ids

LONGEST = 2
BUCKETS = 10_000
#: Each byte as a word has it: A-Z lower-cased, separators blank.
AS_WORDS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
                 for b in range(256))


def ngram_codes(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` of them, joined by one space."""
    words = (text or b"").translate(AS_WORDS).split()
    last = list(map(crc32, words))
    codes = last
    if longest > 1:
        more = [b" " + w for w in words]
        for n in range(1, min(longest, len(words))):
            last = list(map(crc32, more[n:], last))
            codes = codes + last
    return len(words), codes


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(ngram_codes(text.as_py(), longest)[1])
            codes, times = (np.fromiter(x, np.int64, len(found)) for x in (found.keys(), found.values()))
            np.add.at(total, codes % buckets, times)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "times"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, times bigint")
    counts = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("times").alias("times")).collect():  # one row per bucket at most
        counts[row.bucket] = row.times
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the source."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each document's n-grams."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words, codes = ngram_codes(text.as_py(), longest)
                total = int(gains[np.fromiter(codes, np.int64, len(codes)) % len(gains)].sum())
                rows.append((words, len(codes), total // len(codes) if codes else 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def draws(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
          longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, those with the
    highest scores; ``rank`` counts them from 1 and is null for all others.
    """
    rows, names = with_own_ids(docs.select("doc_id", "text"))
    return with_given_ids(_draws(rows, names, target, percent, least_words, seed, longest, buckets), names, "doc_id")


def _draws(docs: DataFrame, names: DataFrame | None, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
           longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    found = weighed(docs, gains, longest).withColumn("named", F.col("doc_id"))
    if names is not None:
        found = found.drop("named").join(names.withColumnRenamed("number", "doc_id"), "doc_id")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("named").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(even)))
    found = stored(found.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                (F.col("n_words") >= least_words).alias("fit")), "document_scores")

    fit = found.where("fit")
    earlier = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = fit.groupBy("score").agg(F.count(F.lit(1)).alias("times")) \
        .select("score", F.coalesce(F.sum("times").over(earlier), F.lit(0)).alias("before"))
    wanted = fit.count() * percent // 100
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = fit.join(scores.where(F.col("before") < wanted), "score").select("doc_id", rank.alias("rank")).where(F.col("rank") <= wanted)
    return found.join(ranked, "doc_id", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents drawn, with all their columns; options as for :func:`draws`."""
    rows, names = with_own_ids(carry(docs, "doc_id", "text"))
    drawn = _draws(rows.select("doc_id", "text"), names, target, **options).where("rank IS NOT NULL").select("doc_id")
    return uncarry(with_given_ids(rows.join(drawn, "doc_id", "left_semi"), names, "doc_id"), docs, "doc_id", "text")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents towards the word frequencies of the ``benchmark`` table."""
    return draws(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"), longest=1)
