"""Near-duplicate product titles by exact Jaccard similarity with prefix filtering.

A title's word set is its distinct maximal runs of letters or digits, lower-cased.
For a threshold t, two sets with Jaccard similarity >= t must share a word among
the first ``n - ceil(t * n) + 1`` words of each, when every set is ordered by one
global order.  Ordering words by (document frequency, word) puts rare words in
the prefixes, so candidate pairs come from equi-joins on rare words instead of
all pairs.

In a large catalog even rare words stand in many titles, so candidates must agree in more than
one word.  Similar sets differ in at most k words, k growing with their sizes.  When all words are
dealt by hash over k + 1 parts, at least one part of both sets is the same, and titles
meet only if they share a prefix word and a whole part.  Candidates are then verified with the exact
index.  Only pairs at or above t are returned, so the result is exact for that threshold.

Titles with the same word set are searched as one; their pairs are added at the end.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.operators.catalog import CATALOG_CTE_SQL

WORD = r"[\p{L}\p{Nd}]+"


def title_words(catalog: DataFrame, min_words: int = 5) -> DataFrame:
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.col("title"), F.lit(WORD), F.lit(0)), F.lower))
    return (catalog.where(F.col("title").isNotNull())
            .select("asin", F.array_sort(words).alias("words"))
            .where(F.size("words") >= min_words))


def _same_parts(words: Column, threshold: float) -> Column:
    """Hashes of the parts of a word set; two similar but different sets have at least one in common.

    The number of parts depends on the sizes of both sets, so a set is dealt for two bands of sizes: similar
    sets lie in the same band or in neighbouring ones.  A set too small to be similar to another has no parts.
    """
    n, differing = F.size(words), (1 - threshold) / (1 + threshold)
    step = log(1 / threshold) + 1e-9
    band = F.floor(F.log(n) / F.lit(step))

    def dealt(band: Column) -> Column:
        parts = F.floor(F.lit(2 * differing) * F.exp((band + 2) * F.lit(step)) + F.lit(1e-9)) + 1
        return F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda part: F.xxhash64(
            band, part, F.array_sort(F.filter(words, lambda w: F.pmod(F.xxhash64(w), parts) == part))))
    return F.when(F.lit(differing) * (2 * n + 1) + F.lit(1e-9) >= 1, F.concat(dealt(band - 1), dealt(band)))


def candidate_pairs(docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs asin_a < asin_b of ``docs``, whose ``words`` all differ, that may reach ``threshold``: no pair that does is missing."""
    exploded = docs.select("asin", F.explode("words").alias("word"))
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = (exploded.join(freq, "word")
              .groupBy("asin")
              .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ordered")))
    n = F.size("ordered")
    prefix_len = n - F.ceil(n * F.lit(threshold)).cast("int") + 1
    prefixes = (ranked.select("asin", n.alias("n"), F.slice("ordered.word", 1, prefix_len).alias("prefix"),
                              F.explode(_same_parts(F.col("ordered.word"), threshold)).alias("part"))
                .select("asin", "n", "part", F.explode("prefix").alias("word")))
    a = prefixes.select(F.col("asin").alias("asin_a"), F.col("n").alias("na"), "word", "part")
    b = prefixes.select(F.col("asin").alias("asin_b"), F.col("n").alias("nb"), "word", "part")
    # Size filter: |A| >= t |B| and |B| >= t |A| are necessary for J >= t.
    return (a.join(b, ["word", "part"])
            .where((F.col("asin_a") < F.col("asin_b"))
                   & (F.col("na") >= F.col("nb") * F.lit(threshold))
                   & (F.col("nb") >= F.col("na") * F.lit(threshold)))
            .select("asin_a", "asin_b").distinct())


def title_near_duplicates(catalog: DataFrame, threshold: float = 0.9, min_words: int = 5) -> DataFrame:
    """Pairs asin_a < asin_b whose title word sets have Jaccard similarity >= ``threshold``."""
    titles = title_words(catalog, min_words)
    docs = titles.groupBy("words").agg(F.min("asin").alias("asin"))
    candidates = candidate_pairs(docs, threshold)
    wa = docs.select(F.col("asin").alias("asin_a"), F.col("words").alias("wa"))
    wb = docs.select(F.col("asin").alias("asin_b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    scored = (candidates.join(wa, "asin_a").join(wb, "asin_b")
              .select("asin_a", "asin_b",
                      (inter / (F.size("wa") + F.size("wb") - inter)).cast("double").alias("similarity")))
    similar = scored.where(F.col("similarity") >= F.lit(threshold) - F.lit(1e-12))
    same = docs.select(F.col("asin").alias("asin_a"), F.col("asin").alias("asin_b"), F.lit(1.0).alias("similarity"))
    members = titles.join(docs.withColumnRenamed("asin", "first"), "words").select("first", "asin")
    return (similar.unionByName(same)
            .join(members.select(F.col("first").alias("asin_a"), F.col("asin").alias("a")), "asin_a")
            .join(members.select(F.col("first").alias("asin_b"), F.col("asin").alias("b")), "asin_b")
            .where((F.col("asin_a") != F.col("asin_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("asin_a"), F.greatest("a", "b").alias("asin_b"), "similarity"))


def brute_force_sql(threshold: float = 0.9) -> str:
    """DuckDB text comparing every pair; usable only on small inputs."""
    return f"""
WITH {CATALOG_CTE_SQL}, w AS (
  SELECT asin, list_distinct(list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x))) AS words
  FROM catalog WHERE title IS NOT NULL),
d AS (SELECT * FROM w WHERE len(words) >= 5),
p AS (SELECT a.asin AS asin_a, b.asin AS asin_b,
             len(list_intersect(a.words, b.words)) AS i, len(a.words) AS na, len(b.words) AS nb
      FROM d a JOIN d b ON a.asin < b.asin)
SELECT asin_a, asin_b, i / (na + nb - i) AS similarity FROM p WHERE i / (na + nb - i) >= {threshold}"""


TITLE_NEAR_DUPLICATES_SQL = brute_force_sql()
