"""Exact top-k search by inner product with a three-phase uniform threshold.

Vector components are dealt over ``SLICES`` slices, and a pair's score is the sum of one
partial score per slice.

1. Every block lists, for each query and slice, its ``k`` best partial scores.  Their
   full scores are worked out, and a query's k-th best of them is a cutoff that its
   true k-th best cannot lie below.
2. The cutoffs go out with the queries.  A pair that reaches the cutoff has a slice with
   at least an even part of it, so only those pairs are collected.
3. Their missing partial scores are added, and the best ``k`` remain.

Queries and candidates meet as blocks of bounded size, each query block with each
candidate block.  Vectors that are null, hold a null or non-finite component, or have no id, take no
part; vectors only meet those of the same length; repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.tables import read_corpus, small_batches, stored

K = 5
SCALE = 256
SLICES = 2
QUERIES = 1024
CANDIDATES = 4096
_PAIR = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with each component as floor(scale * x)."""
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")).distinct()


def _blocks(vectors: DataFrame, size: int, *more: str) -> DataFrame:
    """One row for about ``size`` vectors of one length."""
    counts = vectors.groupBy(F.size("vector").alias("length")).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    dealt = vectors.withColumn("length", F.size("vector")).join(counts, "length")
    return dealt.groupBy("length", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector", *more)).alias("vectors"))


def _meet(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each query block beside each candidate block of the same length."""
    numbers = queries.groupBy("length").agg(F.collect_list("block").alias("blocks"))
    copied = candidates.join(numbers, "length").select("length", F.explode("blocks").alias("block"), F.col("vectors").alias("candidates"))
    return copied.repartition("length", "block", F.xxhash64("candidates")).join(
        queries.withColumnRenamed("vectors", "queries"), ["length", "block"])


def _matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = rows.field("vec_id").to_numpy(zero_copy_only=False), rows.field("vector")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    values = values.reshape(len(ids), len(values) // max(len(ids), 1))
    # Products of integers up to 2 ** 53 are exact, and quick, as floating point numbers.
    small = values.size == 0 or np.abs(values).max().astype(float) ** 2 * values.shape[1] < 2 ** 53
    return ids, values.astype(float) if small else values


def _pairs(query_ids, candidate_ids, q, c, scores) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(candidate_ids[c]), pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"])


def _each(batches: Iterator[pa.RecordBatch]):
    """Ids and matrices of the two blocks in each row, and the slices' columns."""
    for batch in batches:
        for row in range(batch.num_rows):
            queries = batch.column("queries").slice(row, 1).flatten()
            candidates = batch.column("candidates").slice(row, 1).flatten()
            query_ids, a = _matrix(queries)
            candidate_ids, b = _matrix(candidates)
            if a.dtype != b.dtype:
                a, b = a.astype(np.int64), b.astype(np.int64)
            yield queries, query_ids, a, candidate_ids, b, np.array_split(np.arange(a.shape[1]), SLICES)


def _local_lists(k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, query_ids, a, candidate_ids, b, slices in _each(batches):
            own = query_ids[:, None] == candidate_ids
            for part in slices:
                partial = (a[:, part] @ b[:, part].T).astype(float)
                partial[own] = -np.inf
                best = np.argpartition(-partial, min(k, len(candidate_ids)) - 1, axis=1)[:, :k]
                q, c = np.repeat(np.arange(len(query_ids)), best.shape[1]), best.ravel()
                other = ~own[q, c]
                q, c = q[other], c[other]
                yield _pairs(query_ids, candidate_ids, q, c, (a[q] * b[c]).sum(1))
    return rows


def _reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for queries, query_ids, a, candidate_ids, b, slices in _each(batches):
        cutoff = queries.field("cutoff").to_numpy(zero_copy_only=False)[:, None]
        reach = np.zeros((len(query_ids), len(candidate_ids)), bool)
        for part in slices:
            reach |= (a[:, part] @ b[:, part].T) * len(slices) >= cutoff
        reach &= query_ids[:, None] != candidate_ids
        q, c = np.nonzero(reach)
        scores = (a[q] * b[c]).sum(1)
        enough = scores >= cutoff[q, 0]
        yield _pairs(query_ids, candidate_ids, q[enough], c[enough], scores[enough])


def nearest(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores, ties to the smaller id."""
    small_batches(queries.sparkSession, 1)
    blocks = stored(_blocks(candidates, CANDIDATES), "vector_blocks")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = _meet(_blocks(queries, QUERIES), blocks).select("queries", "candidates").mapInArrow(_local_lists(k), _PAIR).distinct()
    cutoffs = gathered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff"))
    informed = queries.join(cutoffs, F.col("vec_id") == F.col("query_id")).select(
        "vec_id", "vector", F.coalesce("cutoff", F.lit(-(1 << 62))).alias("cutoff"))
    informed = stored(_blocks(informed, QUERIES, "cutoff"), "query_blocks")
    found = _meet(informed, blocks).select("queries", "candidates").mapInArrow(_reaching, _PAIR).distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
