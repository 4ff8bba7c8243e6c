"""Near duplicates by word n-grams: an exact Jaccard join of document sets.

A document's set holds its distinct n-word shingles.  Two documents link when their sets
share at least the given part of their union, and linked documents form one group.

Finding who may link.  All shingles are dealt over buckets by hash, as packed arrays, to
count in how many documents each occurs.  Most occur once and can never be shared, so a
document's set shrinks to its shared shingles and its size, and few documents have enough
of them left.  Similar sets must share one of their rarest shingles: each set is filed under
the first of them in order of frequency, as many as it may lack plus one.  A passage
that many documents quote is frequent and hardly ever among these.  Only documents that
share an entry, directly or in a chain, can link.

Deciding who does.  The sets of such a chain meet in one task.  Inverted lists tell which
earlier sets hold each shingle of a new one, and one count over them gives what it shares with
all of them at once.  Large groups of near copies have as many pairs as their size squared, so
these counts are done on whole arrays.  A chain too large for a task is cut into blocks, and every two blocks meet.

A text with fewer words than a shingle needs is one shingle; one without words, or null,
has no set and links with nothing.  Repeated rows and equal sets form a group.  Rows with
a null or repeated id count as documents of their own, and a null id comes last in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.tables import carry, read_corpus, small_batches, stored, uncarry, with_given_ids, with_own_ids
from prodlens.llm.words import lists, mix, parts, split_words
from prodlens.operators.graph import connected_components

WIDTH = 5
SIMILARITY = 0.8
MOST_SHINGLES = 1_000_000
BUCKET_BYTES = 16_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and their number per text."""
    words = split_words(texts)
    text, part = words.text, words.hashes
    value, length = part.copy(), np.ones(len(part), np.uint64)
    for k in range(1, width):
        more = np.flatnonzero(text[k:] == text[:-k]) if k < len(text) else np.zeros(0, int)
        value[more] = mix(value[more] * _ODD + part[more + k])
        length[more] += np.uint64(1)
    first = np.ones(len(text), bool)
    first[1:] = text[1:] != text[:-1]
    whole = (length == width) | first
    text, value = text[whole], mix(value[whole] + length[whole])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return value[new], np.bincount(text[new], minlength=len(texts))


def _summaries(width: int):
    """Size of each document's set and two sums that tell equal sets."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            value, size = shingle_sets(batch.column("text"), width)
            sums = _set_sums(value, size)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums)],
                                             ["doc_id", "n_shingles", "sum_a", "sum_b"])
    return rows


def _set_sums(value: np.ndarray, size: np.ndarray) -> np.ndarray:
    sums, full = np.zeros((2, len(size)), np.uint64), size > 0
    if full.any():
        begin = (np.cumsum(size) - size)[full]
        sums[0, full] = np.add.reduceat(mix(value), begin)
        sums[1, full] = np.add.reduceat(mix(value ^ _ODD), begin)
    return sums


def _dealt(width: int, buckets: int):
    """Shingles and their documents, one row of arrays per bucket and batch.

    Copies inside a batch are dealt once; their equal sums tell the group.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            value, size = shingle_sets(batch.column("text"), width)
            _, once = np.unique(_set_sums(value, size), axis=1, return_index=True)
            speaks = np.zeros(len(size), bool)
            speaks[once] = True
            chosen = np.repeat(speaks, size)
            value, ids = value[chosen], np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), size)[chosen]
            bucket = ((value >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            counts = np.bincount(bucket.astype(np.int64), minlength=buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets, dtype=np.int32)), lists(value[order].view(np.int64), counts), lists(ids[order], counts)],
                ["bucket", "shingles", "docs"])
    return rows


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, each document's shingles that others have too, and how many do."""
    value, docs = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("shingles", "docs"))
    order = np.argsort(value, kind="stable")
    value, docs = value[order], docs[order]
    cut = np.flatnonzero(np.diff(value, prepend=value[:1] - 1))
    times = np.diff(np.append(cut, len(value)))
    times = np.repeat(times, times)
    often = times > 1
    value, docs, times = value[often], docs[often], times[often]
    order = np.lexsort((value, docs))
    value, docs, times = value[order], docs[order], times[order]
    new = np.ones(len(docs), bool)  # a repeated row holds its shingles once
    new[1:] = (docs[1:] != docs[:-1]) | (value[1:] != value[:-1])
    value, docs, times = value[new], docs[new], times[new]
    return pd.DataFrame({"doc_id": docs, "shingle": value, "times": times})


def _filed(similarity: float):
    """The rarest shared shingles of each set, under which it is looked up."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_shingles", "shingles", "times"))):
                doc, size, shingles, times = row[0], row[1], np.array(row[2], np.int64), np.array(row[3])
                may_lack = size - int(np.ceil(similarity * size - 1e-9))
                own = size - len(shingles)
                first = shingles[np.lexsort((shingles, times))][:max(0, may_lack + 1 - own)]
                ids.append(np.full(len(first), doc, np.int64))
                keys.append(first)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[], *x]).astype(np.int64)) for x in (ids, keys)], ["doc_id", "key"])
    return rows


def similar_groups(sets: list[np.ndarray], sizes: list[int], similarity: float) -> list[int]:
    """For each set the number of one member of its group, by counting in inverted lists.

    ``sizes`` also count elements that no other set has.  Sets are taken by growing size,
    so an earlier one shares at least ``similarity`` times the new one's size, or is not
    similar.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, held = np.asarray(sizes)[order], np.array([len(sets[i]) for i in order])
    _, shingle, holders = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    lists = np.repeat(np.arange(len(sets)), held)[np.argsort(shingle, kind="stable")]
    begin = np.cumsum(holders) - holders
    end = begin.copy()  # of what earlier sets have put into each list
    group = np.arange(len(sets))
    members = [[i] for i in range(len(sets))]
    for new, own in enumerate(np.split(shingle, np.cumsum(held)[:-1])):
        met = own[end[own] > begin[own]]
        if len(met) >= max(1, similarity * sizes[new] - 1e-9):
            shared = np.bincount(np.concatenate([lists[i:j] for i, j in zip(begin[met].tolist(), end[met].tolist())]))
            similar = shared >= similarity * (sizes[new] + sizes[:len(shared)] - shared) - 1e-9
            for other in np.unique(group[:len(shared)][similar]).tolist():
                less, more = sorted((int(group[new]), other), key=lambda g: len(members[g]))
                group[members[less]] = more
                members[more] += members[less]
        end[own] += 1
    found = np.empty(len(sets), int)
    found[order] = order[group]
    return found.tolist()


def near_groups(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY,
                most_shingles: int = MOST_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the least ``doc_id`` reachable over links.  ``most_shingles``
    bounds what one block of a chain brings into a task.
    """
    rows, names = with_own_ids(docs.select("doc_id", "text"))
    return with_given_ids(_groups(rows, width, similarity, most_shingles), names, "doc_id", "component_id")


def _groups(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY, most_shingles: int = MOST_SHINGLES) -> DataFrame:
    """:func:`near_groups` of documents whose ids are neither null nor repeated."""
    docs = docs.select("doc_id", "text")
    small_batches(docs.sparkSession)
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(total // BUCKET_BYTES) + 1
    facts = stored(docs.mapInArrow(_summaries(width), "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint"), "shingle_sums")
    full = facts.where("n_shingles > 0")
    firsts = full.groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("first"))
    copies = full.join(firsts, ["sum_a", "sum_b"]).where("doc_id <> first").select("doc_id", "first")

    shared = docs.mapInArrow(_dealt(width, buckets), "bucket int, shingles array<bigint>, docs array<bigint>") \
        .where("size(shingles) > 0").groupBy("bucket").applyInPandas(_shared, "doc_id bigint, shingle bigint, times int") \
        .groupBy("doc_id").agg(F.collect_list("shingle").alias("shingles"), F.collect_list("times").alias("times"))
    sets = stored(shared.join(full.select("doc_id", "n_shingles"), "doc_id")
                  .where(F.size("shingles") >= F.col("n_shingles") * similarity - 1e-6), "shared_shingles")

    by_key = Window.partitionBy("key").orderBy("doc_id")
    meetings = sets.mapInArrow(_filed(similarity), "doc_id bigint, key bigint") \
        .select("doc_id", F.lag("doc_id").over(by_key).alias("other")).where("other <> doc_id").distinct()
    chains = connected_components(meetings)
    members = chains.select(F.col("vertex").alias("doc_id"), F.col("component").alias("chain")) \
        .unionByName(chains.select(F.col("component").alias("doc_id"), F.col("component").alias("chain")).distinct())
    routed = members.join(sets.select("doc_id", "n_shingles", F.array_sort("shingles").alias("shingles")), "doc_id")
    blocks = members.join(sets.select("doc_id", F.size("shingles").alias("size")), "doc_id") \
        .groupBy("chain").agg(F.ceil(F.sum("size") / most_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = routed.join(blocks, "chain").withColumn("block", block) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "n_shingles", "shingles", "chain", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        group = similar_groups([np.asarray(s, np.int64) for s in rows.shingles], rows.n_shingles.to_list(), similarity)
        return pd.DataFrame({"doc_id": rows.doc_id, "first": rows.doc_id.to_numpy()[group]})

    links = paired.groupBy("chain", "one", "two").applyInPandas(link, "doc_id bigint, first bigint").where("doc_id <> first")
    groups = connected_components(links.unionByName(copies))
    return facts.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("vertex"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The document with the least ``doc_id`` of each group, with all its columns."""
    rows, names = with_own_ids(carry(docs, "doc_id", "text"))
    extra = _groups(rows, **options).where("component_id <> doc_id").select("doc_id")
    return uncarry(with_given_ids(rows.join(extra, "doc_id", "left_anti"), names, "doc_id"), docs, "doc_id", "text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return near_groups(read_corpus(spark, tables_dir, "documents"), width=4, similarity=0.85)
