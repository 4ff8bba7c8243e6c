"""Removal of long passages that repeat anywhere in the corpus, byte for byte.

A byte is removed if a string of ``length`` bytes that covers it also starts somewhere
else, in any document or the same one.  With ``keep_first`` the first place of each string
stays (by ``doc_id``, then position), otherwise all go.

One suffix array over a whole corpus would have to move every suffix.  Instead each string of
``length`` bytes names an anchor inside it, the ``GRAM`` bytes with the least hash.  Equal
strings name equal anchors, so only the surroundings of anchors that occur more than
once can repeat.  Surroundings that are equal as a whole are settled by counting.  The
others meet by anchor, and a suffix array over them tells which strings repeat: suffixes
that share ``length`` bytes are neighbours in it, ordered by position, so the previous smaller
position is the neighbour before (an earlier match, the longest previous factor cut at
``length``) and the next one is a later match.  An anchor with very many different
surroundings, such as a passage that much of the corpus quotes, would not fit in one task;
its strings are counted one by one across the cluster.

Null texts are empty.  Documents shorter than ``length`` stay as they are.  Rows with a null or
repeated id count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.tables import read_corpus, small_batches, stored, with_given_ids, with_own_ids
from prodlens.llm.words import EXACT, hash_ranges, mix, parts, text_bytes

LENGTH = 400
GRAM = 128
SLICE = 1 << 21
MOST_AROUND = 4096
_STEP = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` (a power of two) bytes from each position on."""
    h, size = EXACT[data], 1
    while size < GRAM:
        h = h[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + h[size:]
        size *= 2
    return mix(h)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text, first and last start in the batch,
    the anchor's hash and its place."""
    found = []
    text_of, last = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), offsets[1:] - length
    for begin in range(0, len(data) - length + 1, SLICE):
        part = data[begin:begin + SLICE + length - 1]
        hashes = _gram_hashes(part)
        # High bits rank the hash, low bits hold the place: the first of the least wins.
        least = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        span, size = length - GRAM + 1, 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[:size - span], least[span - size:])
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        text = text_of[begin:begin + len(place)]
        start = np.arange(begin, begin + len(place))
        fits = start <= last[text]
        start, place, text = start[fits], place[fits], text[fits]
        if len(start):
            new = np.ones(len(start), bool)
            new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
            cut = np.flatnonzero(new)
            found.append((text[cut], start[cut], start[np.append(cut[1:], len(start)) - 1], hashes[place[cut]], place[cut] + begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64, copy=False).view(np.int64))


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            # Of equal texts in a batch the least id speaks for all; whole copies are found apart.
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            names = batch.column("text_sha256").to_pylist()
            first: dict[str, int] = {}
            for i in np.argsort(ids, kind="stable").tolist():
                first.setdefault(names[i], i)
            batch = batch.take(pa.array(sorted(first.values())))
            data, offsets = text_bytes(batch.column("text"))
            text, start, last, hashes, place = anchors(data, offsets, length)
            around = hash_ranges(data, start, last + length) + mix((place - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(start - offsets[text]), pa.array(last - offsets[text]),
                 _signed(hashes), _signed(around)], ["doc_id", "start", "last", "anchor", "around"])
    return rows


def _cut_out(length: int):
    """The bytes around each listed anchor of a text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = [(x["anchor"], i, x["start"], data[offsets[n] + x["start"]:offsets[n] + x["last"] + length].tobytes())
                     for n, (i, listed) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("listed").to_pylist())) for x in listed]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("anchor", "doc_id", "start", "bytes"), x)) for x in found],
                pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())]))
    return rows


def repeated_starts(data: np.ndarray, length: int, counts: np.ndarray, earlier_only: bool) -> np.ndarray:
    """Which positions begin a string of ``length`` bytes that also begins elsewhere.

    ``counts`` marks the positions that take part.  The suffix array is built by
    doubling: each round sorts by the ranks of two shorter prefixes.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    size = min(8, length)
    key = np.zeros(len(data), np.uint64)
    for k in range(size):
        key = (key << np.uint64(8)) | padded[k:k + len(data)]
    while True:
        _, rank = np.unique(key, return_inverse=True)
        if size == length:
            break
        ahead = min(size, length - size)
        later = np.concatenate([rank[ahead:], np.zeros(min(ahead, len(rank)), rank.dtype)])
        key, size = rank.astype(np.uint64) << np.uint64(32) | later.astype(np.uint64), size + ahead
    at = np.flatnonzero(counts)
    order = at[np.argsort(rank[at], kind="stable")]  # suffix order, equal prefixes by position
    match = rank[order][1:] == rank[order][:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][match]] = True
    if not earlier_only:
        repeated[order[:-1][match]] = True
    return repeated


def _runs(ids: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Bytes covered by strings from consecutive starts, as one span per run."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    cut = np.flatnonzero(new)
    ends = starts[np.append(cut[1:], len(ids)) - 1] + length if len(ids) else starts
    return pa.RecordBatch.from_arrays([pa.array(ids[cut]), pa.array(starts[cut]), pa.array(ends)], ["doc_id", "begin", "end"])


def _match_around(length: int, earlier_only: bool, most: int = SLICE):
    """Rows sorted by anchor, then position: search the suffix array of some anchors at a time."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        pieces = [np.frombuffer(r[3], np.uint8) for r in rows]
        sizes = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(rows)), sizes)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = np.flatnonzero(repeated_starts(np.concatenate(pieces), length, inside <= sizes[owner] - length, earlier_only))
        ids, begins = np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64)
        return _runs(ids[owner[hit]], begins[owner[hit]] + inside[hit], length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "bytes"))):
                if size > most and held[-1][0] != row[0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield search(held)
    return rows


def _single_strings(length: int):
    """A row for each string around a much-quoted anchor."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                pieces = [np.frombuffer(b, np.uint8) for b in part.column("bytes").to_pylist()]
                sizes = np.array([len(p) for p in pieces])
                owner = np.repeat(np.arange(len(pieces)), sizes - length + 1)
                inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
                begin = (np.cumsum(sizes) - sizes)[owner] + inside
                string = hash_ranges(np.concatenate(pieces), begin, begin + length)
                pick = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("anchor").take(pick), _signed(string), part.column("doc_id").take(pick),
                     pa.array(part.column("start").to_numpy()[owner] + inside)], ["anchor", "string", "doc_id", "begin"])
    return rows


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, most_around: int = MOST_AROUND) -> DataFrame:
    """``doc_id, begin, end``: bytes to remove; spans of one document may overlap.  Ids must be clear."""
    small_batches(docs.sparkSession)
    span = "doc_id bigint, begin bigint, end bigint"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") >= length)
    named = texts.withColumn("text_sha256", F.sha2("text", 256))
    facts = named.select("doc_id", F.octet_length("text").cast("long").alias("end"), "text_sha256")
    copies = facts.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first")).where("copies > 1")
    copied = facts.join(copies, "text_sha256").where(F.col("doc_id") > F.col("first") if keep_first else F.lit(True)) \
        .select("doc_id", F.lit(0).cast("long").alias("begin"), "end")

    every = stored(named.mapInArrow(_anchor_rows(length), "doc_id bigint, start bigint, last bigint, anchor bigint, around bigint"), "anchors")
    often = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    shared = stored(every.join(often, "anchor", "left_semi"), "shared_anchors")
    kinds = shared.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start", "last")).alias("first"))
    whole = shared.join(kinds.where("times > 1"), ["anchor", "around"])
    if keep_first:
        whole = whole.where(F.struct("doc_id", "start", "last") != F.col("first"))
    whole = whole.select("doc_id", F.col("start").alias("begin"), (F.col("last") + length).alias("end"))

    variety = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    listed = kinds.join(variety, "anchor").select("first.*", "anchor", (F.col("kinds") > most_around).alias("many")) \
        .groupBy("doc_id", "many").agg(F.collect_list(F.struct("anchor", "start", "last")).alias("listed"))
    cut = "anchor bigint, doc_id bigint, start bigint, bytes binary"
    around = texts.join(listed, "doc_id")
    few = around.where("NOT many").select("doc_id", "text", "listed").mapInArrow(_cut_out(length), cut) \
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_match_around(length, keep_first), span)
    strings = around.where("many").select("doc_id", "text", "listed").mapInArrow(_cut_out(length), cut) \
        .mapInArrow(_single_strings(length), "anchor bigint, string bigint, doc_id bigint, begin bigint")
    again = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "begin")).alias("first")).where("times > 1")
    many = strings.join(again, ["anchor", "string"])
    if keep_first:
        many = many.where(F.struct("doc_id", "begin") != F.col("first"))
    return copied.unionByName(whole).unionByName(few).unionByName(many.select("doc_id", "begin", (F.col("begin") + length).alias("end")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        data, offsets = text_bytes(batch.column("text"))
        kept, spans = [], []
        for n, listed in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[n]:offsets[n + 1]]
            left, merged = [], []
            for begin, end in sorted((s["begin"], s["end"]) for s in listed or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([begin, end])
            at = 0
            for begin, end in merged:
                left.append(text[at:begin].tobytes())
                at = end
            kept.append(b"".join([*left, text[at:].tobytes()]))
            spans.append([{"begin": b, "end": e} for b, e in merged])
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                                         ["doc_id", "n_bytes", "kept", "removed"])


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, kept, removed``: what stays of each text, as bytes, and the spans that go."""
    docs, names = with_own_ids(docs.select("doc_id", "text"))
    spans = repeated_spans(docs, length, keep_first).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    cleaned = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<begin:bigint,end:bigint>>")
    return with_given_ids(cleaned, names, "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur more than once."""
    cleaned = without_repeats(read_corpus(spark, tables_dir, "documents"), keep_first=False)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cleaned.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_bytes") - gone).alias("n_kept"))
