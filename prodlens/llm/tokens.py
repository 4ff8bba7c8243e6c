"""SentencePiece encoding and decoding of whole texts.

Texts are segmented by the most probable path through the lattice of pieces (see
``pieces``).  A text gets one space in front, which decoding takes off again, and falls
apart into units of spaces and a word.  Units repeat, so each is segmented once per task and its ids are
then copied to all its places.

With a vocabulary of unigram scores the ids are those of its own encoder.  A vocabulary trained by merging
splits texts by its merges instead, so its encoder mostly gives other ids; models trained
on those need that encoder.

Decoding gives back exactly the text that was encoded, with all white space and
control characters.  A null text has null ids, and null ids a null text; an empty text has no ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from prodlens.llm.pieces import Lattice, Vocabulary, load_vocabulary
from prodlens.llm.tables import read_corpus, small_batches
from prodlens.llm.words import hash_ranges, parts, text_bytes

MOST_UNITS = 400_000
READ_AT_ONCE = 20_000


def _places(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of consecutive stretches: ``sizes[i]`` of them from ``starts[i]``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


class Encoder:
    """Segments texts and remembers the ids of the units seen, ``MOST_UNITS`` at most."""

    def __init__(self, vocabulary: Vocabulary):
        self.lattice = Lattice(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self.known, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        if len(self.known) + len(hashes) > MOST_UNITS:
            self._forget()
        for at in range(0, len(units), READ_AT_ONCE):
            self.lattice.read([u.decode() for u in units[at:at + READ_AT_ONCE]])
            ids, sizes = self.lattice.best()
            self.known = np.concatenate([self.known, hashes[at:at + READ_AT_ONCE]])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids.astype(np.int32)])
        order = np.argsort(self.known)
        self.known, self.starts, self.sizes = self.known[order], self.starts[order], self.sizes[order]

    def encode(self, texts: pa.Array) -> pa.Array:
        empty = pc.equal(pc.binary_length(texts), 0).fill_null(True).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        full = np.flatnonzero(np.diff(offsets))
        begins[offsets[full]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        text = np.searchsorted(offsets, starts, "right") - 1
        used = ~empty[text]
        starts, ends, text = starts[used], ends[used], text[used]
        hashes, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        missing = ~np.isin(hashes, self.known)
        if len(self.known) + missing.sum() > MOST_UNITS:
            self._forget()
            missing[:] = True
        self._learn(hashes[missing], [data[starts[i]:ends[i]].tobytes() for i in first[missing]])
        at = np.searchsorted(self.known, hashes)[which]
        sizes = self.sizes[at]
        ids = self.ids[_places(sizes, self.starts[at])]
        per_text = np.bincount(text, sizes, len(texts)).astype(np.int64)
        bounds = pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32(), mask=np.append(pc.is_null(texts).to_numpy(zero_copy_only=False), False))
        return pa.ListArray.from_arrays(bounds, pa.array(ids))


class Decoder:
    """Joins the bytes of pieces and takes off the space in front."""

    def __init__(self, vocabulary: Vocabulary):
        spelled = vocabulary.spelled()
        pieces = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.sizes = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat, counts = ids.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        sizes = self.sizes[flat]
        data = self.bytes[_places(sizes, self.starts[flat])]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        starts = np.concatenate([[0], ends[:-1]])
        keep = np.ones(len(data), bool)
        keep[starts[counts > 0]] = False
        bounds = np.concatenate([[0], np.cumsum(ends - starts - (counts > 0))]).astype(np.int64)
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(bounds), pa.py_buffer(data[keep]))
        return pc.if_else(pc.is_valid(ids), texts, None).cast(pa.string())


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def encoded(docs: DataFrame, vocabulary: Vocabulary, column: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in parts(batches, column):
            yield _with_column(batch, ids, encoder.encode(batch.column(column)))
    small_batches(docs.sparkSession)
    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decoded(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text that each list of ids stands for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield _with_column(part, column, decoder.decode(part.column(ids)))
    small_batches(docs.sparkSession)
    return docs.mapInArrow(decode, StructType([*docs.schema.fields, StructField(column, StringType())]))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Ids of every document, the text decoded from them, and whether it equals the original."""
    vocabulary = load_vocabulary(vocabulary_file)
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    both = decoded(encoded(docs, vocabulary), vocabulary)
    return both.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids", "decoded",
                       F.col("text").eqNullSafe(F.col("decoded")).alias("exact"))
