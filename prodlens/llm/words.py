"""Words of whole batches of texts as arrays, for use inside Python workers.

A batch is read straight from its Arrow buffers.  Words come back as byte ranges and
as 64-bit hashes, so a worker touches no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15


def _byte_set(*codes: int) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(codes)] = True
    return found


#: Any byte but white space belongs to a word.
NOT_SPACE = ~_byte_set(0x20, *range(0x09, 0x0E))
#: ASCII letters and all bytes of letters beyond ASCII.
LETTERS = _byte_set(*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100))


@dataclass
class Words:
    """Byte ranges of the words of a batch, the text each is in, and their hashes."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins, with the end last; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.array(texts, pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: What each byte adds to a hash, and the same with A-Z as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
LOWER = EXACT.copy()
LOWER[ord("A"):ord("Z") + 1] = LOWER[ord("a"):ord("z") + 1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """Hash each byte range; both ends must ascend.  Hashes are differences of a running sum over the bytes."""
    found, i = np.empty(len(starts), np.uint64), 0
    up, down = _powers(2 * BLOCK)
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        size = int(ends[j - 1] - first)
        if size > len(up):  # one very long word
            up, down = _powers(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[first:first + size]] * up[:size], out=total[1:])
        found[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * down[starts[i:j] - first]
        i = j
    return mix(found)


def split_words(texts: pa.Array, letters: np.ndarray = NOT_SPACE) -> Words:
    """Words are the longest runs of ``letters`` inside one text."""
    data, offsets = text_bytes(texts)
    inside = letters[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    begins[offsets[full]] = inside[offsets[full]]
    stops[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, starts, ends, text, hash_ranges(data, starts, ends, LOWER))


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold ``most`` bytes at most, or one text."""
    for batch in batches:
        sizes = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list per count."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))
