"""A SentencePiece vocabulary and the lattice of its pieces over a text.

An Aho-Corasick automaton holds all pieces.  Reading a text once, it reports at each
position every piece that ends there, by following its output links.  The best path
through these arcs is a Viterbi segmentation; the sum over all paths is the text's
probability.  No piece has a space after another character, so a text falls apart into
units, a run of spaces and the word after it, whose paths are independent.  Many units
are read as one string, and positions equally far into their unit are relaxed together.

Pieces are kept with a real space where the vocabulary writes its space mark, so a literal mark
in a text is an ordinary letter.  A character without a piece of its own is spelled
in byte pieces.  Vocabularies trained by merging store merge ranks instead of log
probabilities; a rank r then weighs as 1 / (r + 1), the usual fall of word frequencies.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import sentencepiece

SPACE_MARK = "▁"


@dataclass
class Vocabulary:
    """Pieces with id and natural log probability, and the ids of the 256 byte pieces."""

    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float

    def spelled(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        whole = {int(n): p.encode() for n, p in zip(self.ids, self.pieces)}
        return whole | {int(n): bytes([b]) for b, n in enumerate(self.byte_ids)}


def vocabulary_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path or vocabulary_path())
    ids = range(model.get_piece_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    if all(s == int(s) for s in scores.values()):
        ranked = sorted(normal) + byte_ids
        total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
        scores = {i: -math.log(r + 1) - total for r, i in enumerate(ranked)}
    pieces = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in normal]
    return Vocabulary(pieces, np.array(normal), np.array([scores[i] for i in normal]), np.array(byte_ids), min(scores.values()))


class Lattice:
    """The arcs of a vocabulary's pieces over a list of units.

    A node is a place between characters; ``begin`` and ``end`` are an arc's nodes.  Piece
    number ``len(pieces)`` stands for one character spelled in bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lengths = np.array([len(p) for p in vocabulary.pieces] + [1])
        self.scores = np.append(vocabulary.scores, 0.0)
        self.has_piece = np.zeros(0x110000, bool)
        self.has_piece[[ord(p) for p in vocabulary.pieces if len(p) == 1]] = True
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(vocabulary.pieces):
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()

    def read(self, units: list[str]) -> None:
        """Find all arcs, ordered by how far into its unit each ends."""
        text = "\uffff".join(units) + "\uffff"
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        inside = np.ones(len(text), bool)
        inside[self.last] = False
        spelled = np.flatnonzero(inside & ~self.has_piece[self.codes])
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        found = found[inside[found[:, 0]]]
        end, piece = found[:, 0] + 1, found[:, 1]
        end = np.concatenate([end, spelled + 1])
        piece = np.concatenate([piece, np.full(len(spelled), len(self.lengths) - 1)])
        start = np.repeat(self.first, sizes + 1)
        order = np.lexsort((end, end - 1 - start[end - 1]))
        self.end, self.piece = end[order], piece[order]
        self.begin = self.end - self.lengths[self.piece]
        code = self.codes[self.end - 1].astype(np.int64)
        byte_count = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        self.score = np.where(self.piece == len(self.lengths) - 1, self.vocabulary.byte_score * byte_count, self.scores[self.piece])
        self.depth = self.end - start[self.end - 1]

    def _sum(self, to: np.ndarray, value: np.ndarray, total: np.ndarray) -> None:
        """Log of the summed exponents of ``value`` for each run of equal ``to``."""
        cut = np.flatnonzero(np.diff(to, prepend=-1))
        top = np.maximum.reduceat(value, cut)
        runs = np.diff(np.append(cut, len(to)))
        total[to[cut]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, runs)), cut))

    def likelihood(self) -> np.ndarray:
        """Natural log probability of each unit, over all segmentations."""
        self.forward = np.full(len(self.codes) + 1, -np.inf)
        self.forward[self.first] = 0
        cuts = np.flatnonzero(np.diff(self.depth, prepend=0)).tolist() + [len(self.end)]
        for a, b in zip(cuts, cuts[1:]):
            self._sum(self.end[a:b], self.forward[self.begin[a:b]] + self.score[a:b], self.forward)
        return self.forward[self.last]

    def expected_pieces(self) -> np.ndarray:
        """How often each piece is expected in all units; the last entry counts spelled bytes."""
        likelihood = self.likelihood()
        backward = np.full(len(self.codes) + 1, -np.inf)
        backward[self.last] = 0
        start = self.depth - (self.end - self.begin)
        order = np.lexsort((self.begin, -start))
        begin, end, score = self.begin[order], self.end[order], self.score[order]
        cuts = np.flatnonzero(np.diff(start[order], prepend=-1)).tolist() + [len(order)]
        for a, b in zip(cuts, cuts[1:]):
            self._sum(begin[a:b], backward[end[a:b]] + score[a:b], backward)
        unit = np.searchsorted(self.last, self.end)
        share = np.exp(self.forward[self.begin] + self.score + backward[self.end] - likelihood[unit])
        return np.bincount(self.piece, share, len(self.lengths))

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each unit's most probable segmentation, and their number per unit."""
        best = np.full(len(self.codes) + 1, -np.inf)
        best[self.first] = 0
        back = np.zeros(len(self.codes) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(self.depth, prepend=0)).tolist() + [len(self.end)]
        for a, b in zip(cuts, cuts[1:]):
            to, value = self.end[a:b], best[self.begin[a:b]] + self.score[a:b]
            cut = np.flatnonzero(np.diff(to, prepend=-1))
            top = np.maximum.reduceat(value, cut)
            best[to[cut]] = top
            wins = np.flatnonzero(value == np.repeat(top, np.diff(np.append(cut, len(to)))))[::-1]
            back[to[wins]] = a + wins
        unit, node, found = np.arange(len(self.last)), self.last.copy(), []
        while len(unit := unit[open_ := node > self.first[unit]]):
            node = node[open_]
            found.append((unit, back[node]))
            node = self.begin[back[node]]
        if not found:
            return np.zeros(0, np.int64), np.zeros(len(self.last), np.int64)
        unit, arc = (np.concatenate(x[::-1]) for x in zip(*found))
        order = np.argsort(unit, kind="stable")
        unit, arc = unit[order], arc[order]
        return self._ids(unit, arc)

    def _ids(self, unit: np.ndarray, arc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, with spelled characters as the ids of their UTF-8 bytes."""
        piece, code = self.piece[arc], self.codes[self.end[arc] - 1].astype(np.int64)
        spelled = piece == len(self.lengths) - 1
        size = np.where(spelled, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        token = np.repeat(np.arange(len(arc)), size)
        place = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
        size, code = size[token], code[token]
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
        byte = np.where(place == 0, lead | (code >> (6 * (size - 1))), 0x80 | (code >> (6 * (size - 1 - place)) & 0x3F))
        ids = np.where(spelled[token], self.vocabulary.byte_ids[np.where(spelled[token], byte, 0)],
                       np.append(self.vocabulary.ids, 0)[piece[token]])
        return ids, np.bincount(unit[token], minlength=len(self.last))
