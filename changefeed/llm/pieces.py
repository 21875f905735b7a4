"""Text as pieces of a SentencePiece vocabulary: the n best segmentations, and back again.

A forward Viterbi pass gives the best score up to each character. These scores are an exact
heuristic for an A-star search from the text's end, which so finds the best segmentations in order.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm import text as tx

#: Segmentations found for each text.
BEST = 3
#: Stretches whose n best segmentations a worker remembers.
REMEMBERED = 1 << 17
#: Bytes of text segmented at a time; each different stretch among them is segmented once.
SLICE_BYTES = 1 << 22


@dataclass
class Vocabulary:
    """Pieces in UTF-8, with a plain space for the vocabulary's space mark.

    Scores are whole thousandths of a natural logarithm, so that equal sums compare as equal. Each byte
    that is no piece itself is spelt by its byte piece, at the score `unknown`.
    """

    pieces: dict[bytes, tuple[int, int]]
    """Id and score by piece."""
    byte_ids: list[int]
    content: list[bytes]
    """What each id decodes to."""

    def __post_init__(self) -> None:
        self.unknown = min(score for _, score in self.pieces.values()) - 1000
        self.longest = max(map(len, self.pieces))
        self.crossed = any(b"\n" in piece or re.search(b"[^ ] ", piece) for piece in self.pieces)
        """Some piece goes on after a word's end, so that texts can't be cut there."""
        starts = {piece[:k] for piece in self.pieces for k in range(1, len(piece) + 1)}
        table = [(0, -1, 0), *((_piece_hash(start), *self.pieces.get(start, (-1, 0))) for start in sorted(starts))]
        self.hashes = np.array([h for h, _, _ in table], np.uint64)
        self.ids = np.array([i for _, i, _ in table], np.int32)
        self.scores = np.array([score for _, _, score in table], np.int64)
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        for row in range(1, len(table)):
            slot = int(table[row][0]) >> (64 - _SLOT_BITS)
            while self.slots[slot]:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot] = row

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in `ids` and `scores`; 0 if no piece begins so."""
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        found = self.slots[slots]
        other = np.flatnonzero((self.hashes[found] != hashes) & (found > 0))
        while len(other):
            slots[other] = (slots[other] + 1) % len(self.slots)
            found[other] = self.slots[slots[other]]
            other = other[(self.hashes[found[other]] != hashes[other]) & (found[other] > 0)]
        return found

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a .model file; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.

        A byte-pair model scores its pieces by minus their merge rank; the logarithm of the rank
        stands for their rarity then.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranked = all(model.get_score(i).is_integer() for i in normal)
        cost = (lambda s: math.log(2 - s)) if ranked else (lambda s: -s)
        text = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in normal}
        by_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        content = text | {i: bytes([value]) for value, i in by_byte.items()}
        pieces = {piece: (i, -round(1000 * cost(model.get_score(i)))) for i, piece in text.items()}
        return cls(pieces, [by_byte[value] for value in range(256)], [content.get(i, b"") for i in ids])


_STEP = 0x9E3779B97F4A7C15
#: Size of the hash table of pieces and their beginnings.
_SLOT_BITS = 19


def _piece_hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value + byte + 1) * _STEP % 2**64
    return value


def n_best(vocabulary: Vocabulary, stretch: bytes, best: int = BEST) -> list[tuple[int, list[int]]]:
    """Score and piece ids of the best segmentations of some bytes, found by A-star from their end."""
    size, get = len(stretch), vocabulary.pieces.get
    ahead = [0] + [-(1 << 60)] * size
    into: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]
    for i in range(size):
        for j in range(i + 1, min(size, i + vocabulary.longest) + 1):
            found = get(stretch[i:j]) or (j == i + 1 and (vocabulary.byte_ids[stretch[i]], vocabulary.unknown))
            if found:
                into[j].append((i, *found))
                ahead[j] = max(ahead[j], ahead[i] + found[1])
    results: list[tuple[int, list[int]]] = []
    visits = [0] * (size + 1)
    turn = itertools.count()
    heap: list = [(-ahead[size], size, 0, 0, None)]
    while heap and len(results) < best:
        estimate, at, _, behind, path = heapq.heappop(heap)
        if not at:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            results.append((-estimate, ids))
            continue
        visits[at] += 1
        if visits[at] <= best:
            for i, piece, score in into[at]:
                heapq.heappush(heap, (-(ahead[i] + score + behind), i, next(turn), behind + score, (piece, path)))
    return results


class Segmentations(NamedTuple):
    """The best segmentation of many stretches; `gap` is how far the second best lies behind."""

    ids: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    gaps: np.ndarray


_NONE = -(1 << 60)
#: Stretches of up to so many bytes are segmented side by side, others one by one.
_WIDTHS = (4, 8, 12, 16, 24, 32, 48)


def _side_by_side(vocabulary: Vocabulary, letters: np.ndarray, sizes: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Viterbi from both ends over columns of bytes: (column, place, id) of the best pieces, scores and gaps."""
    width, count = letters.shape
    ahead, behind = np.full((width + 1, count), _NONE), np.full((width + 1, count), _NONE)
    ahead[0], behind[sizes, np.arange(count)] = 0, 0
    origin, piece = np.zeros((width + 1, count), np.int32), np.zeros((width + 1, count), np.int32)
    byte_ids, edges = np.array(vocabulary.byte_ids, np.int32), []
    for i in range(width):
        rows = np.flatnonzero(sizes > i)
        hashes = np.zeros(len(rows), np.uint64)
        for j in range(i + 1, min(width, i + vocabulary.longest) + 1):
            hashes = (hashes + letters[j - 1][rows] + np.uint64(1)) * np.uint64(_STEP)
            at = vocabulary.find(hashes)
            ids, scores = vocabulary.ids[at], vocabulary.scores[at]
            if j == i + 1:
                alone = np.flatnonzero(ids < 0)
                ids[alone], scores[alone] = byte_ids[letters[i][rows[alone]]], vocabulary.unknown
            real = np.flatnonzero(ids >= 0)
            some, scores = rows[real], scores[real]
            total = ahead[i][some] + scores
            edges.append((i, j, some, scores))
            better = np.flatnonzero(total > ahead[j][some])
            best = some[better]
            ahead[j][best], origin[j][best], piece[j][best] = total[better], i, ids[real[better]]
            on = np.flatnonzero((at > 0) & (sizes[rows] > j))
            rows, hashes = rows[on], hashes[on]
            if not len(rows):
                break
    used = np.full((width + 1, count), -1, np.int32)
    rows, ends, path = np.arange(count), sizes.copy(), []
    while len(rows):
        used[ends, rows] = begins = origin[ends, rows]
        path.append((rows, begins, piece[ends, rows]))
        rows, ends = rows[begins > 0], begins[begins > 0]
    best = ahead[sizes, np.arange(count)]
    second = np.full(count, _NONE)
    for i, j, some, scores in reversed(edges):
        total = behind[j][some] + scores
        behind[i][some] = np.maximum(behind[i][some], total)
        other = np.flatnonzero(used[j][some] != i)
        some = some[other]
        second[some] = np.maximum(second[some], total[other] + ahead[i][some])
    return path, best, best - second


def segment(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Segmentations:
    """The best segmentation of each stretch of `data`."""
    sizes = ends - starts
    scores, gaps = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    least = 0
    for width in _WIDTHS:
        own = np.flatnonzero((sizes > least) & (sizes <= width))
        least = width
        if len(own):
            places = np.minimum(starts[own, None] + np.arange(width), len(data) - 1)
            path, scores[own], gaps[own] = _side_by_side(vocabulary, np.ascontiguousarray(data[places].T), sizes[own])
            found += [(own[rows], begins, ids) for rows, begins, ids in path]
    for k in np.flatnonzero(sizes > least).tolist():
        (scores[k], ids), *others = n_best(vocabulary, data[starts[k] : ends[k]].tobytes(), 2)
        gaps[k] = scores[k] - others[0][0] if others else -_NONE
        found.append((np.full(len(ids), k), np.arange(len(ids)), np.array(ids)))
    if not found:
        return Segmentations(np.zeros(0, np.int32), np.zeros(1, np.int64), scores, gaps)
    rows, places, ids = (np.concatenate(x) for x in zip(*found, strict=True))
    return Segmentations(ids[np.lexsort((places, rows))].astype(np.int32), np.append(0, np.cumsum(np.bincount(rows, minlength=len(sizes)))), scores, gaps)


def combined(choices: dict[int, list[tuple[int, list[int]]]], total: int, best: int = BEST) -> list[tuple[int, dict[int, list[int]]]]:
    """Score of each of a text's best segmentations, and by place the stretches that differ from the first.

    choices: the best segmentations of the n - 1 stretches with the smallest gaps. The n best ones of the
    text differ from its first in no other stretch.
    """
    found: list[tuple[int, dict[int, list[int]]]] = [(total, {})]
    for place, ((first, _), *others) in choices.items():
        found += [(score + other - first, {**changes, place: ids}) for score, changes in found for other, ids in others]
        found = heapq.nlargest(best, found, key=lambda x: x[0])
    return found


def _stretches(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with a space before each text, the first and end of stretches that no piece crosses, and their bounds."""
    filled = bounds[:-1] < bounds[1:]
    data = np.insert(data, bounds[:-1][filled], 32)
    bounds = bounds + np.append(0, np.cumsum(filled))
    new = np.zeros(len(data), bool)
    if not vocabulary.crossed:
        new[1:] = (data[1:] == 10) | (data[:-1] == 10) | (data[1:] == 32) & (data[:-1] != 32)
    new[bounds[:-1][filled]] = True
    starts = np.flatnonzero(new)
    return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds)


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of piece ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(vocabulary.content.__getitem__, ids))[1:].decode(errors="replace")


_OTHERS = pa.list_(
    pa.struct({"score": pa.float64(), "changes": pa.list_(pa.struct({"first": pa.int32(), "pieces": pa.int32(), "ids": pa.list_(pa.int32())}))})
)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", best: int = BEST) -> DataFrame:
    """One row for each input row: the id, `ids`, `score`, `others` and `lossless`.

    `ids` are the pieces of the best segmentation and `score` is its log-probability. `others` holds the
    next best ones: their scores, and what they have in place of which pieces. `lossless` says that the
    ids decode to the text. Null and empty texts have no pieces and the score 0. Spaces and characters
    outside the vocabulary survive; the latter are spelt in bytes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = lru_cache(maxsize=REMEMBERED)(lambda stretch: n_best(vocabulary, stretch, best))
        for batch in batches:
            for row, data, bounds in tx.slices(batch.column("text"), SLICE_BYTES):
                spaced, starts, ends, words = _stretches(vocabulary, data, bounds)
                _, first, which = np.unique(tx.hash_spans(spaced, starts, ends), return_index=True, return_inverse=True)
                known = segment(vocabulary, spaced, starts[first], ends[first])
                sizes = np.diff(known.bounds)[which]
                places = np.append(0, np.cumsum(sizes))
                ids = known.ids[np.arange(places[-1]) + np.repeat(known.bounds[which] - places[:-1], sizes)]
                totals = np.append(0, np.cumsum(known.scores[which]))[words]
                others, lossless = [], []
                for text in range(len(bounds) - 1):
                    gaps = known.gaps[which[words[text] : words[text + 1]]]
                    near = (np.argpartition(gaps, best - 1)[: best - 1] if len(gaps) > best else np.arange(len(gaps))) + words[text]
                    choices = {k: search(spaced[starts[k] : ends[k]].tobytes()) for k in near.tolist()}
                    rest = combined(choices, int(totals[text + 1] - totals[text]), best)[1:]
                    others.append(
                        [
                            {
                                "score": score / 1000,
                                "changes": [
                                    {"first": int(places[k] - places[words[text]]), "pieces": int(sizes[k]), "ids": x} for k, x in sorted(changes.items())
                                ],
                            }
                            for score, changes in rest
                        ]
                    )
                    own = ids[places[words[text]] : places[words[text + 1]]].tolist()
                    lossless.append(b"".join(map(vocabulary.content.__getitem__, own))[1:] == data[bounds[text] : bounds[text + 1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(others)),
                        tx.lists(ids, places[words]),
                        pa.array(np.diff(totals) / 1000),
                        pa.array(others, _OTHERS),
                        pa.array(lossless, pa.bool_()),
                    ],
                    ["id", "ids", "score", "others", "lossless"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    other = "array<struct<score double, changes array<struct<first int, pieces int, ids array<int>>>>>"
    return source.mapInArrow(encode, f"id {kind}, ids array<int>, score double, others {other}, lossless boolean").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row for each input row: the id and the `text` of its piece ids; null stays null."""

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode(vocabulary, ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return source.mapInArrow(back, f"id {source.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
