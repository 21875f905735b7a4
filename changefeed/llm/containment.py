"""Search for short passages inside long texts: MinHash over windows, then exact containment."""

from __future__ import annotations

import math

import numpy as np

from changefeed.llm import text as tx

#: Passages of up to so many shingles are looked up shingle by shingle.
SMALL = 4


def block_minima(values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least value in each block of `size` values of each text, and the bounds of its blocks."""
    starts, out = block_starts(bounds, size)
    return np.minimum.reduceat(values, starts), out


def block_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    count = -(-np.diff(bounds) // size)
    out = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(out[-1]) - np.repeat(out[:-1], count)
    return place * size + np.repeat(bounds[:-1], count), out


class PassageIndex:
    """Passages by the size of their shingle sets, each with enough minima to be found.

    A partition holds passages with more than half of `size` shingles and up to `size`. Windows of
    two neighbouring blocks of `size` shingles then hold any occurrence whole. A passage contained to
    `threshold` has a similarity of at least j to its window, and m minima miss it with probability
    (1 - j) ** m, which is held under `miss`.
    """

    def __init__(self, passages: list[np.ndarray], threshold: float, miss: float = 1e-4):
        """passages: the distinct shingles of each, in order."""
        self.passages, self.threshold = passages, threshold
        by_size: dict[int, list[int]] = {}
        for k, found in enumerate(passages):
            if len(found):
                by_size.setdefault(0 if len(found) <= SMALL else 1 << (len(found) - 1).bit_length(), []).append(k)
        small = [(h, k) for k in by_size.pop(0, []) for h in passages[k].tolist()]
        self.small = self._table(small)
        self.parts = dict(sorted(by_size.items()))
        self.minima: dict[int, int] = {}
        for size in self.parts:
            least = size // 2 + 1
            similar = threshold * least / (2 * size + (1 - threshold) * least)
            self.minima[size] = math.ceil(math.log(miss) / math.log(1 - similar))
        self.factors = tx.multipliers(max(self.minima.values(), default=0), seed=5)
        self.tables = {
            (size, i): self._table([(int((passages[k] * self.factors[i]).min()), k) for k in self.parts[size]])
            for size in self.parts
            for i in range(self.minima[size])
        }

    @staticmethod
    def _table(pairs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct values, where each one's passages begin, and the passages."""
        pairs = sorted(pairs)
        values, first = np.unique(np.array([v for v, _ in pairs], np.uint64), return_index=True)
        return values, np.append(first, len(pairs)), np.array([k for _, k in pairs], np.int64)

    @staticmethod
    def _matches(table: tuple[np.ndarray, np.ndarray, np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place in `values` with a passage that has that value."""
        known, first, passages = table
        if not len(known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        places = np.flatnonzero(known[at] == values)
        at = at[places]
        count = first[at + 1] - first[at]
        begin = np.repeat(first[at] - np.cumsum(count) + count, count)
        return np.repeat(places, count), passages[begin + np.arange(count.sum())]

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, passage, shared shingles) for each passage contained to the threshold, in order.

        hashes, bounds: all shingles of the texts, as they follow one another.
        """
        if not len(hashes):
            return []
        total = len(self.passages)
        found = [self._candidates(self._matches(self.small, hashes), bounds, total)]
        for i, factor in enumerate(self.factors):
            minima, ends, size = hashes * factor, bounds, 1
            for part in self.parts:
                minima, ends = block_minima(minima, ends, part // size)
                size = part
                if i < self.minima[part]:
                    windows = minima.copy()
                    np.minimum(windows[:-1], minima[1:], out=windows[:-1])
                    found.append(self._candidates(self._matches(self.tables[part, i], windows), ends, total))
        out, text, own = [], -1, hashes
        for code in np.unique(np.concatenate(found)).tolist():
            if code // total != text:
                text = code // total
                own = np.unique(hashes[bounds[text] : bounds[text + 1]])
            passage = self.passages[code % total]
            at = np.minimum(np.searchsorted(own, passage), len(own) - 1)
            shared = int((own[at] == passage).sum())
            if shared >= self.threshold * len(passage):
                out.append((text, code % total, shared))
        return out

    @staticmethod
    def _candidates(matches: tuple[np.ndarray, np.ndarray], bounds: np.ndarray, total: int) -> np.ndarray:
        places, passages = matches
        return np.unique((np.searchsorted(bounds, places, "right") - 1) * total + passages)
