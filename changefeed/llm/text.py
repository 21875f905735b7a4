"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

Texts lie end to end in one array; `bounds` holds where each begins, and the end of the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything in ASCII but letters and digits, for text whose punctuation doesn't matter.
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(count: int, seed: int = 1) -> np.ndarray:
    """Odd pseudo-random numbers, the same on every machine."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed * 0x632BE59BD9B4E019 % 2**64)) | np.uint64(1)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into runs of whole texts of about `limit` bytes.

    Yields the first row, the run's UTF-8 bytes and the bounds of its texts; null is empty.
    """
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, content = column.buffers()
    ends = np.frombuffer(places, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the bounds of each text's words.

    With `punctuation`, that also separates words.
    """
    inside = ~(_PUNCTUATION if punctuation else _SPACE)[data]
    filled = bounds[:-1] < bounds[1:]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside.copy()
    before[bounds[:-1][filled]] = False
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside.copy()
    after[bounds[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    values = data[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(values * multipliers(int(sizes.max()))[place], first))


def hash_words(data: np.ndarray, bounds: np.ndarray, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with A-Z in lower case, and the bounds of each text's words."""
    starts, ends, words = find_words(data, bounds, punctuation)
    return hash_spans(LOWER[data], starts, ends), words


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each place on; past the last word, zeros follow."""
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(multipliers(size, seed=2)):
        total += padded[k : k + len(words)] * factor
    return mix(total)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words; a shorter text is one run, without words none."""
    count = np.diff(bounds)
    out = np.concatenate([[0], np.cumsum(np.where(count >= size, count - size + 1, np.minimum(count, 1)))])
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], np.diff(out))
    hashes = runs(words, size)[first]
    for text in np.flatnonzero((count > 0) & (count < size)):
        hashes[out[text]] = runs(words[bounds[text] : bounds[text + 1]], size)[0] ^ np.uint64(count[text])
    return hashes, out


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes in order, without repeats."""
    hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return hashes.view(np.int64)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One Arrow list for each text."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
