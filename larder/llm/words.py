"""Words of many texts at once: NumPy views of an Arrow text column, word and shingle hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are 64-bit and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.RandomState(17).randint(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
# The same values with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows in runs of about ``size`` bytes, a longer text alone: (first row, bytes, row bounds in them).

    NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word; no word crosses a row's bound."""
    space = IS_SPACE[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    filled = bounds[:-1] < bounds[1:]
    begin, end = bounds[:-1][filled], bounds[1:][filled] - 1
    first[begin] = ~space[begin]
    last[end] = ~space[end]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.array([[_FACTOR], [pow(_FACTOR, -1, 2**64)]], np.uint64).repeat(n, axis=1)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """A hash of the bytes of each span."""
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n_rows: int, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row bounds) of every run of ``length`` words; a row with fewer words gives one, of them all."""
    count = np.bincount(rows, minlength=n_rows)
    total = np.zeros(len(words), np.uint64)
    for j in range(length):
        part = words[j:] * np.uint64((_FACTOR * (2 * j + 1) ** 3) % 2**64)
        total[: len(part)] += np.where(rows[j:] == rows[: len(part)], part, np.uint64(0))
    begin = np.cumsum(count) - count
    place = np.arange(len(words)) - begin[rows]
    kept = place <= np.maximum(count[rows] - length, 0)
    bounds = np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - length + 1, 1), 0))])
    return mix(total[kept] + np.minimum(count[rows[kept]], length).astype(np.uint64)), bounds


def shingle_sets(data: np.ndarray, bounds: np.ndarray, length: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    starts, ends, rows = word_spans(data, bounds)
    hashes, cuts = shingle_hashes(span_hashes(data, starts, ends), rows, len(bounds) - 1, length)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
