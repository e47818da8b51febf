"""Text columns as byte buffers: splitting and hashing words of many documents at once.

The functions work on Arrow batches inside Spark tasks.  Word hashes are
64-bit and depend only on a word's bytes, so they agree across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

#: Kinds of bytes: 0 for white space (space and the five control characters from tab to carriage return), 1 for all others.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def texts(column: pa.Array) -> list[bytes]:
    """Each row's UTF-8 bytes; null counts as empty."""
    return pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary()).to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' UTF-8 bytes in one array, and where each row starts (and the last ends)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: first row, bytes and offsets.

    Arrays that hold eight bytes for each byte of text then stay small; only a
    row longer than the limit gets a larger block of its own.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's first word.

    A word is a run of bytes of one kind; those of kind 0 stand between words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = kinds[data]
    solid, change = kind > 0, kind[1:] != kind[:-1]
    first, last = solid.copy(), solid.copy()
    first[1:] &= change
    last[:-1] &= change
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of byte ranges from one running sum; A-Z count as a-z if asked."""

    def __init__(self, fold_case: bool):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.codes = mix((codes + np.uint64(1)) * _BASE)
        self.grow(BLOCK_BYTES)

    def grow(self, size: int) -> None:
        steps = np.full((2, size + 1), _BASE)
        steps[1] = _BASE_INVERSE
        steps[:, 0] = 1
        self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self.grow(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts])

    def grams(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all strings of ``length`` bytes, wherever they start."""
        if len(data) >= len(self.up):
            self.grow(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=total[1:])
        return mix((total[length:] - total[:-length]) * self.down[: len(data) - length + 1])
