"""Vectorised word scanning of Arrow text columns.

A column's texts are processed in runs of about a quarter megabyte.  Each run
is folded to lower case (A-Z only) and squeezed, so that exactly one blank
follows every word.  Prefix sums of a polynomial hash then give the hash of
any sequence of whole words with two look-ups, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Word bytes when words are split at white space only (blank, tab to carriage return).
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Word bytes when words are ASCII letters, digits and every non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20_11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(1 << max(19, int(at_least).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 offsets; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive rows [a, b) of about ``size`` bytes; a longer text is a run of its own."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1)
        yield a, b
        a = b


class Words:
    """The words of rows [a, b) of a text column.

    ``first`` holds the number of words before each row (one more entry than
    rows); ``start`` and ``end`` bound the words in the column's bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, a: int, b: int, word_bytes: np.ndarray):
        low = offsets[a]
        text = _LOWER[data[low : offsets[b]]]
        inside = word_bytes[text]
        edges = offsets[a : b + 1] - low
        # A word also ends where its text ends, so words never join across rows.
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cut = edges[1:-1]
        cut = cut[cut < len(text)]
        starts[cut] |= inside[cut]
        self.start = np.flatnonzero(starts)
        ends = np.zeros(len(text) + 1, dtype=bool)
        ends[1:] = inside
        ends[1:-1] &= ~inside[1:] | starts[1:]
        self.end = np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, edges)
        self.text = text
        self._sums = None
        self._inside = inside

    def __len__(self) -> int:
        return len(self.start)

    def _prepare(self) -> None:
        length = self.end - self.start
        at = np.zeros(len(length) + 1, dtype=np.int64)
        np.cumsum(length + 1, out=at[1:])
        # Word bytes move together with one separator (value 0) after each word.
        squeezed = np.zeros(int(at[-1]), dtype=np.uint64)
        spot = np.ones(int(at[-1]), dtype=bool)
        spot[at[1:] - 1] = False
        squeezed[spot] = _VALUES[self.text[self._inside]]
        up, self._down = powers(len(squeezed) + 1)
        squeezed *= up[: len(squeezed)]
        self._sums = np.zeros(len(squeezed) + 1, dtype=np.uint64)
        np.cumsum(squeezed, out=self._sums[1:])
        self._at = at

    def hashes(self, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """64-bit hashes of the word sequences [begin, stop); equal words give equal hashes anywhere."""
        if self._sums is None:
            self._prepare()
        low = self._at[begin]
        return mix((self._sums[self._at[stop] - 1] - self._sums[low]) * self._down[low] + (stop - begin).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside a row, and the first word of each."""
        count = np.diff(self.first) - size + 1
        rows = np.flatnonzero(count > 0)
        count = count[rows]
        if not len(rows):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        shift = np.repeat(self.first[rows] - (np.cumsum(count) - count), count)
        begin = np.arange(int(count.sum()), dtype=np.int64) + shift
        return self.hashes(begin, begin + size), begin


def scan(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Rows [a, b) of a text column with their words, run by run."""
    data, offsets = text_bytes(column)
    for a, b in runs(offsets):
        yield a, b, Words(data, offsets, a, b, word_bytes)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The fixed 64-bit values that stand for bytes in all hashes."""
    return _VALUES[data]
