"""Vectorised hashing of words and byte strings inside Arrow batches.

A string's hash is a polynomial over its bytes modulo 2**64, taken from prefix
sums, so every substring of a chunk is hashed in constant time without making
Python strings. Results are mixed so that all 64 bits are usable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.uint64)
_MAX_KEPT_POWERS = 1 << 22
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

CHUNK_BYTES = 1 << 20

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """A lookup table that is False for bytes in the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in separators:
        table[low : high + 1] = False
    return table


#: Words end at ASCII white space.
SPACED_WORD = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters, digits and any non-ASCII character.
PLAIN_WORD = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse; tables for usual sizes are kept."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        powers, inverses = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverses[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(inverses, out=inverses)
        if size > _MAX_KEPT_POWERS:
            return powers, inverses
        _powers, _inverses = powers, inverses
    return _powers, _inverses


class SubstringHashes:
    """Hashes of any substrings of ``data`` (unsigned bytes)."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _base_powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``chunk_bytes`` bytes.

    Yields the first row's number, the rows' byte offsets (one more than rows,
    from 0) and their bytes. Nulls are empty; a longer row is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, offsets[row : last + 1] - offsets[row], data[offsets[row] : offsets[last]]
        row = last


class Words:
    """The words of a chunk of rows: byte ranges, hashes, and each row's first word."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray):
        self.data = ASCII_LOWER[data]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        before[offsets] = False  # a word never continues into the next row
        self.starts = np.flatnonzero(inside & ~before)
        after = inside.copy()
        after[offsets] = False
        self.ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
        self.row_first = np.searchsorted(self.starts, offsets)
        self.hashes = SubstringHashes(self.data)(self.starts, self.ends)

    def shingles(self, k: int) -> np.ndarray:
        """Hashes of ``k`` consecutive words by first word; those that would pass the chunk's end are left out."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = self.hashes[:n].copy()
        for i in range(1, k):
            out = mix(out * np.uint64(_BASE) + self.hashes[i : n + i])
        return out
