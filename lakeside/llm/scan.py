"""Vectorized scanning of the texts in Arrow batches.

A batch's texts lie one after another in one UTF-8 buffer.  The functions here
find words and hash them with numpy over slices of that buffer, so no Python
code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_rng = np.random.Generator(np.random.PCG64(20240607))
# One random odd number per byte value; upper-case ASCII letters share the
# number of their lower-case form in the second table.
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
WINDOW_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = {"up": _powers(_BASE, CHUNK_BYTES + 1), "down": _powers(_INVERSE, CHUNK_BYTES + 1)}


def _table(name: str, n: int) -> np.ndarray:
    if len(_tables[name]) >= n:
        return _tables[name][:n]
    return _powers(_BASE if name == "up" else _INVERSE, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Chunk:
    """Consecutive texts of a batch: rows ``first`` to ``first + rows``."""

    first: int
    offsets: np.ndarray  # rows + 1 byte offsets into data
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """Running sums from which ``span_hash`` gets the hash of any byte span."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * _table("up", len(self.data)), out=out[1:])
        return out

    def span_hash(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the bytes of each span, wherever the span lies."""
        return mix((prefix[end] - prefix[start]) * _table("down", len(self.data) + 1)[start])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of bytes other than white space, and the
        index of each row's first word (rows + 1 values)."""
        word = ~SPACE[self.data]
        start, end = word.copy(), word.copy()
        start[1:] &= ~word[:-1]
        end[:-1] &= ~word[1:]
        filled = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        start[filled] = word[filled]
        lasts = self.offsets[1:][self.offsets[:-1] < self.offsets[1:]] - 1
        end[lasts] = word[lasts]
        start = np.flatnonzero(start)
        return start, np.flatnonzero(end) + 1, np.searchsorted(start, self.offsets)

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each row."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64 if per_byte.dtype.kind in "bui" else np.float64)
        np.cumsum(per_byte, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts in slices of about ``most`` bytes; a longer text is alone.

    Null counts as empty.  Every row belongs to exactly one slice.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


def window_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive word hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * WINDOW_CODES[i]
    return mix(total)


def windows_of_rows(word_index: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of each window that lies within one row."""
    counts = np.maximum(np.diff(word_index) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.zeros(0, np.int64)
    return rows, np.arange(len(rows)) - before[rows] + word_index[:-1][rows]


def word_shingles(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A-Z are lower-cased.  A text with fewer words has one shingle, the whole
    sequence; a text without words has none.
    """
    for chunk in chunks(texts):
        start, end, index = chunk.words()
        hashes = chunk.span_hash(chunk.prefix_hash(LOWER_CODES), start, end)
        windows = window_hash(hashes, width)
        for a, b in zip(index[:-1].tolist(), index[1:].tolist()):
            if b - a >= width:
                found = np.sort(windows[a:b - width + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mix(np.sum(hashes[a:b] * WINDOW_CODES[:b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)
