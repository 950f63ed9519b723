"""Linear text models over hashed character and word n-grams.

A text's features are, for each n-gram family (an order of characters or of
words), the share of the text's n-grams that fall into each hash bucket.  A
linear model is then a table with one row of weights per bucket, and a text's
score the mean of the rows that its n-grams pick, summed over the families.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeside.llm.scan import LOWER_CODES, WINDOW_CODES, Chunk, chunks, mix, window_hash, windows_of_rows


@dataclass(frozen=True)
class Grams:
    """Which n-grams to hash, and into how many buckets (2 ** bits).

    Characters are UTF-8 bytes with A-Z lower-cased, white space included, so
    n-grams at word ends differ from those inside words.
    """

    bits: int
    chars: tuple[int, ...] = ()
    words: tuple[int, ...] = ()

    def families(self, chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per family the bucket of each n-gram and each row's first n-gram."""
        shift = np.uint64(64 - self.bits)
        codes = LOWER_CODES[chunk.data] if self.chars else None
        for order in self.chars:
            n = max(len(codes) - order + 1, 0)
            total = np.zeros(n, dtype=np.uint64)
            for i in range(order):
                total += codes[i:i + n] * WINDOW_CODES[i + 8 * order % 32]
            inside = np.ones(n, dtype=bool)
            crossing = (chunk.offsets[1:, None] - np.arange(1, order)).ravel()
            inside[crossing[(crossing >= 0) & (crossing < n)]] = False
            counts = np.maximum(np.diff(chunk.offsets) - order + 1, 0)
            total = total[inside] * np.uint64(0x9E3779B97F4A7C15)
            yield (total >> shift).astype(np.int32), np.concatenate([[0], np.cumsum(counts)])
        if self.words:
            start, end, index = chunk.words()
            hashes = chunk.span_hash(chunk.prefix_hash(LOWER_CODES), start, end)
            for order in self.words:
                rows, firsts = windows_of_rows(index, order)
                found = mix(window_hash(hashes, order)[firsts] + np.uint64(order)) if len(firsts) else hashes[:0]
                yield (found >> shift).astype(np.int32), np.searchsorted(rows, np.arange(len(index)))

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the buckets it uses and their values."""
        for chunk in chunks(texts):
            found = list(self.families(chunk))
            for row in range(chunk.rows):
                values = np.zeros(1 << self.bits, dtype=np.float32)
                for buckets, index in found:
                    own = buckets[index[row]:index[row + 1]]
                    if len(own):
                        values += np.bincount(own, minlength=len(values)).astype(np.float32) / len(own)
                used = np.flatnonzero(values)
                yield used.astype(np.int32), values[used]

    def scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        """Linear scores of each text, one column per column of ``table``."""
        out = np.zeros((len(texts), table.shape[1]))
        for chunk in chunks(texts, 1 << 18):
            for buckets, index in self.families(chunk):
                filled = np.flatnonzero(np.diff(index))
                if len(filled):
                    sums = np.add.reduceat(table[buckets], index[filled], axis=0, dtype=np.float64)
                    out[chunk.first + filled] += sums / np.diff(index)[filled][:, None]
        return out


@dataclass
class Rows:
    """Sparse feature rows one after another."""

    index: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        sizes = [len(b) for b, _ in rows]
        return cls(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                   np.concatenate([b for b, _ in rows] or [np.zeros(0, np.int32)]),
                   np.concatenate([v for _, v in rows] or [np.zeros(0, np.float32)]))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets, values and position in ``rows`` of the chosen rows' features."""
        sizes = self.index[rows + 1] - self.index[rows]
        which = np.repeat(np.arange(len(rows)), sizes)
        before = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
        at = np.arange(len(which)) - before[which] + self.index[rows][which]
        return self.buckets[at], self.values[at], which

    def scores(self, table: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.index) - 1, table.shape[1]))
        for first in range(0, len(out), 256):
            rows = np.arange(first, min(first + 256, len(out)))
            buckets, values, which = self.take(rows)
            for k in range(table.shape[1]):
                out[rows, k] = np.bincount(which, table[buckets, k] * values, len(rows))
        return out
