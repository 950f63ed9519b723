"""Quality rules: text statistics and a learned quality score.

The score is a logistic regression over hashed word and character n-grams,
trained on a bounded sample of labelled documents and calibrated so that it
reads as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.llm.grams import Grams, Rows
from lakeside.llm.scan import chunks, mix, window_hash, windows_of_rows

GRAMS = Grams(bits=16, chars=(3,), words=(1, 2))
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_QUALITY = 0.5


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text; null counts as empty.

    ``word_chars``: characters in words.  ``n_dup_lines``: lines with a word
    that equal an earlier line.  ``n_repeat_words``: words inside a three-word
    window that occurs at least twice in the text.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in names}
    for chunk in chunks(texts):
        here = slice(chunk.first, chunk.first + chunk.rows)
        start, end, index = chunk.words()
        prefix = chunk.prefix_hash()
        out["n_words"][here] = np.diff(index)
        inside = np.zeros(len(chunk.data) + 1, dtype=np.int8)
        inside[start] = 1
        inside[end] -= 1
        heads = (chunk.data & 0xC0) != 0x80  # a character's first byte
        out["word_chars"][here] = chunk.sums(heads & (np.cumsum(inside[:-1], dtype=np.int8) > 0))
        out["n_symbols"][here] = chunk.sums(SYMBOLS[chunk.data])

        rows, firsts = windows_of_rows(index, 3)
        if len(rows):
            windows = window_hash(chunk.span_hash(prefix, start, end), 3)[firsts]
            again = firsts[_repeated(windows, rows)]
            marked = np.zeros(len(start) + 1, dtype=np.int64)
            for i in range(3):
                marked[again + i] = 1
            total = np.concatenate([[0], np.cumsum(marked[:-1])])
            out["n_repeat_words"][here] = total[index[1:]] - total[index[:-1]]

        breaks = np.flatnonzero(chunk.data == 10)
        line_start = np.union1d(chunk.offsets[:-1], breaks + 1)
        line_start = line_start[line_start < len(chunk.data)]
        line_end = np.minimum(np.append(line_start[1:], len(chunk.data)), len(chunk.data))
        line_end = line_end - ((line_end > line_start) & (chunk.data[line_end - 1] == 10))
        worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
        line_start, line_end = line_start[worded], line_end[worded]
        rows = np.searchsorted(chunk.offsets, line_start, "right") - 1
        if len(rows):
            keys = _row_keys(chunk.span_hash(prefix, line_start, line_end), rows)
            _, kept = np.unique(keys, return_index=True)
            out["n_dup_lines"][here] = (np.bincount(rows, minlength=chunk.rows)
                                        - np.bincount(rows[kept], minlength=chunk.rows))
    return out


def _row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes + mix(rows.astype(np.uint64) + np.uint64(1))


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions whose hash occurs again in the same row."""
    keys = _row_keys(hashes, rows)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]


@dataclass
class QualityModel:
    """Weights per hash bucket, with the calibration p = 1 / (1 + exp(-(scale * score + shift)))."""

    table: np.ndarray
    scale: float
    shift: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * scores + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(rows: Rows, good: np.ndarray, epochs: int = 15, rate: float = 0.5, batch: int = 32,
          seed: int = 11) -> QualityModel:
    """Fit the weights on three quarters of the rows and the calibration on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(good))
    held, learn = order[:len(order) // 4], order[len(order) // 4:]
    weights, seen, bias = np.zeros(1 << GRAMS.bits), np.full(1 << GRAMS.bits, 1e-8), 0.0
    for _ in range(epochs):
        rng.shuffle(learn)
        for first in range(0, len(learn), batch):
            chosen = learn[first:first + batch]
            buckets, values, which = rows.take(chosen)
            score = np.bincount(which, weights[buckets] * values, len(chosen)) + bias
            wrong = (_sigmoid(score) - good[chosen]) / len(chosen)
            used, slot = np.unique(buckets, return_inverse=True)
            step = np.bincount(slot, wrong[which] * values, len(used))
            seen[used] += step * step
            weights[used] -= rate * step / np.sqrt(seen[used])
            bias -= 0.1 * wrong.sum()
    table = weights[:, None].astype(np.float32)
    scores = rows.scores(table)[held if len(held) else learn, 0]
    truth = good[held if len(held) else learn]
    # Platt scaling by Newton steps; the smoothed targets keep it finite when
    # the classes are separated.
    yes, no = truth.sum(), len(truth) - truth.sum()
    target = np.where(truth > 0, (yes + 1) / (yes + 2), 1 / (no + 2))
    fitted = np.array([1.0, bias])
    design = np.stack([scores, np.ones(len(scores))], axis=1)
    for _ in range(50):
        p = _sigmoid(design @ fitted)
        slope = design.T @ (p - target) + 1e-3 * (fitted - [1.0, bias])
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fitted = fitted - step / max(1.0, np.abs(step).max())
    return QualityModel(table, float(max(fitted[0], 1e-3)), float(fitted[1]))


def fit(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> QualityModel | None:
    """Learn from about ``sample`` labelled documents, chosen by a hash of their id.

    None if no labelled document has a text.
    """
    labels = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = labels.count()
    if not known:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30))
    few = int(min(1.0, sample / known) * (1 << 30))
    # Chosen by the same rule on both sides, so that only the sample is shuffled.
    texts = documents.filter((place < few) & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    chosen = labels.filter(place < few).groupBy(F.col("doc_id").cast("long")).agg(F.min("quality").alias("quality"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(GRAMS.features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([b.tobytes() for b, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], ["doc_id", "quality", "buckets", "values"])

    rows = (texts.join(chosen, "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
            .mapInArrow(featurize, "doc_id long, quality int, buckets binary, values binary").limit(2 * sample).collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["buckets"])))
    features = Rows.of([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["values"], np.float32)) for r in rows])
    return train(features, np.array([r["quality"] for r in rows], dtype=float))


def assess(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Statistics, learned quality and the verdict for every document.

    A document fails the fixed rules with fewer than 50 words or if more than
    half of its words lie in repeated windows.  Others are kept when their
    calibrated quality is at least ``LEAST_QUALITY``; without a model (no
    labels) the fixed rules decide alone and ``quality`` is null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, quality double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column("text")
            found = text_statistics(texts)
            failed = ((found["n_words"] < LEAST_WORDS)
                      | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]))
            quality = None if own is None else own.probability(GRAMS.scores(texts, own.table)[:, 0])
            kept = ~failed if quality is None else ~failed & (quality >= LEAST_QUALITY)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found.values()), pa.array(failed), pa.array(kept),
                 pa.nulls(len(texts), pa.float64()) if quality is None else pa.array(quality)],
                ["doc_id", *found, "base_failed", "kept", "quality"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
