"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams; a linear
softmax turns that mean into one probability per language.  The model is
trained by stochastic gradient descent on a bounded sample of labelled
documents, and its probabilities are calibrated on a part of the sample that
it did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.llm.grams import Grams, Rows

UNKNOWN = "und"
GRAMS = Grams(bits=14, chars=(2, 4))


@dataclass
class LanguageModel:
    """``table`` holds one logit row per hash bucket: the bucket's embedding
    times the softmax weights.  ``least`` is the calibrated confidence below
    which a text belongs to none of the languages."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return _softmax((logits + self.bias) * self.sharpness)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: Rows, labels: np.ndarray, languages: list[str], dims: int = 16, epochs: int = 12,
          rate: float = 0.3, batch: int = 32, seed: int = 7, accepted: float = 0.995) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows, calibrate on the rest.

    The rejection threshold leaves twice the doubt (1 - confidence) that a share
    ``accepted`` of the calibration rows stays within.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held = order[:len(order) // 5]
    learn = order[len(order) // 5:]
    k = len(languages)
    embed = rng.normal(0, 0.1, (1 << GRAMS.bits, dims))
    weights = rng.normal(0, 0.1, (dims, k))
    bias = np.zeros(k)
    # Adaptive step sizes: rare n-grams keep learning after common ones settle.
    seen_embed, seen_weights = np.full(len(embed), 1e-8), np.full(weights.shape, 1e-8)
    for _ in range(epochs):
        rng.shuffle(learn)
        for first in range(0, len(learn), batch):
            chosen = learn[first:first + batch]
            buckets, values, which = rows.take(chosen)
            mean = np.zeros((len(chosen), dims))
            np.add.at(mean, which, embed[buckets] * values[:, None])
            wrong = _softmax(mean @ weights + bias)
            wrong[np.arange(len(chosen)), labels[chosen]] -= 1
            wrong /= len(chosen)
            to_weights, to_mean = mean.T @ wrong, wrong @ weights.T
            used, slot = np.unique(buckets, return_inverse=True)
            step = np.zeros((len(used), dims))
            np.add.at(step, slot, to_mean[which] * values[:, None])
            seen_embed[used] += np.mean(step * step, axis=1)
            seen_weights += to_weights * to_weights
            embed[used] -= rate * step / np.sqrt(seen_embed[used])[:, None]
            weights -= rate * to_weights / np.sqrt(seen_weights)
            bias -= 0.1 * wrong.sum(axis=0)
    table = (embed @ weights).astype(np.float32)
    model = LanguageModel(languages, table, bias, 1.0, 0.0)
    if len(held) and k > 1:
        logits = rows.scores(table)[held]
        right = labels[held]

        def loss(sharpness: float) -> float:
            p = _softmax((logits + bias) * sharpness)[np.arange(len(held)), right]
            return -float(np.mean(np.log(np.maximum(p, 1e-12))))

        model.sharpness = min(np.geomspace(0.1, 1, 24).tolist(), key=loss)
        confidence = model.probabilities(logits).max(axis=1)
        # New texts may be twice as doubtful as the doubtful ones seen here.
        model.least = float(max(0.0, 1 - 2 * (1 - np.quantile(confidence, 1 - accepted))))
    return model


def fit(documents: DataFrame, eligible: Column, per_language: int = 600) -> LanguageModel | None:
    """Learn from about ``per_language`` documents of each value of ``lang``.

    Which documents are taken follows from a hash of ``doc_id``.  Rows without
    text, language or id teach nothing.  None if no row can teach.
    """
    usable = documents.filter(eligible & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                              & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < int(min(1.0, per_language / size) * (1 << 30))))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(GRAMS.features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([b.tobytes() for b, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], ["doc_id", "lang", "buckets", "values"])

    sample = (usable.filter(chosen).select(F.col("doc_id").cast("long"), "lang", "text")
              .mapInArrow(featurize, "doc_id long, lang string, buckets binary, values binary")
              .limit(2 * per_language * len(sizes)).collect())
    sample.sort(key=lambda r: (r["doc_id"], r["lang"], bytes(r["buckets"])))
    languages = sorted(sizes)
    rows = Rows.of([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["values"], np.float32)) for r in sample])
    return train(rows, np.array([languages.index(r["lang"]) for r in sample], dtype=int), languages)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row.

    ``score`` is the calibrated probability of the predicted language.  A text
    that is null or has no letters, or any text if there is no model, gets the
    language ``und``, the score 0 and is not accepted.  A text whose score is
    below the model's threshold keeps its best guess but is not accepted.
    Columns of those names in the input are replaced.
    """
    documents = documents.drop("lang_pred", "score", "accepted")
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    shared = documents.sparkSession.sparkContext.broadcast(model)
    letters = "__letters"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            p = own.probabilities(GRAMS.scores(batch.column("text"), own.table))
            known = np.asarray(batch.column(letters).fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
            best = np.where(known, p.argmax(axis=1), len(own.languages)) if len(p) else np.zeros(0, int)
            score = np.where(known, p.max(axis=1), 0.0) if len(p) else np.zeros(0)
            names = pa.array([*own.languages, UNKNOWN]).take(pa.array(best))
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != letters]
            yield pa.RecordBatch.from_arrays([*columns, names, pa.array(score), pa.array(known & (score >= own.least))],
                                             [*(n for n in batch.schema.names if n != letters), "lang_pred", "score", "accepted"])

    schema = documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    for field in schema:
        field.nullable = True
    return documents.withColumn(letters, F.col("text").rlike(r"\p{L}")).mapInArrow(label, schema)
