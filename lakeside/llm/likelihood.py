"""Masked pseudo-likelihood of documents.

A small network sees two words on either side of a hidden one and predicts it.
The sum of the log-probabilities of all words, each hidden in turn, scores a
document.

The words are counted over the whole corpus first.  The most frequent ones are
classes of their own, and their number grows with the vocabulary; rarer words
share a class with others about as frequent, in which a word's share comes from
its count.  The classes are the leaves of a binary tree with short paths to
frequent ones, and the network decides at each fork, so that a prediction costs
as many steps as the path is long.  Every task trains on its own part of the
documents and the networks are averaged, each parameter by how often a task
used it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.llm.scan import LOWER_CODES, chunks

REACH, DIMS = 2, 16
COUNTED_AT_ONCE = 1 << 22
BLOCK = 4096  # parameter rows that are averaged together


@dataclass
class Words:
    """Class of each word, and the log of the word's share of its class.

    ``hashes`` has the words that occur more than once, in order.  All others
    occur once and share the class ``once``.
    """

    hashes: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    totals: np.ndarray  # occurrences by class
    once: int

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, singles: int) -> Words:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        own = min(len(hashes), max(4096, int(8 * np.sqrt(len(hashes) + singles))))
        class_of = own + np.log2(np.maximum(counts, 1)).astype(np.int64)
        class_of[np.argsort(-counts, kind="stable")[:own]] = np.arange(own)
        # Number the classes without gaps; the one of single words may be missing in class_of.
        used, class_of = np.unique(np.append(class_of, own), return_inverse=True)
        totals = np.bincount(class_of[:-1], counts, len(used))
        once = int(class_of[-1])
        totals[once] += singles
        share = np.log(counts / totals[class_of[:-1]])
        # A last entry stands for the words that are not in the table.
        return cls(hashes, class_of.astype(np.int32), np.append(share, -np.log(max(singles, 1))).astype(np.float32), totals, once)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word in ``class_of`` and ``log_share``."""
        out, order = np.empty(len(hashes), dtype=np.int64), np.argsort(hashes)
        known = np.append(self.hashes, np.uint64(0))
        at = np.searchsorted(self.hashes, hashes[order])
        out[order] = np.where(known[at] == hashes[order], at, len(self.hashes))
        return out


@dataclass
class Tree:
    """Huffman tree: the forks on the way to each class, and the side taken (1 or -1)."""

    first: np.ndarray  # classes + 1 offsets into forks and sides
    forks: np.ndarray
    sides: np.ndarray
    bias: np.ndarray  # log-odds of side 1 at each fork

    @classmethod
    def of(cls, totals: np.ndarray) -> Tree:
        n = len(totals)
        order = np.argsort(totals, kind="stable").tolist()
        weight = np.maximum(totals, 0.5).tolist() + [0.0] * (n - 1)
        parent, side, bias = np.full(2 * n - 1, -1), np.zeros(2 * n - 1), np.zeros(n - 1)
        leaf, inner = 0, n
        for new in range(n, 2 * n - 1):
            pair = []
            for _ in range(2):
                if leaf < n and (inner == new or weight[order[leaf]] <= weight[inner]):
                    pair.append(order[leaf])
                    leaf += 1
                else:
                    pair.append(inner)
                    inner += 1
            a, b = pair
            weight[new] = weight[a] + weight[b]
            parent[pair], side[a], side[b] = new, 1, -1
            bias[new - n] = np.log(weight[a] / weight[b])
        steps, at, classes = [], np.arange(n), np.arange(n)
        while len(classes := classes[parent[at] >= 0]):
            at = at[parent[at] >= 0]
            steps.append((classes, parent[at] - n, side[at]))
            at = parent[at]
        if not steps:
            return cls(np.zeros(n + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32), bias)
        owner, forks, sides = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(owner, kind="stable")
        return cls(np.searchsorted(owner[order], np.arange(n + 1)), forks[order], sides[order].astype(np.float32), bias)

    def paths(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each path starts in the result, and position in ``classes``, fork and side of each step."""
        sizes = self.first[classes + 1] - self.first[classes]
        start = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) + np.repeat(self.first[classes] - start, sizes)
        return start, np.repeat(np.arange(len(classes)), sizes), self.forks[step], self.sides[step]


class Network:
    """Vectors per relative position and class, then one per fork of the tree.

    The last column of ``rows`` is the bias of a fork.
    """

    def __init__(self, tree: Tree, rows: np.ndarray) -> None:
        self.tree, self.rows = tree, rows
        self.forks_at = 2 * REACH * len(tree.first)  # one more than classes: outside the text
        self.used, self.squares = np.zeros(len(rows)), np.full(len(rows), 1e-8)

    @classmethod
    def start(cls, tree: Tree, seed: int = 3) -> Network:
        rng, outer = np.random.default_rng(seed), 2 * REACH * len(tree.first)
        rows = rng.normal(0, 0.3, (outer + len(tree.bias), DIMS + 1)).astype(np.float32)
        rows[outer:] *= 0.1
        rows[:outer, DIMS], rows[outer:, DIMS] = 0, tree.bias
        return cls(tree, rows)

    def hidden(self, seen: np.ndarray) -> np.ndarray:
        out = np.tanh(sum(self.rows[seen[i]] for i in range(2 * REACH)))
        out[:, DIMS] = 1
        return out

    def log_probabilities(self, seen: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target class, given the rows seen around it."""
        _, word, fork, side = self.tree.paths(target)
        x = side * np.einsum("ij,ij->i", self.hidden(seen)[word], self.rows[self.forks_at + fork])
        return -np.bincount(word, np.logaddexp(np.float32(0), -x), len(target))

    def learn(self, seen: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch."""
        start, word, fork, side = self.tree.paths(target)
        if not len(fork):
            return
        hidden = self.hidden(seen)
        own, forks = hidden[word], self.rows[self.forks_at + fork]
        wrong = (-side / (1 + np.exp(np.minimum(side * np.einsum("ij,ij->i", own, forks), 60))))[:, None]
        back = np.add.reduceat(wrong * forks, start) * (1 - hidden * hidden)
        self._move(self.forks_at + fork, wrong * own, rate)
        self._move(seen.ravel(), np.tile(back, (2 * REACH, 1)), rate)

    def _move(self, at: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Add up the gradients of each row; rows that moved much take smaller steps."""
        marked = np.zeros(len(self.rows), dtype=bool)
        marked[at] = True
        rows = np.flatnonzero(marked)
        place = np.empty(len(self.rows), dtype=np.int64)
        place[rows] = np.arange(len(rows))
        place = place[at]
        total = np.stack([np.bincount(place, column, len(rows)) for column in gradient.T], axis=1)
        self.used[rows] += np.bincount(place, minlength=len(rows))
        self.squares[rows] += (total * total).mean(axis=1)
        self.rows[rows] -= rate * total / np.sqrt(self.squares[rows])[:, None]


def _words(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice the first row, the hash of each word and each row's first word."""
    for chunk in chunks(texts, size):
        start, end, index = chunk.words()
        yield chunk.first, chunk.span_hash(chunk.prefix_hash(LOWER_CODES), start, end), index


def _context(classes: np.ndarray, index: np.ndarray, outside: int) -> np.ndarray:
    """The network's rows for the words around each word, within its text: (2 * REACH, words)."""
    row = np.repeat(np.arange(len(index) - 1), np.diff(index))
    out = np.full((2 * REACH, len(classes)), outside, dtype=np.int64)
    for i, step in enumerate([s for s in range(-REACH, REACH + 1) if s]):
        a, b = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        if len(classes) > abs(step):
            out[i][a] = np.where(row[a] == row[b], classes[b], outside)
    return out + np.arange(2 * REACH)[:, None] * (outside + 1)


def count_words(documents: DataFrame) -> Words:
    """Count all words of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

        for batch in batches:
            for _, hashes, _ in _words(batch.column("text"), 1 << 19):
                held.append(hashes)
                size += len(hashes)
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words that occur more than once, and a row without word that counts the others."""
        singles = 0
        for batch in batches:
            more = batch.filter(pa.array(batch.column("n").to_numpy() > 1))
            singles += batch.num_rows - more.num_rows
            yield more
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([singles], pa.int64())], ["word", "n"])

    rows = (documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .mapInArrow(repeated, "word long, n long").toArrow())
    single = rows["word"].is_null().to_numpy()
    n = rows["n"].to_numpy()
    return Words.of(rows["word"].drop_null().to_numpy().view(np.uint64), n[~single], int(n[single].sum()))


def train(documents: DataFrame, words: Broadcast[Words], tree: Tree, rounds: int = 3, rate: float = 0.3) -> Network:
    """Average the networks that the tasks train, ``rounds`` times.

    Each round learns from other documents, and all rounds together from every
    document once.
    """
    context = documents.sparkSession.sparkContext
    network = Network.start(tree)
    texts = documents.filter("text is not null").select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)).alias("round"))
    # Every task sends a network, so small partitions share one.
    tasks = max(context.defaultParallelism, documents.rdd.getNumPartitions() // 32)
    for i in range(rounds):
        shared = context.broadcast((tree, network.rows))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forks, start = shared.value
            own, known, seen = Network(forks, start.copy()), words.value, 0
            for rows in batches:
                for _, hashes, index in _words(rows.column("text"), 1 << 19):
                    target = known.class_of[known.find(hashes)].astype(np.int64)
                    around = _context(target, index, len(known.totals))
                    order = np.random.default_rng(len(target)).permutation(len(target))
                    first = 0
                    while first < len(order):
                        # Small steps first, to learn from few words; then larger ones, which cost less.
                        chosen = order[first:first + min(max(32, seen // 32), 4096)]
                        own.learn(around[:, chosen], target[chosen], rate)
                        first, seen = first + len(chosen), seen + len(chosen)
            for block in range(0, len(own.rows), BLOCK):
                used = own.used[block:block + BLOCK]
                if at := np.flatnonzero(used).tolist():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block], pa.int32()), pa.array([np.array(at, np.int32).tobytes()], pa.binary()),
                         pa.array([used[at].tobytes()], pa.binary()), pa.array([own.rows[block:block + BLOCK][at].tobytes()], pa.binary())],
                        ["block", "at", "used", "rows"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for part in batch.to_pylist():
                    used, rows = totals.setdefault(part["block"], (np.zeros(BLOCK), np.zeros((BLOCK, DIMS + 1))))
                    at, n = np.frombuffer(part["at"], np.int32), np.frombuffer(part["used"])
                    used[at] += n
                    rows[at] += n[:, None] * np.frombuffer(part["rows"], np.float32).reshape(-1, DIMS + 1)
            for block, (used, rows) in totals.items():
                at = np.flatnonzero(used)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([at.astype(np.int32).tobytes()], pa.binary()),
                     pa.array([(rows[at] / used[at, None]).astype(np.float32).tobytes()], pa.binary())], ["block", "at", "rows"])

        found = (texts.filter(F.col("round") == i).select("text").coalesce(tasks)
                 .mapInArrow(fit, "block int, at binary, used binary, rows binary").repartition(8, "block")
                 .mapInArrow(average, "block int, at binary, rows binary").collect())
        rows = network.rows.copy()
        for part in found:
            rows[part["block"] + np.frombuffer(part["at"], np.int32)] = np.frombuffer(part["rows"], np.float32).reshape(-1, DIMS + 1)
        network = Network(tree, rows)
    return network


def score_documents(documents: DataFrame, **training: float) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (natural logarithm,
    summed over words) and ``per_word``, its mean.  A text that is null or has
    no words has the sum 0 and a null mean.  Equal texts score alike.
    """
    context = documents.sparkSession.sparkContext
    counted = count_words(documents)
    words, tree = context.broadcast(counted), Tree.of(counted.totals)
    shared = context.broadcast((tree, train(documents, words, tree, **training).rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known = Network(*shared.value), words.value
        for batch in batches:
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for first, hashes, index in _words(batch.column("text"), 1 << 19):
                at = known.find(hashes)
                target = known.class_of[at].astype(np.int64)
                around = _context(target, index, len(known.totals))
                found = known.log_share[at].astype(np.float64)
                for i in range(0, len(target), 4096):
                    part = slice(i, i + 4096)
                    found[part] += network.log_probabilities(around[:, part], target[part])
                rows = np.repeat(np.arange(len(index) - 1), np.diff(index))
                sums[first:first + len(index) - 1] = np.bincount(rows, found, len(index) - 1)
                sizes[first:first + len(index) - 1] = np.diff(index)
            mean = np.divide(sums, sizes, out=np.zeros(len(sums)), where=sizes > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(sums), pa.array(mean, mask=sizes == 0)],
                                             ["doc_id", "n_words", "log_likelihood", "per_word"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_words long, log_likelihood double, per_word double")
