"""Exact nearest vectors by inner product.

Vectors are compared through means and deviations of their segments, coarse to
fine.  By Cauchy-Schwarz these bound the distance of two vectors from below and
so their product from above; only pairs whose bound reaches the best products
found so far are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
BLOCK = 2048


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector is null, empty or
    holds a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment, mean and deviation times the root of its length.

    The product of two such rows is at least the product of the vectors, and
    their distance at most the distance of the vectors.
    """
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    length = np.diff(edges)
    sums = np.add.reduceat(vectors, edges[:-1], axis=1)
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    spread = np.sqrt(np.maximum(squares - sums * sums / length, 0))
    return np.concatenate([sums / np.sqrt(length), spread], axis=1)


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k best vectors here, except the one with its own id.

    ``ids`` must be ascending, which settles ties.  Returns positions of
    queries, positions of vectors and products.
    """
    own = query_ids[:, None] == ids[None, :]
    exact = queries.astype(np.float64), vectors.astype(np.float64)
    coarse = segment_statistics(exact[0], SEGMENTS[0]) @ segment_statistics(exact[1], SEGMENTS[0]).T
    coarse[own] = -np.inf
    enough = min(k, len(ids))
    # The products of the k most promising vectors are a floor for the answer.
    first = np.argpartition(-coarse, enough - 1, axis=1)[:, :enough]
    floor = np.einsum("qd,qkd->qk", exact[0], exact[1][first])
    floor[np.take_along_axis(own, first, axis=1)] = -np.inf
    floor = floor.min(axis=1)
    slack = 1e-9 * (np.abs(coarse, where=~own, out=np.zeros_like(coarse)).max(axis=1) + 1) + 1e-6
    q, c = np.nonzero((coarse >= (floor - slack)[:, None]) & ~own)
    for segments in SEGMENTS[1:]:
        a, b = segment_statistics(exact[0], segments), segment_statistics(exact[1], segments)
        kept = np.concatenate([np.einsum("nd,nd->n", a[q[i:i + 65536]], b[c[i:i + 65536]]) for i in range(0, len(q), 65536)]
                              or [np.zeros(0)]) >= (floor - slack)[q]
        q, c = q[kept], c[kept]
    score = np.concatenate([np.einsum("nd,nd->n", queries[q[i:i + 65536]], vectors[c[i:i + 65536]])
                            for i in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
    order = np.lexsort((c, -score, q))
    q, c, score = q[order], c[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], c[rank < k], score[rank < k]


def _pack(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors of equal length, sorted by id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            parts = held.pop(size)
            ids, values = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            order = np.argsort(ids, kind="stable")
            return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids[order].tobytes()], pa.binary()),
                                               pa.array([values[order].tobytes()], pa.binary())], ["size", "ids", "vectors"])

        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            lists = batch.column("v")
            flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                ends = np.cumsum(sizes)[rows]
                values = flat[(ends - size)[:, None] + np.arange(size)]
                for i in range(0, len(rows), BLOCK):
                    held.setdefault(size, []).append((ids[rows[i:i + BLOCK]], values[i:i + BLOCK]))
                    if sum(len(p[0]) for p in held[size]) >= BLOCK:
                        yield block(size)
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(pack, "size int, ids binary, vectors binary")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs hold ``vec_id`` and ``v``, an array of longs; rows with a null
    in either are ignored.  A query meets the vectors of its own length except
    those with its own id, ties go to the smaller id, and a query has fewer
    rows if fewer vectors exist.  Every block of queries meets every block of
    vectors; the blocks, not the vectors, are what the join replicates.
    """
    usable = "vec_id is not null and v is not null"
    packed = _pack(vectors.filter(usable).select(F.col("vec_id").alias("id"), "v"))
    asked = _pack(queries.filter(usable).select(F.col("vec_id").alias("id"), "v").distinct().coalesce(4))
    lanes = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, 8)
    packed = packed.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    asked = (asked.withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"})
             .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)).cast("array<bigint>"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                q_all = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, size)
                v_all = np.frombuffer(row["vectors"], np.int64).reshape(-1, size)
                for i in range(0, len(q_ids), 512):
                    q, c, score = best_products(q_all[i:i + 512], q_ids[i:i + 512], v_all, ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(q_ids[i:i + 512][q]), pa.array(ids[c]), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])

    found = packed.join(asked, ["size", "lane"]).select("size", "q_ids", "q_vectors", "ids", "vectors").mapInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
