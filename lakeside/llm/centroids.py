"""k-means over integer vectors, with most distances ruled out unseen.

Ptolemy's inequality bounds the distance of a vector x and a centroid c from
below by their distances to any two pivots p and q:

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

Pivots never move, so each vector's distances to them are computed once and
stored beside it.  A round computes in full only the distances that these bounds
do not rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.llm.lloyd import SUMS, GroupSums, matrix, moved
from lakeside.session import new_work_dir

PAIRS = 4
#: Far above the rounding error of the bounds' few floating-point steps.
SLACK = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` and the same row of ``b``."""
    gap = a - b
    return np.einsum("nd,nd->n", gap, gap)


def pivot_pairs(points: np.ndarray, pairs: int = PAIRS) -> np.ndarray:
    """Up to ``pairs`` pairs of points, each the farthest apart of what is left."""
    gap = np.stack([squared_distances(points, p[None, :]) for p in points]) if len(points) else np.zeros((0, 0), np.int64)
    chosen = []
    while len(chosen) < pairs and gap.size and gap.max() > 0:
        p, q = np.unravel_index(gap.argmax(), gap.shape)
        chosen.append([points[p], points[q]])
        gap[[p, q]] = 0
        gap[:, [p, q]] = 0
    return np.array(chosen, dtype=np.int64).reshape(len(chosen), 2, points.shape[1])


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to both pivots of each pair."""
    out = [np.sqrt(squared_distances(vectors, p[None, :]).astype(np.float64)) for pair in pivots for p in pair]
    return np.stack(out, axis=1).reshape(len(vectors), len(pivots), 2) if out else np.zeros((len(vectors), 0, 2))


def lower_bounds(vectors: np.ndarray, centroids: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """At most the squared distance of each vector and centroid, from their pivot distances."""
    bound = np.zeros((len(vectors), len(centroids)))
    for pair, gap in enumerate(apart):
        one = vectors[:, pair, 0, None] * centroids[None, :, pair, 1]
        two = vectors[:, pair, 1, None] * centroids[None, :, pair, 0]
        np.maximum(bound, (np.abs(one - two) - SLACK * (one + two)) / gap, out=bound)
    return bound * bound * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid, ties to the smaller number."""
    apart = np.sqrt(squared_distances(pivots[:, 0], pivots[:, 1]).astype(np.float64))
    bound = lower_bounds(to_pivots, pivot_distances(centroids, pivots), apart)
    likely = squared_distances(vectors, centroids[bound.argmin(axis=1)])
    row, candidate = np.nonzero(bound <= likely[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[row, candidate] = squared_distances(vectors[row], centroids[candidate])
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids after ``rounds`` moves of them.

    ``vectors`` holds ``vec_id`` and ``v``, an array of integers of one length
    (see ``lloyd.comparable``); rows without ``v`` are left out.  The centroids
    start as the vectors whose ids have the smallest hashes, so a rerun starts
    alike, and there are fewer if there are fewer vectors with an id.  Each move
    takes a centroid to the floor of its members' mean.

    Returns the rows of ``vectors`` with ``cluster`` and ``distance`` (squared),
    in place of columns so named, and the centroids.  Rows without an id are
    assigned like others, and repeated rows count as often as they come.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter("v is not null").drop("cluster", "distance")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.filter("vec_id is not null").select(order.alias("o"), "v").orderBy("o", "v").limit(k).collect()
    if not starts:
        return vectors.limit(0).selectExpr("*", "int(null) cluster", "bigint(null) distance"), np.zeros((0, 0), np.int64)
    centroids = np.array([r.v for r in starts], dtype=np.int64)
    pivots = pivot_pairs(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivot_distances(matrix(batch.column("v")), pivots).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(list(found), pa.list_(pa.float64()))], ["own", "to_pivots"])

    path = new_work_dir(spark, "clusters")
    packed = vectors.select(F.struct("*").alias("own"), "v")
    packed.mapInArrow(measure, T.StructType([packed.schema["own"]]).add("to_pivots", T.ArrayType(T.DoubleType()))).write.parquet(path)
    measured = spark.read.parquet(path).select("own", "own.v", "to_pivots")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch.column("v"))
        to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(len(rows), len(pivots), 2)
        return rows, *nearest(rows, to_pivots, centroids, pivots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = GroupSums(*centroids.shape)
        for batch in batches:
            rows, best, _ = assigned(batch)
            sums.add(best, rows)
        yield sums.rows()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(best, pa.int32()), pa.array(distance)], ["own", "cluster", "distance"])

    for _ in range(rounds):
        centroids = moved(centroids, measured.select("v", "to_pivots").mapInArrow(add_up, SUMS))
    found = measured.mapInArrow(label, T.StructType([packed.schema["own"]]).add("cluster", "integer").add("distance", "long"))
    return found.select("own.*", "cluster", "distance"), centroids
