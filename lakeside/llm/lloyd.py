"""Exact rounds of Lloyd's algorithm over vectors of integers.

A task adds up the members of each group with numpy and passes on one row per
group, so a shuffle carries sums and never vectors, however many members a
group has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this (after scaling) could take squared distances out of 64 bits.
LARGEST = 1 << 27
SUMS = "grp int, n long, sums array<bigint>"


def comparable(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector is null or empty, or a
    component is null, not finite or beyond ``LARGEST``."""
    def scaled(x: Column) -> Column:
        return F.lit(scale) * x.cast("double")

    fits = F.forall(vector, lambda x: F.coalesce(F.abs(scaled(x)) <= LARGEST, F.lit(False)))
    return F.when((F.size(vector) > 0) & fits, F.transform(vector, lambda x: F.floor(scaled(x)).cast("int")))


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix of 64-bit integers."""
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


class GroupSums:
    """Running count and sum of the vectors of each group."""

    def __init__(self, groups: int, size: int):
        self.counts, self.sums = np.zeros(groups, np.int64), np.zeros((groups, size), np.int64)

    def add(self, group: np.ndarray, vectors: np.ndarray, weights: np.ndarray | None = None) -> None:
        if len(group):
            order = np.argsort(group, kind="stable")
            first = np.flatnonzero(np.diff(group[order], prepend=-1))
            weights = np.ones(len(group), np.int64) if weights is None else weights
            self.counts[group[order[first]]] += np.add.reduceat(weights[order], first)
            self.sums[group[order[first]]] += np.add.reduceat((vectors * weights[:, None])[order], first, axis=0)

    def rows(self) -> pa.RecordBatch:
        used = np.flatnonzero(self.counts)
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(self.counts[used]),
                                           pa.array(list(self.sums[used]), pa.list_(pa.int64()))], ["grp", "n", "sums"])


def moved(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """The floor of each group's mean; a group without members stays where it is."""
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(centres.shape[1])]
    out = centres.copy()
    for group, n, *total in sums.groupBy("grp").agg(F.sum("n"), *totals).collect():  # one row per group
        out[group] = np.array(total, dtype=np.int64) // n
    return out
