"""Vectors as short codes: each part of a vector is replaced by the nearest entry
of a codebook for that part.

The distinct parts of a batch, in lexicographic order, are the leaves of a trie
whose levels are the dimensions.  A node holds, for every entry, the squared
distance over the dimensions down to it.  Walking the trie depth first adds one
dimension to the node above, so parts that begin alike share that work; at a leaf
the sums are whole distances.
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

#: Neighbouring leaves that are walked together; bounds the memory to a few megabytes.
LEAVES = 1024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part, ties to the lower index.

    ``parts`` must be distinct and in lexicographic order.
    """
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first in range(0, len(parts), LEAVES):
        leaves = parts[first:first + LEAVES]
        # A leaf opens a new node on each level from the first dimension in which it differs from the leaf before.
        opens = np.ones(leaves.shape, dtype=bool)
        np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1, out=opens[1:])
        node, totals = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), np.int64)
        for level in range(leaves.shape[1]):
            new = np.flatnonzero(opens[:, level])
            gap = leaves[new, level, None] - entries[None, :, level]
            gap *= gap
            gap += totals[node[new]]
            totals, node = gap, np.cumsum(opens[:, level]) - 1
        best = totals.argmin(axis=1)
        index[first:first + LEAVES], distance[first:first + LEAVES] = best, totals[np.arange(len(best)), best]
    return index, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row is, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.ones(len(parts), dtype=bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    which = np.zeros(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], which, np.diff(np.append(np.flatnonzero(new), len(parts)))


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Learn one codebook per part of the vectors, and encode every vector.

    ``vectors`` holds ``vec_id`` and ``v``, an array of integers (see
    ``lloyd.comparable``).  Its vectors are cut into ``parts`` equal consecutive
    parts; rows without ``v`` and vectors of another length than the most common
    one that can be cut so are left out.  The codebooks start as the parts of the
    vectors with the smallest ids (fewer than ``entries`` if there are fewer with an
    id), and each round takes every entry to the floor of its parts' mean.

    Returns the rows of ``vectors`` with ``code``, one byte per part, and ``error``,
    the squared distance to what the code stands for, in place of columns so named;
    and the codebooks by part, entry and position.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part: entries must be 1 to 256")
    spark = vectors.sparkSession
    vectors = vectors.drop("code", "error")
    sizes = vectors.filter(f"size(v) > 0 and size(v) % {parts} = 0").groupBy(F.size("v").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    usable = vectors.filter(F.size("v") == (common["size"] if common else -1))
    starts = usable.filter("vec_id is not null").select("vec_id", "v").orderBy("vec_id", "v").limit(entries).collect()
    if not starts:
        return usable.limit(0).selectExpr("*", "binary(null) code", "bigint(null) error"), np.zeros((parts, 0, 0), np.int64)
    width = common["size"] // parts
    codebooks = np.array([r.v for r in starts], dtype=np.int64).reshape(len(starts), parts, width).transpose(1, 0, 2)

    path = new_work_dir(spark, "vector_codes")
    usable.select(F.struct("*").alias("own")).write.parquet(path)
    stored = spark.read.parquet(path).select("own", "own.v")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = GroupSums(parts * len(starts), width)
        for batch in batches:
            rows = matrix(batch.column("v"))
            for part in range(parts):
                found, _, counts = distinct_parts(rows[:, part * width:(part + 1) * width])
                sums.add(nearest_entries(found, codebooks[part])[0] + part * len(starts), found, counts)
        yield sums.rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("v"))
            code, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for part in range(parts):
                found, which, _ = distinct_parts(rows[:, part * width:(part + 1) * width])
                index, distance = nearest_entries(found, codebooks[part])
                code[:, part] = index[which]
                error += distance[which]
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                                             ["own", "code", "error"])

    for _ in range(rounds):
        flat = moved(codebooks.reshape(-1, width), stored.select("v").mapInArrow(add_up, SUMS))
        codebooks = flat.reshape(codebooks.shape)
    encoded = stored.mapInArrow(encode, T.StructType([stored.schema["own"]]).add("code", "binary").add("error", "long"))
    return encoded.select("own.*", "code", "error"), codebooks


def decompress(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``decoded``, the vector that each ``code`` stands for; null if there is no code."""

    def decode(code: bytes) -> list[int]:
        return np.concatenate([codebooks[part, entry] for part, entry in enumerate(code)]).tolist()

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if c is None else decode(c) for c in batch.column("code").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(found, pa.list_(pa.int64()))], ["own", "decoded"])

    packed = codes.drop("decoded").select(F.struct("*").alias("own"), "code")
    return packed.mapInArrow(restore, T.StructType([packed.schema["own"]]).add("decoded", T.ArrayType(T.LongType()))).select("own.*", "decoded")
