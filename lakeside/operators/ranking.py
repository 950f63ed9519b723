"""Ranking operators that never pull a whole table into one task.

``top_k`` and ``top_k_per_group`` keep only k rows per group before any
exchange (Spark plans a per-partition top-k for ``orderBy().limit()`` and a
partial window group limit for ``row_number() <= k``).  ``global_position``
numbers rows in a total order with a range-partitioned sort, the way
``zipWithIndex`` does, instead of an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (which must be total), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows that are already in one partition.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in a total ``order``.

    The rows are range-partitioned and sorted, each partition is counted, and a
    row's position is the number of rows in earlier partitions plus its index
    within its own.  The sorted rows are checkpointed so that the counts and
    the indexes come from the same placement, even if a task is retried.
    The offset table has one row per partition, so broadcasting it is safe.
    """
    part, idx = "__part", "__idx"
    tagged = (df.orderBy(*order)
              .withColumn(part, F.spark_partition_id())
              .withColumn(idx, F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("__n"),
                                      F.min(idx).alias("__first"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select(part, "__offset", "__first")), part)
            .withColumn(name, F.col("__offset") + F.col(idx) - F.col("__first"))
            .drop(part, idx, "__offset", "__first"))


def quintile_score(position: Column, n: Column) -> Column:
    """floor(5 * position / n) + 1 for a 0-based position among n rows."""
    return (F.floor(position * 5 / n) + 1).cast("int")
