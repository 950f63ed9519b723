"""Join each row to the latest row at or before it, per key.

Both sides are range-partitioned together on (key, time), so a key with a large
share of the rows spans several tasks.  Each task walks its sorted rows once and
carries the latest right row along, and how many there were.  A key that goes on in
the next partition hands both over, so what passes between tasks is at most one row
per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Left rows with the latest right row of their key in this partition and the number
    of right rows up to it, then one row without a left side: the same for the
    partition's last key."""
    names = ["key", "chunk", "first_key", "l", "r", "seen"]
    carried_key, carried, carried_seen, chunk, first_key = None, None, 0, None, None
    for batch in batches:
        if not len(batch):
            continue
        key, right = batch.column("key").to_numpy(), batch.column("r")
        if first_key is None:
            first_key, chunk = key[0], batch.column("chunk")[0].as_py()
        if carried is None:
            carried = pa.nulls(1, right.type)
        # Place 0 is the row carried over, place i + 1 is row i of this batch.
        rows = pa.concat_arrays([carried, right])
        is_left = batch.column("is_left").to_numpy(zero_copy_only=False)
        place = np.arange(len(key)) + 1
        start = np.concatenate([[carried_key != key[0]], key[1:] != key[:-1]])
        lowest = np.maximum.accumulate(np.where(start, place, 0))  # where this row's key begins
        at = np.maximum.accumulate(np.where(is_left, 0, place))
        places = pa.array(at, mask=at < lowest)
        count = np.concatenate([[0], np.cumsum(~is_left)])
        seen = count[1:] - count[np.maximum(lowest - 1, 0)] + np.where(lowest == 0, carried_seen, 0)
        left = np.flatnonzero(is_left)
        taken = pa.array(left)
        yield pa.RecordBatch.from_arrays([batch.column("key").take(taken), pa.array(np.full(len(left), chunk, np.int32)),
                                          pa.array(key[left] == first_key), batch.column("l").take(taken),
                                          rows.take(places.take(taken)), pa.array(seen[left])], names)
        carried_key, carried, carried_seen = key[-1], rows.take(places.slice(len(key) - 1)), int(seen[-1])
        left_type = batch.column("l").type
    if carried_key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([carried_key]), pa.array([chunk], pa.int32()), pa.array([carried_key == first_key]),
                                          pa.nulls(1, left_type), carried, pa.array([carried_seen])], names)


def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: Column, right_time: Column,
              ties: str, partitions: int | None = None) -> DataFrame:
    """All rows of ``left`` with ``match``: the right row of the same key that is latest
    at or before the left row's time, as a struct of ``right``'s columns; and with
    ``seen``: how many right rows of the key are at or before that time.

    Keys are longs, and times longs (``unix_micros``, say).  Of right rows at one time
    the one with the greatest ``ties`` is taken, a long too.  ``match`` is null when there is no such
    row or the left key or time is null.  Right rows without key or time never match.
    """
    parts = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    l_type, r_type = left.schema, right.schema
    asked = left.select(F.col(left_key).cast("long").alias("key"), left_time.alias("t"), F.lit(True).alias("is_left"),
                        F.lit(None).cast("long").alias("tie"), F.struct(*left.columns).alias("l"), F.lit(None).cast(r_type).alias("r"))
    known = right.select(F.col(right_key).cast("long").alias("key"), right_time.alias("t"), F.lit(False).alias("is_left"),
                         F.col(ties).cast("long").alias("tie"), F.lit(None).cast(l_type).alias("l"), F.struct(*right.columns).alias("r"))
    order = ["key", "t", "is_left", "tie"]
    usable = F.col("key").isNotNull() & F.col("t").isNotNull()
    ranged = (asked.filter(usable).unionByName(known.filter(usable)).repartitionByRange(parts, *order)
              .sortWithinPartitions(*order).withColumn("chunk", F.spark_partition_id()))
    walked = ranged.mapInArrow(_carry_forward, T.StructType([
        T.StructField("key", T.LongType()), T.StructField("chunk", T.IntegerType()), T.StructField("first_key", T.BooleanType()),
        T.StructField("l", l_type), T.StructField("r", r_type), T.StructField("seen", T.LongType())]))
    # Both uses below must see the same placement of rows.
    walked = walked.checkpoint(eager=True)

    # One row per partition: what its last key hands over to the partitions up to the next such row.
    in_order = Window.partitionBy("key").orderBy("chunk")
    handed = (walked.filter("l is null").select("key", F.col("chunk").alias("since"), F.lead("chunk").over(in_order).alias("until"),
                                                F.last("r", ignorenulls=True).over(in_order).alias("before"),
                                                F.sum("seen").over(in_order).alias("seen_before")))
    found = walked.filter("l is not null")
    joined = found.join(F.broadcast(handed), (found["key"] == handed["key"]) & found["first_key"] & (F.col("chunk") > F.col("since"))
                        & (F.col("until").isNull() | (F.col("chunk") <= F.col("until"))), "left")
    matched = joined.select("l.*", F.coalesce("r", "before").alias("match"), (F.col("seen") + F.coalesce("seen_before", F.lit(0))).alias("seen"))
    return matched.unionByName(asked.filter(~usable).select("l.*", F.col("r").alias("match"), F.lit(0).cast("long").alias("seen")))
