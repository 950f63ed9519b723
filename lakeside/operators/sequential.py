"""Sequential scans per key that stay parallel when one key is huge.

An exponential moving average is a linear recurrence, so it can be computed
in pieces and the pieces stitched together.  Rows are range-partitioned on
(key, order), which splits a hot key over several partitions of balanced
size.  Each partition runs the recurrence over its sorted rows with pandas;
then, for the few keys that cross a partition boundary (at most one per
boundary), a scan over per-partition summaries gives the state each piece
should have started from, and a closed-form correction fixes its rows.

Sessionization works the same way: each partition cuts its sorted rows into
sessions with numpy, and only the sessions touching a partition boundary (at
most two per partition) go through a per-key merge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _piece_scan(key: str, value: str, alpha: float):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry_e, carry_j = None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            vals = pdf[value].to_numpy(dtype="float64").copy()
            n = len(pdf)
            starts = np.ones(n, dtype=bool)
            starts[1:] = keys[1:] != keys[:-1]
            seg = np.cumsum(starts) - 1
            seg_start = np.flatnonzero(starts)
            j = np.arange(n) - seg_start[seg] + 1
            if carry_key is not None and keys[0] == carry_key:
                # The first key continues from the previous batch.
                vals[0] = alpha * vals[0] + (1 - alpha) * carry_e
                j[seg == 0] += carry_j
            e = (pd.Series(vals).groupby(seg).ewm(alpha=alpha, adjust=False).mean()
                 .reset_index(level=0, drop=True).sort_index().to_numpy())
            carry_key, carry_e, carry_j = keys[-1], e[-1], j[-1]
            yield pdf.assign(__j=j.astype("int64"), __e=e)
    return scan


def _stitch(alpha: float, key: str):
    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__chunk")
        deltas = []
        state = None
        for m, e_last, v_first in zip(pdf["__m"], pdf["__e_last"], pdf["__v_first"]):
            start = v_first if state is None else state
            delta = start - v_first
            deltas.append(delta)
            state = e_last + (1 - alpha) ** m * delta
        return pd.DataFrame({key: pdf[key].to_numpy(), "__chunk": pdf["__chunk"].to_numpy(),
                             "__delta": np.asarray(deltas, dtype="float64")})
    return stitch


def exponential_moving_average(df: DataFrame, key: str, order: Sequence[str], value: str,
                               alpha: float, out_col: str,
                               partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = EMA of ``value`` per ``key`` in ``order``.

    s1 = v1 and si = alpha * vi + (1 - alpha) * s(i-1).  ``order`` must be a
    total order within each key.  Rows with a null value must be removed
    first.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, key, *order)
              .sortWithinPartitions(key, *order)
              .withColumn("__chunk", F.spark_partition_id()))
    tagged_schema = T.StructType(ranged.schema.fields + [
        T.StructField("__j", T.LongType()), T.StructField("__e", T.DoubleType())])
    tagged = ranged.mapInPandas(_piece_scan(key, value, alpha), tagged_schema)
    # Both uses below must see the same placement of rows into pieces.
    tagged = tagged.checkpoint(eager=True)

    pieces = tagged.groupBy(key, "__chunk").agg(
        F.count(F.lit(1)).alias("__m"),
        F.max_by("__e", "__j").alias("__e_last"),
        F.min_by(value, "__j").alias("__v_first"))
    crossing = pieces.groupBy(key).agg(F.count(F.lit(1)).alias("__pieces")).filter("__pieces > 1")
    boundary = pieces.join(crossing.select(key), key, "left_semi")
    out_schema = T.StructType([boundary.schema[key], T.StructField("__chunk", T.IntegerType()),
                               T.StructField("__delta", T.DoubleType())])
    corrections = boundary.groupBy(key).applyInPandas(_stitch(alpha, key), out_schema)
    # At most one key crosses each partition boundary, so this table has
    # fewer than 2 * partitions rows and is safe to broadcast.
    fixed = tagged.join(F.broadcast(corrections), [key, "__chunk"], "left")
    smoothed = F.col("__e") + F.pow(F.lit(1 - alpha), F.col("__j")) * F.coalesce("__delta", F.lit(0.0))
    return fixed.withColumn(out_col, smoothed).drop("__chunk", "__j", "__e", "__delta")


def _local_sessions(key: str, gap: int):
    names = (key, "__chunk", "__idx", "__start", "__last", "__n", "__first", "__final")

    def emit(parts: list[dict], chunk: int, first_idx: int) -> pd.DataFrame:
        out = {k: np.concatenate([p[k] for p in parts])
               for k in (key, "__start", "__last", "__n", "__first", "__final")}
        total = len(out[key])
        out["__chunk"] = np.full(total, chunk, dtype="int32")
        out["__idx"] = np.arange(first_idx, first_idx + total, dtype="int64")
        return pd.DataFrame({k: out[k] for k in names})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None  # the session still open at the end of the last batch
        chunk, emitted = None, 0
        for pdf in batches:
            parts: list[dict] = []
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            t = pdf["__t"].to_numpy(dtype="int64")
            chunk = int(pdf["__chunk"].iloc[0])
            n = len(pdf)
            new_key = np.ones(n, dtype=bool)
            new_key[1:] = keys[1:] != keys[:-1]
            gap_break = np.zeros(n, dtype=bool)
            gap_break[1:] = (t[1:] - t[:-1]) >= gap
            if carry is not None:
                new_key[0] = keys[0] != carry["key"]
                gap_break[0] = (not new_key[0]) and (t[0] - carry["last"]) >= gap
            starts = new_key | gap_break
            if carry is None:
                starts[0] = True
            first_start = int(np.argmax(starts)) if starts.any() else n
            if carry is not None:
                # Rows before the first start extend the open session.
                if first_start > 0:
                    carry["last"] = int(t[first_start - 1])
                    carry["n"] += first_start
                if first_start < n:
                    parts.append({k: np.asarray([v]) for k, v in (
                        (key, carry["key"]), ("__start", carry["start"]), ("__last", carry["last"]),
                        ("__n", carry["n"]), ("__first", carry["first"]), ("__final", new_key[first_start]))})
                    carry = None
            at = np.flatnonzero(starts)
            if len(at) == 0:
                continue
            closed = at[:-1]
            nxt = at[1:]
            if len(closed):
                parts.append({key: keys[closed], "__start": t[closed], "__last": t[nxt - 1],
                              "__n": (nxt - closed).astype("int64"), "__first": new_key[closed],
                              "__final": new_key[nxt]})
            s = at[-1]
            carry = {"key": keys[s], "start": int(t[s]), "last": int(t[n - 1]), "n": int(n - s),
                     "first": bool(new_key[s])}
            if parts:
                done = emit(parts, chunk, emitted)
                emitted += len(done)
                yield done
        if carry is not None:
            last = {k: np.asarray([v]) for k, v in (
                (key, carry["key"]), ("__start", carry["start"]), ("__last", carry["last"]),
                ("__n", carry["n"]), ("__first", carry["first"]), ("__final", True))}
            yield emit([last], chunk, emitted)
    return scan


def _stitch_sessions(key: str, gap: int):
    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["__chunk", "__idx"])
        reps_chunk, reps_idx = [], []
        prev = None
        cols = [pdf[c].to_numpy() for c in ("__chunk", "__idx", "__start", "__last", "__first", "__final")]
        for chunk, idx, start, last, first, final in zip(*cols):
            rep = (int(chunk), int(idx))
            if (prev is not None and first and prev["final"] and prev["chunk"] != chunk
                    and start - prev["last"] < gap):
                rep = prev["rep"]
            reps_chunk.append(rep[0])
            reps_idx.append(rep[1])
            prev = {"final": final, "chunk": chunk, "last": last, "rep": rep}
        return pd.DataFrame({key: pdf[key].to_numpy(), "__chunk": pdf["__chunk"].to_numpy(),
                             "__idx": pdf["__idx"].to_numpy(), "__rep_chunk": reps_chunk, "__rep_idx": reps_idx})
    return stitch


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int,
               partitions: int | None = None) -> DataFrame:
    """Sessions per ``key``: a new session starts at a key's first row and
    wherever the time since its previous row is ``gap_seconds`` or more.

    Returns (key, session_start, last_ts, event_count), one row per session.
    Rows are range-partitioned on (key, ts), so one key's rows may span many
    tasks; each task builds its sessions with numpy, and the sessions that
    touch a partition boundary (at most two per partition) are stitched by a
    scan per key over that small set.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap = gap_seconds * 1_000_000
    key_type = df.schema[key].dataType
    ranged = (df.select(F.col(key), F.unix_micros(ts).alias("__t"))
              .repartitionByRange(parts, key, "__t").sortWithinPartitions(key, "__t")
              .withColumn("__chunk", F.spark_partition_id()))
    local_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("__chunk", T.IntegerType()),
        T.StructField("__idx", T.LongType()), T.StructField("__start", T.LongType()),
        T.StructField("__last", T.LongType()), T.StructField("__n", T.LongType()),
        T.StructField("__first", T.BooleanType()), T.StructField("__final", T.BooleanType())])
    local = ranged.mapInPandas(_local_sessions(key, gap), local_schema).checkpoint(eager=True)

    crossing = (local.groupBy(key).agg(F.count_distinct("__chunk").alias("__c"))
                .filter(F.col("__c") > 1).select(key))
    boundary = (local.join(crossing, key, "left_semi")
                .filter(F.col("__first") | F.col("__final")))
    map_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("__chunk", T.IntegerType()),
        T.StructField("__idx", T.LongType()), T.StructField("__rep_chunk", T.IntegerType()),
        T.StructField("__rep_idx", T.LongType())])
    # Two boundary sessions per partition at most: safe to broadcast.
    reps = boundary.groupBy(key).applyInPandas(_stitch_sessions(key, gap), map_schema)
    joined = local.join(F.broadcast(reps), [key, "__chunk", "__idx"], "left")
    grouped = joined.groupBy(key, F.coalesce("__rep_chunk", "__chunk").alias("__gc"),
                             F.coalesce("__rep_idx", "__idx").alias("__gi"))
    return grouped.agg(F.timestamp_micros(F.min("__start")).alias("session_start"),
                       F.timestamp_micros(F.max("__last")).alias("last_ts"),
                       F.sum("__n").cast("bigint").alias("event_count")).drop("__gc", "__gi")
