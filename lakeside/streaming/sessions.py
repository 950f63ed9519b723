"""User sessions in event time, however late an event arrives.

A session closes after ``gap_seconds`` without events.  The stream follows the
deduplicated event table and keeps no state: two events in the same time slot of
``gap_seconds`` always share a session, so each trigger appends, per user and
slot, the first and last event time and the number of events.
``read_sessions`` joins neighbouring slots to sessions.  A late event thus
extends or joins sessions that were read before.

The output folder belongs to one checkpoint.  A trigger that is repeated after a
crash appends the same rows again, and they are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeside.operators.tables import path_exists
from lakeside.streaming.ingest import event_table_stream

SLOT_SCHEMA = "trigger bigint, user_id bigint, slot bigint, first_ts timestamp, last_ts timestamp, event_count bigint"
SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, event_count bigint"
GAP_SECONDS = 1800


def start_sessions(spark: SparkSession, table_dir: str, out_dir: str, checkpoint_dir: str,
                   gap_seconds: int = GAP_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Append the active slots of each user in the event table to ``out_dir``.

    Rows without a user or ts are ignored.
    """
    events = event_table_stream(spark, table_dir).filter("event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL")

    def append(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("ts")
        slot = at - F.pmod(at, F.lit(gap_seconds * 1_000_000))
        (batch.groupBy(F.lit(batch_id).cast("long").alias("trigger"), "user_id", slot.alias("slot"))
         .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("event_count"))
         .write.mode("append").parquet(out_dir))

    writer = events.select("user_id", "ts").writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sessions(spark: SparkSession, out_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions so far; ``gap_seconds`` must be the one the stream was given.

    One shuffle and one sort by user and time serve every step, and nothing is
    gathered in memory.  A user's slots are bounded by the clock (48 a day and
    trigger at half an hour), not by the user's events.
    """
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], SESSION_SCHEMA)
    in_time = Window.partitionBy("user_id").orderBy("first_ts", "trigger")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    # Rows that a repeated trigger appended again follow each other and count once.
    again = (F.lag("trigger").over(in_time) == F.col("trigger")) & (F.lag("slot").over(in_time) == F.col("slot"))
    slots = (spark.read.schema(SLOT_SCHEMA).parquet(out_dir).repartition("user_id")
             .withColumn("again", F.coalesce(again, F.lit(False))).filter("NOT again")
             .withColumn("closes", F.max("last_ts").over(so_far) + gap)
             .withColumn("events", F.sum("event_count").over(so_far))
             .withColumn("next_ts", F.lead("first_ts").over(in_time)))
    # The last slot of each session knows its end; the one before it tells where it began.
    return (slots.withColumn("opens", F.coalesce(F.col("first_ts") >= F.lag("closes").over(in_time), F.lit(True)))
            .withColumn("session_start", F.max(F.when(F.col("opens"), F.col("first_ts"))).over(so_far))
            .filter("next_ts IS NULL OR next_ts >= closes")
            .select("user_id", "session_start", F.col("closes").alias("session_end"),
                    (F.col("events") - F.coalesce(F.lag("events").over(in_time), F.lit(0))).alias("event_count")))
