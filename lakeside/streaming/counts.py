"""Hourly event counts from the raw feed.

``start_hourly_counts`` keeps one counter per (hour, event type) in the
state store with no watermark, so rows of any lateness are counted; the state
grows with the calendar, not with the data.  Each trigger writes the complete
counts (a small table) to a new folder named after the trigger, and
``read_hourly_counts`` reads the newest finished one; nothing is deleted.

``start_watermarked_hourly_counts`` is the bounded-state variant: a one-hour
event-time watermark closes windows, each closed window is appended once, and
rows later than the watermark are dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeside.functions.text import clean_label
from lakeside.operators.tables import list_folders, path_exists
from lakeside.streaming.ingest import raw_events, start_with_partitions

HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, event_count bigint"


def _hourly(events: DataFrame) -> DataFrame:
    typed = events.withColumn("event_type", clean_label("event_type"))
    return (typed.groupBy(F.window("ts", "1 hour"), "event_type")
            .agg(F.count_if(F.col("event_id").isNotNull()).alias("event_count")))


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "event_type", "event_count")


def start_hourly_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Count every stored row per (UTC hour of ts, cleaned type), late rows included."""
    events = raw_events(spark, landing_dir).filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    counts = _hourly(events)

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/trigger={batch_id:012d}-{uuid.uuid4().hex}"
        _flatten(batch).filter(F.col("event_count") > 0).write.mode("errorifexists").parquet(folder)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_partitions(spark, writer, state_partitions)


def start_watermarked_hourly_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                    delay: str = "1 hour", available_now: bool = True,
                                    state_partitions: int | None = None) -> StreamingQuery:
    """Append each hourly count once its window closes under the watermark."""
    events = raw_events(spark, landing_dir).withWatermark("ts", delay)
    counts = _flatten(_hourly(events)).filter(F.col("event_count") > 0)
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_partitions(spark, writer, state_partitions)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts: for the complete-mode job its newest finished trigger
    folder, for the watermarked job the appended windows."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    finished = [name for name in list_folders(spark, out_dir)
                if name.startswith("trigger=") and path_exists(spark, f"{out_dir}/{name}/_SUCCESS")]
    path = f"{out_dir}/{max(finished)}" if finished else out_dir
    return spark.read.schema(HOURLY_SCHEMA).parquet(path)
