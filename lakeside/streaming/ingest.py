"""Exactly-once ingest of the raw event feed into a deduplicated event table.

Each micro-batch keeps the first-arriving copy of every event, drops events the table already holds,
and appends the rest to folders partitioned by UTC event day.  Heartbeat
rows (no event_id) are kept so that streams reading the table see event time
advance; ``read_event_table`` leaves them out.  The table is
the deduplication state: a replayed batch after a crash finds its events
already written and appends nothing, and only the event days present in the
batch are read to check for them.

Should a copy be processed later that had arrived earlier, it goes to a folder
beside the table, and ``read_event_table`` gives it in place of the other.
Streams that read the table therefore see every event once, as first processed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeside.functions.time import utc_date
from lakeside.operators.events import distinct_events
from lakeside.operators.tables import path_exists
from lakeside.sources.tables import APP_EVENTS

EVENT_TABLE = T.StructType(APP_EVENTS.fields + [T.StructField("event_day", T.DateType())])
EVENT_COLUMNS = [f.name for f in APP_EVENTS.fields]


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle (and state store)
    partitions.  A stateful query keeps the count it first started with for
    the life of its checkpoint, so size it for the state, not for one batch.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)


def raw_events(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream: every file landing below ``landing_dir``."""
    # By default files a week older than the newest one seen are skipped.
    reader = spark.readStream.schema(APP_EVENTS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/*")


def _earlier_copies(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_earlier_copies"


def append_new_events(table_dir: str):
    """A ``foreachBatch`` function that adds a batch's events to the event table."""
    def append(events: DataFrame, folder: str) -> None:
        # A contiguous slice per task: few files a day, and a large day is split.
        (events.select(*EVENT_COLUMNS, "event_day").repartitionByRange("event_day", "event_id").write.mode("append")
         .partitionBy("event_day").parquet(folder))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Kept for the steps below only; a lost executor's share is read again from the feed.
        fresh = kept = distinct_events(batch).withColumn("event_day", utc_date("ts")).persist()
        days = [r[0] for r in fresh.select("event_day").distinct().collect()]
        if days and path_exists(spark, table_dir):
            held = (spark.read.schema(EVENT_TABLE).parquet(table_dir)
                    .filter(F.col("event_day").isin(days) & F.col("event_id").isNotNull())
                    .select("event_id", "event_day", F.col("received_at").alias("held_at")))
            known = fresh.join(held, ["event_id", "event_day"])
            earlier = known.filter(F.col("received_at") < F.col("held_at"))
            if not earlier.isEmpty():
                append(earlier, _earlier_copies(table_dir))
            fresh = fresh.join(held, ["event_id", "event_day"], "left_anti")
        if days:
            append(fresh, table_dir)
        kept.unpersist()
    return write


def start_event_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       where: str = "true") -> StreamingQuery:
    """Start the ingest of ``landing_dir`` into the event table at ``table_dir``.

    Rows that do not satisfy ``where`` are ignored before copies are compared.
    Every trigger reads the keys that the table holds for its event days, so a small
    ``max_files_per_trigger`` makes a long backlog slow.
    """
    writer = (raw_events(spark, landing_dir, max_files_per_trigger).filter(where).writeStream
              .foreachBatch(append_new_events(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_event_table(spark: SparkSession, table_dir: str, days: list[date] | None = None) -> DataFrame:
    """The deduplicated events, one row per event_id: its earliest copy.

    With ``days``, only the events of these UTC days are read.
    """
    wanted = F.lit(True) if days is None else F.col("event_day").isin(days)

    def read(path: str) -> DataFrame:
        return spark.read.schema(EVENT_TABLE).parquet(path).filter(wanted)

    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], APP_EVENTS)
    events = read(table_dir).filter(F.col("event_id").isNotNull()).select(*EVENT_COLUMNS)
    if not path_exists(spark, _earlier_copies(table_dir)):
        return events
    earlier = distinct_events(read(_earlier_copies(table_dir)).select(*EVENT_COLUMNS))
    return events.join(earlier.select("event_id"), "event_id", "left_anti").select(*EVENT_COLUMNS).unionByName(earlier)


def event_table_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """New rows of the deduplicated event table as a stream."""
    return spark.readStream.schema(EVENT_TABLE).option("maxFileAge", "36500d").option("basePath", table_dir).parquet(f"{table_dir}/event_day=*")
