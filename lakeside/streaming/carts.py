"""Abandoned carts, withdrawn again when a late purchase turns up.

Each trigger adds its events to a deduplicated event table and then judges the carts
anew on the days that those events can change.  No state is kept, so events of any
lateness count, and repeating a trigger after a crash gives the same table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeside.functions.text import clean_label
from lakeside.functions.time import MICROS_PER_DAY, utc_date
from lakeside.operators.versions import PartedTable
from lakeside.streaming.ingest import append_new_events, raw_events, read_event_table

CARTS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("user_id", T.LongType()),
                      T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())])
COUNTED = "user_id IS NOT NULL AND event_type IS NOT NULL"


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Add-to-cart events that their user follows with no purchase within 24 hours.

    Within the cart's own UTC day any purchase from the cart on is close enough, so
    the day's last one decides; on the next day its first one does.  One row per user
    and day therefore answers all carts, and no cart meets every purchase.
    """
    typed = events.select("event_id", "user_id", "ts", "value", clean_label("event_type").alias("event_type"), utc_date("ts").alias("day"))
    daily = (typed.filter("event_type = 'purchase'").groupBy("user_id", "day")
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    nothing = F.lit(None).cast("timestamp")
    answers = (daily.select("user_id", "day", "last_ts", nothing.alias("next_ts"))
               .unionByName(daily.select("user_id", F.date_sub("day", 1).alias("day"), nothing.alias("last_ts"), F.col("first_ts").alias("next_ts")))
               .groupBy("user_id", "day").agg(F.max("last_ts").alias("last_ts"), F.max("next_ts").alias("next_ts")))
    answered = (F.col("last_ts") >= F.col("ts")) | (F.unix_micros("next_ts") <= F.unix_micros("ts") + MICROS_PER_DAY)
    return (typed.filter("event_type = 'add_to_cart'").join(answers, ["user_id", "day"], "left")
            .filter(~F.coalesce(answered, F.lit(False))).select("event_id", "user_id", "ts", "value"))


def start_abandoned_carts(spark: SparkSession, landing_dir: str, table_dir: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir`` up to date with the carts abandoned in the feed so far.

    ``table_dir`` is this job's own event table: rows without a user or type are
    ignored before copies of an event are compared.
    """
    ingest = append_new_events(table_dir)

    def judge(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        session = batch.sparkSession
        new = [r[0] for r in batch.filter("event_id IS NOT NULL").select(utc_date("ts")).distinct().collect()]
        if not new:
            return
        # A purchase answers carts of its own day and of the day before.
        days = sorted({d - timedelta(days=back) for d in new for back in (0, 1)})
        events = read_event_table(session, table_dir, sorted({*days, *(d + timedelta(days=1) for d in days)}))
        carts = abandoned_carts(events).withColumn("cart_day", utc_date("ts")).filter(F.col("cart_day").isin(days))
        PartedTable(session, out_dir, CARTS, "cart_day").replace(carts.repartitionByRange("cart_day", "event_id"), days)

    writer = raw_events(spark, landing_dir).filter(COUNTED).writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_abandoned_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    return PartedTable(spark, out_dir, CARTS, "cart_day").read()
