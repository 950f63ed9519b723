"""Jobs that connect what customers do in the app with what they order.

Orders and events meet by customer and time.  Both jobs use joins that spread one
customer over many tasks, as the busiest account holds a tenth of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.functions.json import parse_object, string_field
from lakeside.functions.time import MICROS_PER_SECOND
from lakeside.operators.asof import asof_join
from lakeside.operators.events import distinct_events
from lakeside.operators.sequential import sessionize
from lakeside.sources.tables import ShopTables


def order_source_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each order, the app source that its customer last used before ordering.

    Only events that name a source count, however long ago.  Orders without
    a customer or any such event are kept with nulls.
    """
    t = ShopTables(spark, base_dir)
    # One parse per event: rows without a source string give no row.
    touches = (t.app_events.filter("user_id is not null")
               .select("event_id", "received_at", "user_id", "ts", string_field(parse_object("props"), "src").alias("source"))
               .filter("source is not null"))
    touches = distinct_events(touches, ["event_id", "user_id", "ts", "source"])
    orders = t.shop_orders.select("order_id", "customer_id", "order_ts")
    joined = asof_join(orders, touches, "customer_id", "user_id", F.unix_micros("order_ts"), F.unix_micros("ts"), "event_id")
    return joined.select("order_id", "customer_id", "order_ts", F.col("match.event_id").alias("touch_event_id"),
                         F.col("match.ts").alias("touch_ts"), "match.source")


def orders_in_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """For each order, the app session in which it was placed, if any.

    A session runs from its first event to ``gap_seconds`` after its last.  The order
    comes with the session's start, its events, and those up to the order.
    """
    t = ShopTables(spark, base_dir)
    events = distinct_events(t.app_events.filter("user_id is not null"), ["event_id", "user_id", "ts"]).checkpoint()
    # Sessions of one user are bounded by the clock, not by the number of events.
    earlier = Window.partitionBy("user_id").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    sessions = (sessionize(events, "user_id", "ts", gap_seconds)
                .withColumn("events_before_it", F.coalesce(F.sum("event_count").over(earlier), F.lit(0)))
                .withColumn("starts", F.unix_micros("session_start")))
    at = F.unix_micros("order_ts")
    orders = t.shop_orders.select("order_id", "customer_id", "order_ts")
    counted = asof_join(orders, events, "customer_id", "user_id", at, F.unix_micros("ts"), "event_id").withColumnRenamed("seen", "events_so_far")
    joined = asof_join(counted.drop("match"), sessions, "customer_id", "user_id", at, F.col("starts"), "starts")
    runs = at < F.unix_micros("match.last_ts") + gap_seconds * MICROS_PER_SECOND
    return joined.select("order_id", "customer_id", "order_ts", F.when(runs, F.col("match.session_start")).alias("session_start"),
                         F.when(runs, F.col("match.event_count")).alias("session_events"),
                         F.when(runs, F.col("events_so_far") - F.col("match.events_before_it")).alias("events_before"))
