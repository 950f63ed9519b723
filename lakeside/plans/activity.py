"""How many people use the app, and when it behaves unusually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.functions.text import clean_label
from lakeside.functions.time import MICROS_PER_HOUR, utc_date
from lakeside.operators.events import distinct_events
from lakeside.operators.versions import PartedTable
from lakeside.session import new_work_dir
from lakeside.sources.tables import ShopTables

DAILY_USERS = T.StructType([T.StructField("event_day", T.DateType()), T.StructField("users", T.BinaryType())])
#: Sketches of 2 ** 14 counters have a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_users_table(spark: SparkSession, path: str) -> PartedTable:
    """One sketch of the users of each UTC day, stored by month."""
    return PartedTable(spark, path, DAILY_USERS, "month")


def add_daily_users(events: DataFrame, path: str) -> PartedTable:
    """Merge the users of ``events`` into the sketches of the days on which they fall.

    Rows without a user are ignored.  A user counts once a day, so events may come
    again, late or in any order.
    """
    table = daily_users_table(events.sparkSession, path)
    # An estimate from a sketch that was never merged depends on the order of its rows;
    # merged with itself, a sketch depends on its users alone.
    new = (events.filter("user_id is not null").groupBy(utc_date("ts").alias("event_day"))
           .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")).select("event_day", F.hll_union("users", "users").alias("users"))
           .checkpoint())  # one row per day
    month = F.date_format("event_day", "yyyy-MM")
    months = [r[0] for r in new.select(month).distinct().collect()]
    if months:
        merged = table.read(months).unionByName(new).groupBy("event_day").agg(F.hll_union_agg("users").alias("users"))
        table.replace(merged.withColumn("month", month), months)
    return table


def active_users(daily: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Per day with users, about how many were active in the ``spans`` (in days) that end with it."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1)))
    spread = daily.select("users", "event_day", reach.alias("age")).withColumn("event_day", F.date_add("event_day", F.col("age")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))).alias(name) for name, days in spans.items()]
    return (spread.groupBy("event_day").agg(*counts, F.min("age").alias("age"))
            .filter("age = 0").drop("age"))


def rolling_active_users(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Weekly and monthly active users for every day, from stored daily summaries.

    The events given are added to the summaries in ``table_dir``; events added
    before are not read again.  Estimates are within 5 percent.
    """
    daily = add_daily_users(ShopTables(spark, base_dir).app_events, table_dir or new_work_dir(spark, "daily_users"))
    return active_users(daily.read(), {"active_users_7d": 7, "active_users_28d": 28})


def score_hours(counts: DataFrame, limit: float = 5.0) -> DataFrame:
    """Compare each hour's count with those of the same type, weekday and hour of day.

    ``counts`` holds ``event_type``, ``hour`` (hours since 1970, UTC) and
    ``event_count``; hours without a row between the first and the last count as 0.
    ``score`` is the distance from the median in robust standard deviations.  For
    counts that vary by chance alone (Poisson), about one hour in a thousand is
    flagged at the default limit.
    """
    span = counts.agg(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        span = (0, 0)
    hours = F.explode(F.sequence(F.lit(span[0]), F.lit(span[1]))).alias("hour")
    full = (counts.select("event_type").distinct().select("event_type", hours).join(counts, ["event_type", "hour"], "left")
            .select("event_type", "hour", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")))
    # One row a week: a group grows with the calendar only.
    peers = Window.partitionBy("event_type", F.pmod("hour", F.lit(7 * 24)))
    scored = (full.withColumn("expected", F.median("event_count").over(peers))
              .withColumn("deviation", F.median(F.abs(F.col("event_count") - F.col("expected"))).over(peers))
              .withColumn("spread", F.greatest(1.4826 * F.col("deviation"), F.sqrt("expected"), F.lit(1.0)))
              .withColumn("score", (F.col("event_count") - F.col("expected")) / F.col("spread")))
    return scored.select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "event_type", "event_count", "expected", "score",
                         (F.abs("score") >= limit).alias("is_anomaly"))


def hourly_event_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which an event type is far more or less frequent than usual, outages included."""
    hour = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)).alias("hour")
    events = ShopTables(spark, base_dir).app_events.filter("event_type is not null")
    typed = distinct_events(events.select("event_id", "received_at", clean_label("event_type").alias("event_type"), hour),
                            ["event_id", "event_type", "hour"])
    counts = typed.groupBy("event_type", "hour").agg(F.count(F.lit(1)).alias("event_count"))
    return score_hours(counts.checkpoint())  # one row per type and hour
