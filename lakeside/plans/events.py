"""Jobs over the app event feed.

The feed is large and skewed (one user may hold a large share of the rows) and
holds redelivered copies.  Row filters a job states (such as ignoring rows
without a user) apply to the stored rows; the remaining copies of an event
then collapse to the first-arriving one.  Counting jobs reduce each event to
the few columns they need before the shuffle that removes copies; per-user
results come from aggregations, which combine map-side, rather than from
windows over a user's whole history.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.functions.json import integer_field, parse_object, string_field, value_type
from lakeside.functions.text import clean_label
from lakeside.functions.time import (MICROS_PER_SECOND, utc_date, utc_hour_start,
                                     utc_month_start)
from lakeside.operators.events import distinct_events
from lakeside.operators.ranking import top_k
from lakeside.operators.sequential import exponential_moving_average
from lakeside.operators.sketches import hash_fraction, heavy_hitters
from lakeside.session import new_work_dir
from lakeside.sources.tables import APP_EVENTS, ShopTables

EVENT_TYPES = ("view", "click", "add_to_cart", "purchase", "signup", "error")

# Layout of the day-partitioned event folders.
DAILY_EVENTS = T.StructType(APP_EVENTS.fields + [T.StructField("event_day", T.DateType())])


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ShopTables(spark, base_dir).app_events


def clean_events_frame(events: DataFrame) -> DataFrame:
    """Typed events: cleaned type, UTC day and integer ``k`` from props.

    Rows whose props is not a JSON object are dropped; copies are kept.
    """
    parsed = events.withColumn("__obj", parse_object("props"))
    typed = F.struct(F.col("event_id"), F.col("ts"), F.col("received_at"), F.col("user_id"),
                     clean_label("event_type").alias("event_type"), utc_date("ts").alias("event_day"),
                     F.col("value"), integer_field(F.col("__obj"), "k").alias("k"))
    # A filter on the parsed value would be pushed below the projection and
    # parse every text twice; emitting the row through a generator (no row
    # when props is not an object) parses it once.
    return parsed.select(F.inline(F.when(F.col("__obj").isNotNull(), F.array(typed))))


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, normalized app events; rows with unreadable props dropped."""
    return clean_events_frame(_events(spark, base_dir))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per UTC event day."""
    ev = _events(spark, base_dir).filter(F.col("user_id").isNotNull())
    return ev.groupBy(utc_date("ts").alias("event_day")).agg(
        F.count_distinct("user_id").alias("active_users"))


def approx_daily_active_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct users per UTC day from HyperLogLog++ sketches (1% standard error).

    Each task keeps one fixed-size sketch per day, so the shuffle carries
    sketches, not user ids.
    """
    ev = _events(spark, base_dir).filter(F.col("user_id").isNotNull())
    return ev.groupBy(utc_date("ts").alias("event_day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users_approx"))


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, users who viewed, then carted, then purchased that day.

    A cart counts when at or after the user's first view of the day, a
    purchase when at or after the first such cart.  Each step joins one row
    per (user, day) to the next step's events; adaptive execution splits a
    skewed (user, day) partition of the larger side.
    """
    ev = distinct_events(_events(spark, base_dir).filter(F.col("user_id").isNotNull()).select(
        "event_id", "received_at", "user_id", "ts", clean_label("event_type").alias("event_type")),
        ["event_id", "user_id", "ts", "event_type"])
    ev = (ev.filter(F.col("event_type").isin("view", "add_to_cart", "purchase"))
          .withColumn("event_day", utc_date("ts")))
    key = ["user_id", "event_day"]
    views = ev.filter(F.col("event_type") == "view").groupBy(*key).agg(F.min("ts").alias("first_view"))
    carts = (ev.filter(F.col("event_type") == "add_to_cart").select(*key, "ts")
             .join(views, key).filter(F.col("ts") >= F.col("first_view"))
             .groupBy(*key).agg(F.min("ts").alias("first_cart")))
    buys = (ev.filter(F.col("event_type") == "purchase").select(*key, "ts")
            .join(carts, key).filter(F.col("ts") >= F.col("first_cart"))
            .select(*key).distinct().withColumn("bought", F.lit(True)))
    steps = views.join(carts, key, "left").join(buys, key, "left")
    return steps.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("first_cart").alias("carters"),
        F.count("bought").alias("buyers"))


def user_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user with a distinct-event count for each event type."""
    ev = distinct_events(_events(spark, base_dir).filter(F.col("user_id").isNotNull()).select(
        "event_id", "received_at", "user_id", clean_label("event_type").alias("event_type")),
        ["event_id", "user_id", "event_type"])
    counts = [F.count_if(F.col("event_type") == t).alias(t) for t in EVENT_TYPES]
    return ev.groupBy("user_id").agg(*counts, F.count(F.lit(1)).alias("total_events"))


def late_arrival_report(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: events, events arriving over an hour late, worst delay."""
    ev = distinct_events(_events(spark, base_dir), ["event_id", "ts", "received_at"])
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return (ev.withColumn("__delay", delay)
            .groupBy(utc_date("ts").alias("event_day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("__delay") > late_after_seconds * MICROS_PER_SECOND).alias("late_events"),
                 F.floor(F.max("__delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds")))


def purchase_value_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of purchase values per UTC month.

    ``percentile_approx`` keeps a mergeable quantile sketch per task and month;
    its rank error is at most 1 / accuracy.
    """
    ev = distinct_events(_events(spark, base_dir).select(
        "event_id", "received_at", "ts", "value", clean_label("event_type").alias("event_type")),
        ["event_id", "ts", "value", "event_type"])
    ev = ev.filter(F.col("value").isNotNull() & (F.col("event_type") == "purchase"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (ev.groupBy(utc_month_start("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"), q.alias("__q"))
            .select("month", "purchases", *[F.col("__q")[i].alias(n) for i, n in
                                            enumerate(("q25", "q50", "q75", "q99"))]))


def events_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per app source named in props and cleaned event type."""
    ev = distinct_events(_events(spark, base_dir).select(
        "event_id", "received_at", string_field(parse_object("props"), "src").alias("src"),
        clean_label("event_type").alias("event_type")), ["event_id", "src", "event_type"])
    return ev.groupBy("src", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def hourly_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of distinct events that are errors in each UTC hour of event time."""
    ev = distinct_events(_events(spark, base_dir).select(
        "event_id", "received_at", utc_hour_start("ts").alias("hour_start"),
        F.coalesce(clean_label("event_type") == "error", F.lit(False)).alias("is_error")),
        ["event_id", "hour_start", "is_error"])
    return (ev.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_error").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


def top_users_by_events(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct events."""
    ev = distinct_events(_events(spark, base_dir).filter(F.col("user_id").isNotNull()),
                         ["event_id", "user_id"])
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    ranked = top_k(counts, [F.desc("event_count"), F.asc("user_id")], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "event_count")


def approx_heavy_users(spark: SparkSession, base_dir: str, support: float = 0.01,
                       error: float = 0.004) -> DataFrame:
    """Users holding at least 1% of the stored rows, with estimated counts."""
    return heavy_hitters(_events(spark, base_dir), "user_id", support, error)


def stratified_event_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Each distinct event drawn independently with probability ``fraction``.

    The draw is a hash of event_id, so all copies of an event agree and the
    sample is taken before the deduplicating shuffle, which then moves only the
    drawn rows.  Every event type is sampled at the same rate.
    """
    ev = _events(spark, base_dir)
    drawn = ev.filter(hash_fraction(F.col("event_id"), seed) < fraction)
    return distinct_events(drawn)


EVENT_COLUMNS = ["event_id", "ts", "received_at", "event_type", "value", "props"]


def _latest(rows: DataFrame, when=None) -> DataFrame:
    """Per user, the struct of the latest event: greatest ts, then event_id."""
    pick = F.struct(F.col("ts"), F.col("event_id"),
                    *[F.col(c) for c in ("received_at", "event_type", "value", "props")])
    return pick if when is None else F.when(when, pick)


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most recent event by event time, ties to the larger event_id.

    After copies are reduced to their first arrival, ``max`` of a struct
    ordered (ts, event_id) combines map-side, so a hot user is reduced in
    every task before the shuffle by user.
    """
    ev = distinct_events(_events(spark, base_dir).filter(F.col("user_id").isNotNull()))
    best = ev.groupBy("user_id").agg(F.max(_latest(ev)).alias("__b"))
    return best.select("user_id", *[F.col(f"__b.{c}").alias(c) for c in EVENT_COLUMNS])


SNAPSHOT_FIRST = datetime(2024, 1, 15, tzinfo=timezone.utc)
SNAPSHOT_SECOND = datetime(2024, 1, 30, tzinfo=timezone.utc)


def snapshot_diff(spark: SparkSession, base_dir: str, first: datetime = SNAPSHOT_FIRST,
                  second: datetime = SNAPSHOT_SECOND) -> DataFrame:
    """Rows added and removed between the latest-event snapshots known at two times.

    Both snapshots come from one aggregation with conditional maxima.
    """
    ev = distinct_events(_events(spark, base_dir).filter(F.col("user_id").isNotNull()))
    t1 = F.lit(int(first.timestamp()) * MICROS_PER_SECOND)
    t2 = F.lit(int(second.timestamp()) * MICROS_PER_SECOND)
    arrived = F.unix_micros("received_at")
    snaps = ev.groupBy("user_id").agg(F.max(_latest(ev, arrived < t1)).alias("__a"),
                                      F.max(_latest(ev, arrived < t2)).alias("__b"))
    compared = ["event_id", "ts", "event_type", "value", "props"]

    def row(side: str) -> F.Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in compared])

    same = F.coalesce(row("__a").eqNullSafe(row("__b")), F.lit(False))
    changes = F.array_compact(F.array(
        F.when(F.col("__a").isNotNull() & ~same, F.struct(F.lit("removed").alias("change"), row("__a").alias("r"))),
        F.when(F.col("__b").isNotNull() & ~same, F.struct(F.lit("added").alias("change"), row("__b").alias("r")))))
    return (snaps.select("user_id", F.explode(changes).alias("__c"))
            .select(F.col("__c.change").alias("change"), "user_id",
                    *[F.col(f"__c.r.{c}").alias(c) for c in ("event_id", "ts", "event_type", "value", "props")]))


def smoothed_values(spark: SparkSession, base_dir: str, alpha: float = 0.5) -> DataFrame:
    """EMA of each user's event values in (ts, event_id) order, seeded with the first.

    Uses the range-partitioned scan, so a user with a large share of the
    events is spread over many tasks.
    """
    rows = _events(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("value").isNotNull())
    ev = distinct_events(rows, ["user_id", "event_id", "ts", "value"])
    return exponential_moving_average(ev, "user_id", ["ts", "event_id"], "value", alpha, "smoothed") \
        .select("user_id", "event_id", "ts", "value", "smoothed")


def props_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level props keys with their JSON value types and row counts.

    Rows whose props is not a JSON object count once under key null with
    value_type ``invalid``.
    """
    parsed = _events(spark, base_dir).select(parse_object("props").alias("__obj"))
    fields = F.try_variant_get(F.col("__obj"), "$", "map<string,variant>")
    # One pass, one parse per row: each row yields its (key, type) entries,
    # or a single (null, invalid) entry.
    entries = F.when(
        F.col("__obj").isNull(),
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("invalid").alias("value_type")))
    ).otherwise(F.transform(F.map_entries(fields), lambda e: F.struct(
        e["key"].alias("key"), value_type(e["value"]).alias("value_type"))))
    return (parsed.select(F.inline(entries))
            .groupBy("key", "value_type").agg(F.count(F.lit(1)).alias("rows")))


def daily_events_partitioned_write(spark: SparkSession, base_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Write distinct events into folders per UTC event day; count rows per day.

    Only the days present in the input are replaced (dynamic partition
    overwrite).  After deduplication the events are range-partitioned on
    (event_day, event_id), so each task writes a contiguous slice of a few
    days and a large day is split over several tasks and files.
    """
    out = out_dir or new_work_dir(spark, "daily_events")
    deduped = distinct_events(_events(spark, base_dir)).withColumn("event_day", utc_date("ts"))
    (deduped.repartitionByRange("event_day", "event_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_day").parquet(out))
    written = spark.read.schema(DAILY_EVENTS).parquet(out)
    return written.groupBy("event_day").agg(F.count(F.lit(1)).alias("event_count"))


def refunds_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, refunds (negative values) and refunded amount per app source.

    Each purchase event counts once (its first-arriving copy); the source is
    the ``src`` string in props, null when absent or unreadable.
    """
    ev = distinct_events(_events(spark, base_dir).select(
        "event_id", "received_at", "value", clean_label("event_type").alias("event_type"),
        string_field(parse_object("props"), "src").alias("src")), ["event_id", "value", "event_type", "src"])
    buys = ev.filter((F.col("event_type") == "purchase") & F.col("value").isNotNull())
    return (buys.groupBy("src")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count_if(F.col("value") < 0).alias("refunds"),
                 F.coalesce(-F.sum(F.when(F.col("value") < 0, F.col("value"))), F.lit(0.0)).alias("refunded_value"))
            .withColumn("refund_rate", F.col("refunds") / F.col("purchases")))


def session_summary(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """User sessions over the whole event table, closed by a 30-minute gap.

    The batch counterpart of the streaming sessions, for backfills and checks:
    rows without a user or ts are ignored, copies collapse to the first
    arrival, and session_end is the last event plus the gap.  A user holding a
    large share of the events is spread over many tasks.
    """
    from lakeside.operators.sequential import sessionize

    rows = _events(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    ev = distinct_events(rows, ["event_id", "user_id", "ts"])
    s = sessionize(ev, "user_id", "ts", gap_seconds)
    return s.select("user_id", "session_start",
                    F.timestamp_micros(F.unix_micros("last_ts") + gap_seconds * MICROS_PER_SECOND)
                    .alias("session_end"), "event_count")
