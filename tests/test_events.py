import math
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeside.operators.sequential import exponential_moving_average
from lakeside.plans import events, reference_sql
from lakeside.sources.tables import APP_EVENTS

from .compare import assert_same_rows, duckdb_rows

EVENT_JOBS = [
    "clean_events", "daily_active_users", "daily_funnel", "user_event_type_counts",
    "late_arrival_report", "events_by_source", "hourly_error_rate", "top_users_by_events",
    "latest_per_key", "snapshot_diff", "props_key_inventory", "daily_events_partitioned_write",
    "refunds_by_source",
]


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(events, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(events, name)(spark, odd), reference_sql(name), odd)


def brute_force_ema(pdf: pd.DataFrame, alpha: float) -> dict:
    out = {}
    for _, g in pdf.sort_values(["user_id", "ts", "event_id"]).groupby("user_id", sort=False):
        s = None
        for eid, v in zip(g["event_id"], g["value"]):
            s = v if s is None else alpha * v + (1 - alpha) * s
            out[eid] = s
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_smoothed_values_match_sequential_scan(spark, odd, partitions):
    ev = (spark.read.parquet(f"{odd}/app_events.parquet")
          .filter(F.col("user_id").isNotNull() & F.col("value").isNotNull())
          .select("user_id", "event_id", "ts", "value").distinct())
    got = exponential_moving_average(ev, "user_id", ["ts", "event_id"], "value", 0.5, "smoothed",
                                     partitions=partitions).toPandas()
    want = brute_force_ema(ev.toPandas(), 0.5)
    assert len(got) == len(want)
    for eid, s in zip(got["event_id"], got["smoothed"]):
        assert math.isclose(s, want[eid], rel_tol=1e-9, abs_tol=1e-9)


def test_ema_over_one_hot_key_split_across_partitions(spark):
    rows = [(1, i, i, float((i * 37) % 11) - 3.0) for i in range(500)] + [(2, 1000, 0, 4.0), (3, 1001, 5, -1.0)]
    df = spark.createDataFrame(rows, "k long, id long, t long, v double")
    got = exponential_moving_average(df, "k", ["t", "id"], "v", 0.3, "s", partitions=7).toPandas()
    want = brute_force_ema(pd.DataFrame(rows, columns=["user_id", "event_id", "ts", "value"]), 0.3)
    assert sorted(got["id"]) == sorted(want)
    for eid, s in zip(got["id"], got["s"]):
        assert math.isclose(s, want[eid], rel_tol=1e-9, abs_tol=1e-12)


def test_smoothed_values_job_covers_every_event(spark, sf001):
    got = events.smoothed_values(spark, sf001)
    _, rows = duckdb_rows("SELECT count(*) FROM (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1) "
                          "WHERE user_id IS NOT NULL AND value IS NOT NULL", sf001)
    assert got.count() == rows[0][0]
    first = got.filter(F.col("user_id") == 1).orderBy("ts", "event_id").first()
    assert first.smoothed == first.value


def test_approx_daily_active_users_within_five_percent(spark, sf001):
    approx = {r.event_day: r.active_users_approx for r in events.approx_daily_active_users(spark, sf001).collect()}
    exact = {r.event_day: r.active_users for r in events.daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_heavy_users_bounds(spark, sf001):
    got = {r.user_id: r.est_count for r in events.approx_heavy_users(spark, sf001).collect()}
    _, rows = duckdb_rows("SELECT user_id, count(*) FROM app_events WHERE user_id IS NOT NULL GROUP BY 1", sf001)
    counts = dict(rows)
    n = sum(counts.values())
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.005 * n


def test_purchase_quantiles_rank_error(spark, sf001):
    got = events.purchase_value_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(
        "SELECT CAST(date_trunc('month', ts) AS DATE), list(value) FROM "
        "(SELECT DISTINCT event_id, ts, value FROM app_events "
        " WHERE lower(trim(event_type)) = 'purchase' AND value IS NOT NULL) GROUP BY 1", sf001)
    values = dict(rows)
    assert {r.month for r in got} == set(values)
    for r in got:
        vals = values[r.month]
        assert r.purchases == len(vals)
        for target, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            share = sum(v <= q for v in vals) / len(vals)
            assert abs(share - target) <= 0.01 + 1 / len(vals)


def test_stratified_sample_rates(spark, sf001):
    sample = events.stratified_event_sample(spark, sf001)
    _, rows = duckdb_rows("SELECT lower(trim(event_type)), count(DISTINCT event_id) FROM app_events GROUP BY 1", sf001)
    population = dict(rows)
    drawn = {}
    for r in sample.select(F.lower(F.trim("event_type")).alias("t")).collect():
        drawn[r.t] = drawn.get(r.t, 0) + 1
    for t, n in population.items():
        k = drawn.get(t, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.select("event_id").distinct().count() == sample.count()


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_sessions_of_a_hot_key_split_across_partitions(spark, partitions):
    from datetime import datetime, timedelta

    from lakeside.operators.sequential import sessionize

    base = datetime(2024, 1, 1)
    gaps = [0, 10, 29, 30, 45, 1, 29, 31, 0, 5] * 40
    minutes, rows = 0, []
    for i, g in enumerate(gaps):
        minutes += g
        rows.append((7, base + timedelta(minutes=minutes)))
    rows += [(8, base), (9, base + timedelta(minutes=3))]
    df = spark.createDataFrame(rows, "u long, ts timestamp")
    got = sorted((r.u, r.session_start, r.event_count) for r in sessionize(df, "u", "ts", 1800, partitions).collect())
    want, last, start, n = [], None, None, 0
    for u, ts in rows[:-2]:
        if last is not None and (ts - last) >= timedelta(minutes=30):
            want.append((7, start, n))
            start, n = ts, 0
        start = start or ts
        n += 1
        last = ts
    want.append((7, start, n))
    want += [(8, base, 1), (9, base + timedelta(minutes=3), 1)]
    assert got == sorted(want)


@pytest.fixture()
def tiny_arrow_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, old)


def test_ema_across_arrow_batches(spark, odd, tiny_arrow_batches):
    ev = (spark.read.parquet(f"{odd}/app_events.parquet")
          .filter(F.col("user_id").isNotNull() & F.col("value").isNotNull() & (F.col("user_id") < 40))
          .select("user_id", "event_id", "ts", "value").distinct())
    got = exponential_moving_average(ev, "user_id", ["ts", "event_id"], "value", 0.5, "smoothed",
                                     partitions=3).toPandas()
    want = brute_force_ema(ev.toPandas(), 0.5)
    assert len(got) == len(want)
    for eid, s in zip(got["event_id"], got["smoothed"]):
        assert math.isclose(s, want[eid], rel_tol=1e-9, abs_tol=1e-9)


def write_events(spark, folder, rows):
    """A table of made-up events from (event_id, ts, received_at, user_id, event_type)."""
    spark.createDataFrame([(*r, 1.0, None) for r in rows], APP_EVENTS).write.parquet(f"{folder}/app_events.parquet")


def test_funnel_steps_count_in_order_and_within_a_day(spark, scratch):
    steps = [(1, "view", 10, 0), (1, "add_to_cart", 10, 0), (1, "purchase", 10, 0),  # ties count
             (2, "add_to_cart", 9, 0), (2, "view", 10, 0), (2, "purchase", 11, 0),  # cart before the view
             (3, "view", 10, 0), (3, "purchase", 10, 30), (3, "add_to_cart", 11, 0),  # purchase before the cart
             (4, "view", 23, 59), (4, "add_to_cart", 24, 1),  # cart on the next day
             (5, " VIEW ", 30, 0), (5, "Add_To_Cart", 31, 0), (5, "purchase", 32, 0),
             (None, "view", 10, 0)]
    day = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(i, t := day + timedelta(hours=h, minutes=m), t, user, kind) for i, (user, kind, h, m) in enumerate(steps)]
    rows.append((13, rows[13][1], rows[13][1] + timedelta(hours=5), 5, "purchase"))  # delivered again
    write_events(spark, scratch, rows)
    got = {str(r.event_day): (r.viewers, r.carters, r.buyers) for r in events.daily_funnel(spark, scratch).collect()}
    assert got == {"2024-03-01": (4, 2, 1), "2024-03-02": (1, 1, 1)}


def test_snapshots_hold_what_had_arrived(spark, scratch):
    arrivals = [(1, 1, 1, 1), (2, 20, 20, 1),  # replaced by a newer event
                (3, 1, 1, 2),  # unchanged
                (4, 20, 20, 3),  # new user
                (5, 2, 2, 4), (6, 1, 20, 4),  # a late event that is older
                (7, 15, 15, 5),  # arrives as the first snapshot is taken
                (8, 31, 31, 6), (9, 3, 3, None)]
    write_events(spark, scratch, [(i, datetime(2024, 1, t, tzinfo=timezone.utc), datetime(2024, 1, r, tzinfo=timezone.utc), user, "view")
                                  for i, t, r, user in arrivals])
    got = sorted((r.change, r.user_id, r.event_id) for r in events.snapshot_diff(spark, scratch).collect())
    assert got == [("added", 1, 2), ("added", 3, 4), ("added", 5, 7), ("removed", 1, 1)]
