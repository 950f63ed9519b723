from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeside.plans import activity, reference_sql
from lakeside.sources.tables import ShopTables

from .compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_anomalies_match_reference_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    assert assert_same_rows(activity.hourly_event_anomalies(spark, folder), reference_sql("hourly_event_anomalies"), folder)


def test_planted_anomalies_are_found_among_random_counts(spark):
    rng = np.random.default_rng(3)
    weeks = 26
    usual = 40 + 30 * np.sin(np.arange(weeks * 168) * 2 * np.pi / 24)
    counts = rng.poisson(usual)
    planted = {1000: 200, 2000: 0, 2001: 0, 3001: 150}  # 2000 and 2001 have no row at all
    for hour, n in planted.items():
        counts[hour] = n
    table = spark.createDataFrame([("view", h, int(n)) for h, n in enumerate(counts) if h not in (2000, 2001)], "event_type string, hour long, event_count long")
    flagged = {int(r.hour_start.replace(tzinfo=timezone.utc).timestamp()) // 3600: r.score
               for r in activity.score_hours(table).filter("is_anomaly").collect()}
    usually_busy = {h for h in planted if planted[h] or usual[h] > 30}
    assert usually_busy <= set(flagged) and all((flagged[h] > 0) == (planted[h] > 0) for h in usually_busy)
    assert len(set(flagged) - set(planted)) <= 0.002 * len(counts)


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_rolling_users_within_five_percent(spark, request, base):
    folder = request.getfixturevalue(base)
    got = {r.event_day: (r.active_users_7d, r.active_users_28d) for r in activity.rolling_active_users(spark, folder).collect()}
    _, rows = duckdb_rows("""
        WITH d AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM app_events WHERE user_id IS NOT NULL)
        SELECT a.day, count(DISTINCT d.user_id) FILTER (d.day > a.day - 7), count(DISTINCT d.user_id)
        FROM (SELECT DISTINCT day FROM d) a JOIN d ON d.day BETWEEN a.day - 27 AND a.day GROUP BY 1""", folder)
    assert got.keys() == {r[0] for r in rows}
    for day, week, month in rows:
        assert abs(got[day][0] - week) <= 0.05 * week and abs(got[day][1] - month) <= 0.05 * month


def test_late_events_change_only_the_summary_of_their_day(spark, scratch):
    start = datetime(2024, 1, 30, tzinfo=timezone.utc)
    # Made-up visits: 9000 users on the first of four days, then fewer.
    visits = [(user, start + timedelta(days=day)) for day, users in enumerate((9000, 2500, 10, 4000)) for user in range(day * 500, day * 500 + users)]
    events = spark.createDataFrame([*visits, (None, start)], "user_id long, ts timestamp").withColumn("n", F.xxhash64("user_id", "ts"))
    activity.add_daily_users(events, f"{scratch}/whole")
    late = (F.to_date("ts") == F.lit("2024-01-31")) & (F.col("n") % 3 == 0)
    table = activity.add_daily_users(events.filter(~late).orderBy("n"), f"{scratch}/parts")
    before = {r.event_day: bytes(r.users) for r in table.read().collect()}
    activity.add_daily_users(events.filter(late | (F.col("n") % 5 == 0)).filter("date(ts) = '2024-01-31'"), f"{scratch}/parts")
    after = {r.event_day: bytes(r.users) for r in table.read().collect()}
    assert {day for day in after if after[day] != before[day]} == {date(2024, 1, 31)}
    spans = {"a": 1, "b": 7}
    reports = [sorted(map(tuple, activity.active_users(activity.daily_users_table(spark, f"{scratch}/{t}").read(), spans).collect())) for t in ("whole", "parts")]
    assert reports[0] == reports[1] and len(reports[0]) == 4
    assert abs(reports[0][0][1] - 9000) < 450
