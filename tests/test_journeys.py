import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakeside.operators.asof import asof_join
from lakeside.plans import journeys, reference_sql
from lakeside.sources.tables import APP_EVENTS, SHOP_ORDERS

from .compare import assert_same_rows


@pytest.mark.parametrize("name", ["order_source_attribution", "orders_in_sessions"])
@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, base, name):
    folder = request.getfixturevalue(base)
    assert assert_same_rows(getattr(journeys, name)(spark, folder), reference_sql(name), folder)


@pytest.mark.parametrize("partitions", [1, 4, 23])
@pytest.mark.parametrize("batch", [7, 10_000])
def test_asof_join_with_one_key_across_partitions(spark, partitions, batch):
    rng = random.Random(partitions)
    # Key 5 holds most rows; long stretches have only left or only right rows.
    left = [(i, rng.choice([5, 5, 5, 5, 1, 9]), rng.choice([rng.randrange(40), rng.randrange(200, 500)])) for i in range(300)]
    right = [(i, rng.choice([5, 5, 5, 2, 9]), rng.randrange(30, 210)) for i in range(200)]
    left += [(1000, None, 5), (1001, 5, None), (1002, 5, 30), (1002, 5, 30)]
    right += [(900, None, 5), (901, 5, None)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = asof_join(spark.createDataFrame(left, "id long, k long, t long"), spark.createDataFrame(right, "id long, key long, at long"),
                        "k", "key", F.col("t"), F.col("at"), "id", partitions).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)

    def before(key, t):
        return [(at, i) for i, k, at in right if None not in (key, t, k, at) and k == key and at <= t]

    assert sorted(((r.id, r.k, r.t, r.match and (r.match["at"], r.match.id), r.seen) for r in got), key=str) == sorted(
        ((i, k, t, max(before(k, t), default=None), len(before(k, t))) for i, k, t in left), key=str)


def write_app_and_orders(spark, folder, events, orders):
    """Made-up tables from (event_id, minute, user_id, event_type, props) and (order_id, customer_id, minute)."""
    day = datetime(2024, 3, 1, tzinfo=timezone.utc)
    spark.createDataFrame([(i, day + timedelta(minutes=m), day + timedelta(minutes=m), user, kind, 1.0, props) for i, m, user, kind, props in events],
                          APP_EVENTS).write.parquet(f"{folder}/app_events.parquet")
    spark.createDataFrame([(i, user, day + timedelta(minutes=m), "paid", "EUR", None, None) for i, user, m in orders],
                          SHOP_ORDERS).write.parquet(f"{folder}/shop_orders.parquet")


def test_orders_credit_the_last_named_source(spark, scratch):
    events = [(1, 0, 7, "view", '{"src": "web"}'), (2, 10, 7, "view", '{"src": "ios"}'), (3, 10, 7, "view", '{"src": "android"}'),
              (4, 11, 7, "view", '{"src": 5}'), (5, 12, 7, None, "{'src': 'web'}"), (6, 13, 7, "view", None), (7, 5, 8, "view", '{"src": ""}')]
    write_app_and_orders(spark, scratch, events, [(1, 7, 9), (2, 7, 10), (3, 7, 9999), (4, 8, 4), (5, 8, 5), (6, None, 50), (7, 99, 50)])
    got = {r.order_id: (r.touch_event_id, r.source) for r in journeys.order_source_attribution(spark, scratch).collect()}
    assert got == {1: (1, "web"), 2: (3, "android"), 3: (3, "android"), 4: (None, None), 5: (7, ""), 6: (None, None), 7: (None, None)}


def test_sessions_end_half_an_hour_after_their_last_event(spark, scratch):
    events = [(i, m, 7, "view", None) for i, m in enumerate([0, 10, 10, 39, 69, 200])] + [(9, 5, 8, "view", None)]
    asked = [(1, 7, -1), (2, 7, 0), (3, 7, 10), (4, 7, 68), (5, 7, 69), (6, 7, 98), (7, 7, 99), (8, 7, 229), (9, 8, 34), (10, 8, 35), (11, None, 5), (12, 99, 5)]
    write_app_and_orders(spark, scratch, events, asked)
    got = {r.order_id: r.session_start and (r.session_start.hour * 60 + r.session_start.minute, r.session_events, r.events_before)
           for r in journeys.orders_in_sessions(spark, scratch).collect()}
    assert got == {1: None, 2: (0, 4, 1), 3: (0, 4, 3), 4: (0, 4, 4), 5: (69, 1, 1), 6: (69, 1, 1), 7: None, 8: (200, 1, 1), 9: (5, 1, 1),
                   10: None, 11: None, 12: None}
