from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lakeside.sources.tables import APP_EVENTS
from lakeside.streaming import carts, counts, ingest, sessions

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def ev(event_id, minutes, user=1, etype="view", value=1.0, props='{"k": 1}', arrived_after=1.0):
    ts = T0 + timedelta(minutes=minutes)
    return (event_id, ts, ts + timedelta(seconds=arrived_after), user, etype, value, props)


def land(spark, folder, rows):
    spark.createDataFrame(rows, APP_EVENTS).coalesce(1).write.parquet(folder)


def run(query):
    query.awaitTermination()


def test_ingest_keeps_first_copy_once_across_restarts(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ck"
    first = [ev(1, 0), ev(2, 5), ev(1, 0, props=None, arrived_after=3600), ev(3, 10, user=None)]
    land(spark, f"{landing}/a", first)
    run(ingest.start_event_ingest(spark, landing, table, ck))
    # The second delivery repeats event 2 six hours later and brings event 4.
    land(spark, f"{landing}/b", [ev(2, 5, arrived_after=6 * 3600), ev(4, 20, etype="purchase")])
    run(ingest.start_event_ingest(spark, landing, table, ck))
    run(ingest.start_event_ingest(spark, landing, table, ck))
    got = {r.event_id: r for r in ingest.read_event_table(spark, table).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].props == '{"k": 1}'
    assert got[2].received_at == (T0 + timedelta(minutes=5, seconds=1)).replace(tzinfo=None)


def test_ingest_gives_the_earliest_copy_whatever_the_order(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ck"
    for folder, delay in (("a", 7200), ("b", 60), ("c", 3600), ("d", 5)):
        land(spark, f"{landing}/{folder}", [ev(1, 0, value=float(delay), arrived_after=delay), ev(delay, 1)])
        run(ingest.start_event_ingest(spark, landing, table, ck))
    run(ingest.start_event_ingest(spark, landing, table, f"{scratch}/replayed"))
    got = {r.event_id: r for r in ingest.read_event_table(spark, table).collect()}
    assert sorted(got) == [1, 5, 60, 3600, 7200]
    assert got[1].value == 5.0 and got[1].received_at == (T0 + timedelta(seconds=5)).replace(tzinfo=None)
    # Streams that follow the table count the event once.
    assert spark.read.parquet(table).filter("event_id = 1").count() == 1


def test_ingest_replayed_batch_writes_nothing_twice(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/events"
    land(spark, f"{landing}/a", [ev(1, 0), ev(2, 5)])
    run(ingest.start_event_ingest(spark, landing, table, f"{scratch}/ck1"))
    # A new checkpoint replays the same files, as after a lost checkpoint commit.
    run(ingest.start_event_ingest(spark, landing, table, f"{scratch}/ck2"))
    assert ingest.read_event_table(spark, table).count() == 2


def test_sessions_split_at_exactly_the_gap(spark, scratch):
    rows = [ev(1, 0), ev(2, 29.99), ev(3, 59.98), ev(4, 89.98), ev(4, 89.98, arrived_after=60),
            ev(6, 0, user=2), ev(7, 0, user=None)]
    assert sessions_after(spark, scratch, "a", rows) == [(1, 0, 89.98, 3), (1, 89.98, 119.98, 1), (2, 0, 30, 1)]


def sessions_after(spark, scratch, folder, rows):
    """Land the rows, run both jobs, and give (user, start, end, events) in minutes."""
    landing, table, out = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/out"
    land(spark, f"{landing}/{folder}", rows)
    run(ingest.start_event_ingest(spark, landing, table, f"{scratch}/ck_ingest"))
    run(sessions.start_sessions(spark, table, out, f"{scratch}/ck"))
    start = T0.replace(tzinfo=None)
    return sorted((r.user_id, *(round((t - start) / timedelta(minutes=1), 2) for t in (r.session_start, r.session_end)), r.event_count)
                  for r in sessions.read_sessions(spark, out).collect())


def test_events_ten_days_late_change_their_sessions(spark, scratch):
    late = {"arrived_after": 10 * 86400}
    assert sessions_after(spark, scratch, "a", [ev(1, 0), ev(2, 40), ev(3, 15_000)]) == [
        (1, 0, 30, 1), (1, 40, 70, 1), (1, 15_000, 15_030, 1)]
    joined = [(1, -5, 70, 4), (1, 15_000, 15_030, 1)]
    assert sessions_after(spark, scratch, "b", [ev(4, 20, **late), ev(5, -5, **late), ev(1, 0, **late)]) == joined
    # A trigger repeated after a crash appends its rows again.
    out = f"{scratch}/out"
    spark.read.parquet(out).filter("trigger = 1").write.parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(out)
    assert sessions_after(spark, scratch, "c", [ev(5, -5, **late)]) == joined


def test_sessions_are_read_without_tables_in_memory(spark, scratch):
    rows = [(0, 1, 0, T0, T0, 1), (1, 1, 0, T0, T0, 2), (1, 1, 0, T0, T0, 2)]
    spark.createDataFrame(rows, sessions.SLOT_SCHEMA).write.parquet(f"{scratch}/out")
    found = sessions.read_sessions(spark, f"{scratch}/out")
    assert [r.event_count for r in found.collect()] == [3]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_hourly_counts_include_late_rows(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land(spark, f"{landing}/a", [ev(1, 0, etype=" View "), ev(2, 300, etype="click")])
    run(counts.start_hourly_counts(spark, landing, out, ck))
    land(spark, f"{landing}/b", [ev(3, 1, etype="VIEW", arrived_after=3 * 86400)])
    run(counts.start_hourly_counts(spark, landing, out, ck))
    got = {(r.window_start, r.event_type): r.event_count for r in counts.read_hourly_counts(spark, out).collect()}
    noon = T0.replace(tzinfo=None)
    assert got == {(noon, "view"): 2, (noon + timedelta(hours=5), "click"): 1}


def test_watermarked_counts_drop_rows_behind_the_watermark(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land(spark, f"{landing}/a", [ev(1, 0), ev(2, 300)])
    run(counts.start_watermarked_hourly_counts(spark, landing, out, ck))
    beat = T0 + timedelta(days=2)
    land(spark, f"{landing}/b", [ev(3, 1), (None, beat, beat, 0, "heartbeat", None, None)])
    run(counts.start_watermarked_hourly_counts(spark, landing, out, ck))
    got = counts.read_hourly_counts(spark, out)
    rows = {(r.window_start, r.event_type): r.event_count for r in got.collect()}
    noon = T0.replace(tzinfo=None)
    assert rows == {(noon, "view"): 1, (noon + timedelta(hours=5), "view"): 1}
    assert got.filter(F.col("event_type") == "heartbeat").count() == 0


def test_readers_of_missing_outputs_are_empty(spark, scratch):
    from lakeside.streaming import purchases

    missing = f"{scratch}/never-written"
    assert ingest.read_event_table(spark, missing).count() == 0
    assert counts.read_hourly_counts(spark, missing).count() == 0
    assert sessions.read_sessions(spark, missing).count() == 0
    assert purchases.read_user_purchase_totals(spark, missing).count() == 0
    assert purchases.read_enriched_purchases(spark, missing).count() == 0


def test_late_purchase_withdraws_an_abandoned_cart(spark, scratch):
    where = (f"{scratch}/landing", f"{scratch}/events", f"{scratch}/carts", f"{scratch}/ck")
    day = 24 * 60

    def abandoned():
        run(carts.start_abandoned_carts(spark, *where))
        return sorted(r.event_id for r in carts.read_abandoned_carts(spark, where[2]).collect())

    land(spark, f"{where[0]}/a", [
        ev(1, 0, etype="add_to_cart"), ev(2, day, etype=" Purchase ", value=None),  # answered at exactly 24 hours
        ev(3, 0, user=2, etype="add_to_cart"), ev(4, day + 0.001, user=2, etype="purchase"),  # a moment too late
        ev(5, 30, user=3, etype="ADD_TO_CART"), ev(6, 29, user=3, etype="purchase"),  # bought before
        ev(7, 0, user=4, etype="add_to_cart"), ev(8, 0, user=4, etype="purchase", value=-5.0),
        ev(9, 0, user=None, etype="add_to_cart"), ev(10, 0, user=5, etype=None)])
    assert abandoned() == [3, 5]
    # Two weeks of other events, then a purchase that arrives ten days late.
    land(spark, f"{where[0]}/b", [ev(100 + i, i * day, user=6, etype="add_to_cart") for i in range(14)])
    assert abandoned() == [3, 5, *range(100, 114)]
    land(spark, f"{where[0]}/c", [ev(11, 600, user=2, etype="purchase", arrived_after=10 * 86400)])
    assert abandoned() == [5, *range(100, 114)]
    # Neither a restart nor a feed read again from the start changes anything.
    assert abandoned() == [5, *range(100, 114)]
    where = (*where[:3], f"{scratch}/lost")
    assert abandoned() == [5, *range(100, 114)]
