from decimal import Decimal

from pyspark.sql import functions as F

from lakeside.plans import events, files
from lakeside.sources.tables import read_table


def test_every_format_gives_back_the_table(spark, odd, scratch):
    orders = read_table(spark, odd, "shop_orders")
    back = files.file_roundtrip(spark, odd, out_dir=f"{scratch}/roundtrip")
    for fmt in ("csv", "json", "parquet"):
        got = back.filter(F.col("format") == fmt).drop("format")
        assert got.count() == orders.count()
        assert got.exceptAll(orders).count() == 0, fmt
        assert orders.exceptAll(got).count() == 0, fmt


def test_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up order notes for the test: quotes, commas, line breaks, edge spaces, empty and null.
    notes = ['say "hi", then\nleave', "", None, "  padded  ", "tab\there", 'a ""double"" quote', "\r\n"]
    rows = [(i, None if i == 2 else 10 + i, None, "paid" if i % 2 else None, "EUR",
             Decimal("1.50") if i % 3 else None, note) for i, note in enumerate(notes)]
    schema = ("order_id long, customer_id long, order_ts timestamp, status string, currency string, "
              "total_amount decimal(12,2), note string")
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn("order_ts", F.timestamp_micros(F.lit(1_700_000_000_123_456)))
    df.write.parquet(f"{scratch}/tables/shop_orders.parquet")
    back = files.file_roundtrip(spark, f"{scratch}/tables", out_dir=f"{scratch}/roundtrip")
    for fmt in ("csv", "json", "parquet"):
        got = back.filter(F.col("format") == fmt).drop("format")
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0, fmt


def test_partitioned_write_replaces_only_days_in_the_input(spark, odd, scratch):
    out = f"{scratch}/daily"
    stale = spark.createDataFrame([(1, "2030-01-01")], "event_id long, event_day string").withColumn(
        "event_day", F.to_date("event_day"))
    stale.write.partitionBy("event_day").parquet(out)
    got = {r.event_day.isoformat(): r.event_count
           for r in events.daily_events_partitioned_write(spark, odd, out_dir=out).collect()}
    assert got["2030-01-01"] == 1
    assert sum(got.values()) == 1 + spark.read.parquet(f"{odd}/app_events.parquet").select("event_id").distinct().count()
