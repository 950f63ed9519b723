from lakeside.__main__ import main
from lakeside.plans import sales


def test_run_writes_the_job_result(spark, sf001, scratch):
    out = f"{scratch}/currency"
    main(["run", "currency_totals", "--tables", sf001, "--out", out, "--master", "local[2]"])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, sales.currency_totals(spark, sf001).collect()))


def test_list_names_every_job(capsys):
    main(["list"])
    names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"revenue_by_region_year", "session_summary", "copurchase_lift"} <= names


def test_stream_command_runs_once(spark, scratch):
    from datetime import datetime

    from lakeside.sources.tables import APP_EVENTS
    from lakeside.streaming import counts

    ts = datetime(2024, 5, 1, 10, 15)
    spark.createDataFrame([(1, ts, ts, 3, "view", 1.0, "{}")], APP_EVENTS).write.parquet(f"{scratch}/landing/a")
    before = spark.sparkContext.getConf().getAll(), spark.conf.get("spark.sql.shuffle.partitions")
    main(["stream", "hourly_counts", "--source", f"{scratch}/landing", "--out", f"{scratch}/out",
          "--checkpoint", f"{scratch}/ck", "--once", "--state-partitions", "2"])
    rows = counts.read_hourly_counts(spark, f"{scratch}/out").collect()
    assert [(r.event_type, r.event_count) for r in rows] == [("view", 1)]
    # A running session keeps its settings.
    assert (spark.sparkContext.getConf().getAll(), spark.conf.get("spark.sql.shuffle.partitions")) == before
