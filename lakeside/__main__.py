"""Run a batch job over a folder of shop tables and write its result.

    python -m lakeside list
    python -m lakeside run revenue_by_region_year --tables /data/shop --out /data/reports/revenue
    python -m lakeside stream ingest --source /data/landing --out /data/events --checkpoint /shared/ck/ingest

The session comes from ``spark-submit`` (or a local one with --master); jobs
that write intermediate tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from lakeside.jobs import BATCH_JOBS
from lakeside.session import build_session
from lakeside.streaming import carts, counts, ingest, purchases, sessions


def _enriched(spark, args):
    from lakeside.plans.quality import customer_dimension_frame
    from lakeside.sources.tables import ShopTables

    dim = customer_dimension_frame(ShopTables(spark, args.tables))
    return purchases.start_enriched_purchases(spark, args.source, dim, args.out, args.checkpoint,
                                              available_now=args.once, state_partitions=args.state_partitions)


STREAM_JOBS = {
    "ingest": lambda spark, a: ingest.start_event_ingest(spark, a.source, a.out, a.checkpoint, available_now=a.once),
    "hourly_counts": lambda spark, a: counts.start_hourly_counts(
        spark, a.source, a.out, a.checkpoint, available_now=a.once, state_partitions=a.state_partitions),
    "watermarked_hourly_counts": lambda spark, a: counts.start_watermarked_hourly_counts(
        spark, a.source, a.out, a.checkpoint, available_now=a.once, state_partitions=a.state_partitions),
    "sessions": lambda spark, a: sessions.start_sessions(spark, a.source, a.out, a.checkpoint, available_now=a.once),
    "user_purchase_totals": lambda spark, a: purchases.start_user_purchase_totals(
        spark, a.source, a.out, a.checkpoint, available_now=a.once, state_partitions=a.state_partitions),
    "enriched_purchases": _enriched,
    "abandoned_carts": lambda spark, a: carts.start_abandoned_carts(
        spark, a.source, f"{a.out}/events", f"{a.out}/carts", a.checkpoint, available_now=a.once),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None, help="for local runs, e.g. local[8]")
    stage = sub.add_parser("stage", help="write the order tables bucketed by order_id")
    stage.add_argument("--tables", required=True)
    stage.add_argument("--database", required=True)
    stage.add_argument("--location", required=True, help="folder for the bucketed files")
    stage.add_argument("--buckets", type=int, default=64)
    stage.add_argument("--master", default=None)
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--source", required=True,
                        help="landing folder of raw event files, or the event table for purchase jobs")
    stream.add_argument("--out", required=True, help="output table folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder shared by all executors")
    stream.add_argument("--tables", help="folder of shop tables, for enriched_purchases")
    stream.add_argument("--once", action="store_true", help="consume what is there, then stop")
    stream.add_argument("--state-partitions", type=int, default=200,
                        help="state store partitions of a stateful job, fixed at its first start")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "stage":
        from lakeside.sources.staging import stage_order_tables

        spark = build_session(app_name="lakeside-stage", master=args.master, cluster=args.master is None)
        stage_order_tables(spark, args.tables, args.database, args.location, args.buckets)
        return
    if args.command == "stream":
        spark = build_session(app_name=f"lakeside-{args.job}", master=args.master, cluster=args.master is None)
        query = STREAM_JOBS[args.job](spark, args)
        query.awaitTermination()
        return
    if args.command == "list":
        for name in sorted(BATCH_JOBS):
            doc = (BATCH_JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = build_session(app_name=f"lakeside-{args.job}", master=args.master, cluster=args.master is None)
    result = BATCH_JOBS[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
