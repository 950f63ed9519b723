"""Bucketed copies of the order tables for jobs that join them repeatedly.

Most sales jobs sum order lines per order and join the result to the orders
on ``order_id``.  Written once as catalog tables bucketed (and sorted) by
``order_id`` with the same bucket count, both sides are already partitioned
and ordered for that aggregation and join, so neither is shuffled again by any
job that reads them.  The files live in a folder the caller names (on a
cluster, shared storage); the catalog records the bucketing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeside.sources.tables import ShopTables, read_table

BUCKETED_TABLES = ("shop_orders", "order_lines")


def stage_order_tables(spark: SparkSession, base_dir: str, database: str, location: str,
                       buckets: int = 64) -> None:
    """Write shop_orders and order_lines as tables of ``database`` bucketed by order_id.

    Choose ``buckets`` so that one bucket of order_lines holds a few hundred
    megabytes.  Fails if a table of that name already exists.
    """
    root = location.rstrip("/")
    # The database lives at the given (shared) location, not in a default
    # warehouse folder.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")
    for name in BUCKETED_TABLES:
        (read_table(spark, base_dir, name).write.mode("errorifexists")
         .bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", f"{root}/{name}")
         .saveAsTable(f"{database}.{name}"))


class StagedShopTables(ShopTables):
    """Shop tables where the order tables come from their bucketed copies."""

    def __init__(self, spark: SparkSession, base_dir: str, database: str):
        super().__init__(spark, base_dir)
        self.database = database

    def __getattr__(self, name: str) -> DataFrame:
        if name in BUCKETED_TABLES:
            return self.spark.table(f"{self.database}.{name}")
        return super().__getattr__(name)

    @property
    def lines_by_order(self) -> DataFrame:
        return self.order_lines  # bucketed by order_id
