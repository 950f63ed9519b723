"""Purchase streams over the deduplicated event table.

``start_user_purchase_totals`` keeps a running count and sum per user in the
state store and merges the users changed by each trigger into a keyed table.
``start_enriched_purchases`` joins each new purchase to the static customer
dimension and appends it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeside.functions.text import clean_label
from lakeside.operators.keyed import KeyedTable
from lakeside.operators.tables import path_exists
from lakeside.streaming.ingest import event_table_stream, start_with_partitions

TOTALS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                              T.StructField("purchase_count", T.LongType()),
                              T.StructField("value_sum", T.DoubleType())])
ENRICHED_SCHEMA = ("event_id bigint, ts timestamp, user_id bigint, value double, segment string, "
                   "region_name string")


def _purchases(events: DataFrame) -> DataFrame:
    return events.filter(clean_label("event_type") == "purchase")


def start_user_purchase_totals(spark: SparkSession, table_dir: str, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True,
                               state_partitions: int | None = None) -> StreamingQuery:
    """Running purchase count and value per user from the event table."""
    buys = _purchases(event_table_stream(spark, table_dir)).filter(
        F.col("user_id").isNotNull() & F.col("value").isNotNull())
    totals = buys.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchase_count"),
                                         F.sum("value").alias("value_sum"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, out_dir, TOTALS_SCHEMA, ["user_id"], buckets=16)
        table.merge(batch, [F.col("purchase_count")])

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_partitions(spark, writer, state_partitions)


def read_user_purchase_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedTable(spark, out_dir, TOTALS_SCHEMA, ["user_id"], buckets=16).read()


def start_enriched_purchases(spark: SparkSession, table_dir: str, customers: DataFrame, out_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Append each purchase with its customer's segment and region.

    ``customers`` is a static (customer_id, segment, region_name) table;
    purchases by unknown or missing users are kept with nulls.
    """
    buys = _purchases(event_table_stream(spark, table_dir)).select("event_id", "ts", "user_id", "value")
    dim = customers.select(F.col("customer_id").alias("user_id"), "segment", "region_name")
    enriched = buys.join(dim, "user_id", "left").select("event_id", "ts", "user_id", "value", "segment",
                                                        "region_name")
    writer = (enriched.writeStream.outputMode("append").format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_partitions(spark, writer, state_partitions)


def read_enriched_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(out_dir)
