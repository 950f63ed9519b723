"""Declared schemas of the shop tables and a reader that applies them.

Reading with a declared schema, not an inferred one, keeps every job's types
stable and lets a wrong file fail at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTRY_CODES = T.StructType([
    T.StructField("country_id", T.IntegerType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

CATALOG_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(12, 2)),
])

SHOP_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("signup_ts", T.TimestampType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("note", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(4, 2)),
    T.StructField("ship_ts", T.TimestampType()),
])

APP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

REVIEW_TEXTS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STORE_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("bought_ts", T.TimestampType()),
])

SCHEMAS = {
    "country_codes": COUNTRY_CODES,
    "catalog_products": CATALOG_PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "app_events": APP_EVENTS,
    "review_texts": REVIEW_TEXTS,
    "store_purchases": STORE_PURCHASES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one shop table from ``base_dir/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class ShopTables:
    """The shop tables of one folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    @property
    def lines_by_order(self) -> DataFrame:
        """Order lines with the lines of an order in one partition, so that
        groupings and joins that include the order need no other exchange."""
        return self.order_lines.repartition("order_id")
