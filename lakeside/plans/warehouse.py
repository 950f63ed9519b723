"""The sales star schema: a fact table with its customer, product and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.functions.money import REVENUE_TYPE, line_revenue
from lakeside.functions.text import trim_ws
from lakeside.functions.time import utc_date
from lakeside.operators.versions import Versions
from lakeside.plans.quality import conform_products_frame, customer_dimension_frame
from lakeside.session import new_work_dir
from lakeside.sources.tables import ORDER_LINES, ShopTables

#: Stands for a customer or product that is missing or not in its master table.
UNKNOWN = -1

SALES = T.StructType([
    *ORDER_LINES.fields, T.StructField("order_date", T.DateType()), T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()), T.StructField("currency", T.StringType()), T.StructField("revenue", T.DecimalType(38, 4))])


def with_unknown(dimension: DataFrame, key: str, source: str) -> DataFrame:
    """The rows of a dimension under ``key``, and one member for all that is unknown."""
    known = dimension.filter(F.col(source).isNotNull()).withColumnRenamed(source, key)
    return known.unionByName(known.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} long"), allowMissingColumns=True)


def order_dates(orders: DataFrame) -> DataFrame:
    """Every UTC day from the first order to the last."""
    days = orders.agg(F.min(utc_date("order_ts")).alias("first"), F.max(utc_date("order_ts")).alias("last"))
    return (days.filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("order_date"))
            .select("order_date", F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                    F.weekday("order_date").alias("weekday")))


def sales_lines(t: ShopTables) -> DataFrame:
    """Each distinct order line with its keys; ``order_date`` is null if its order is unknown."""
    customers = t.shop_customers.select("customer_id", F.col("customer_id").alias("customer_key"))
    products = t.catalog_products.select("product_id", F.col("product_id").alias("product_key"))
    orders = (t.shop_orders.join(customers, "customer_id", "left")
              .select("order_id", utc_date("order_ts").alias("order_date"), "customer_key", F.upper(trim_ws("currency")).alias("currency")))
    lines = t.lines_by_order.distinct().join(orders, "order_id", "left").join(products, "product_id", "left")
    return (lines.withColumn("customer_key", F.coalesce("customer_key", F.lit(UNKNOWN).cast("long")))
            .withColumn("product_key", F.coalesce("product_key", F.lit(UNKNOWN).cast("long")))
            .withColumn("revenue", line_revenue().cast(REVENUE_TYPE)).select(*SALES.names))


def load_sales_warehouse(t: ShopTables, path: str) -> Versions:
    """Write all tables to new folders below ``path``, then publish them together.

    Its parts are ``customers``, ``products``, ``dates``, ``sales`` and
    ``unknown_orders``: lines whose order does not exist.  Until the last step
    readers see the tables of the load before, and so they do if this one dies.
    """
    release = Versions(t.spark, path)
    folder = release.new_folder()
    parts = {name: f"{folder}/{name}" for name in ("customers", "products", "dates")}
    with_unknown(customer_dimension_frame(t), "customer_key", "customer_id").write.parquet(parts["customers"])
    with_unknown(conform_products_frame(t), "product_key", "product_id").write.parquet(parts["products"])
    order_dates(t.shop_orders).write.parquet(parts["dates"])
    # One pass over the lines decides where each goes.
    kind = F.when(F.col("order_date").isNull(), "unknown_orders").otherwise("sales")
    sales_lines(t).withColumn("table", kind).write.partitionBy("table").parquet(f"{folder}/lines")
    for name in ("sales", "unknown_orders"):
        parts[name] = f"{folder}/lines/table={name}"
        # A table without rows is a folder too.
        t.spark.createDataFrame([], SALES).write.mode("append").parquet(parts[name])
    release.publish(parts)
    return release


def sales_warehouse_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star schema and return its sales facts.

    Every fact joins to one customer, product and date; key -1 stands for unknown
    ones.  Exact copies of a line count once.
    """
    release = load_sales_warehouse(ShopTables(spark, base_dir), out_dir or new_work_dir(spark, "sales_warehouse"))
    return (spark.read.schema(SALES).parquet(release.current()["sales"])
            .select("order_id", "line_no", "order_date", "customer_key", "product_key", "currency", "quantity", "revenue"))
