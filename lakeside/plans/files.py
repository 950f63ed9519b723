"""Round trip of a table through CSV, JSON lines and partitioned Parquet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.functions.time import utc_year
from lakeside.session import new_work_dir
from lakeside.sources import files
from lakeside.sources.tables import SHOP_ORDERS, read_table


def roundtrip_frames(spark: SparkSession, df: DataFrame, schema: T.StructType,
                     out_dir: str, partition_col: str) -> DataFrame:
    """Write ``df`` in each format to its own folder, read each back with
    ``schema`` and return all of them with a ``format`` column."""
    files.write_csv(df, f"{out_dir}/csv")
    files.write_json_lines(df, f"{out_dir}/json")
    part = "__year"
    files.write_parquet(df.withColumn(part, utc_year(partition_col)), f"{out_dir}/parquet", [part])
    with_part = T.StructType(schema.fields + [T.StructField(part, T.IntegerType())])
    back = {
        "csv": files.read_csv(spark, f"{out_dir}/csv", schema),
        "json": files.read_json_lines(spark, f"{out_dir}/json", schema),
        "parquet": files.read_parquet(spark, f"{out_dir}/parquet", with_part).drop(part),
    }
    cols = [f.name for f in schema.fields]
    frames = [frame.select(F.lit(fmt).alias("format"), *cols) for fmt, frame in back.items()]
    return reduce(DataFrame.unionByName, frames)


def file_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """shop_orders written as CSV, JSON lines and year-partitioned Parquet,
    each read back with the declared schema."""
    orders = read_table(spark, base_dir, "shop_orders")
    out = out_dir or new_work_dir(spark, "file_roundtrip")
    return roundtrip_frames(spark, orders, SHOP_ORDERS, out, "order_ts")
