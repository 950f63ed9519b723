"""Small helpers for writing tables and looking at their folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (none if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def one_row_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the one with the greatest ``prefer`` tuple
    (compared left to right, a null below any value).

    Rows of a key are numbered in that order after one shuffle on the key;
    keys hold a handful of versions, so no group is large.
    """
    order = [c.desc_nulls_last() for c in prefer]
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__version", best).filter(F.col("__version") == 1).drop("__version")
