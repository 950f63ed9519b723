"""A keyed upsert on plain Parquet.

``KeyedTable`` keeps one row per key.  Its rows are spread over hash buckets, and a
merge writes the buckets that the incoming keys touch anew, so its cost follows
the size of the change, not of the table.  The new buckets are published together:
a merge that dies leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.operators.tables import one_row_per_key, path_exists
from lakeside.operators.versions import PartedTable


class KeyedTable:
    """A Parquet table holding one current row per key.

    Choose ``buckets`` so that one bucket holds about a gigabyte.  The number is
    part of the table: use the same one for its whole life.
    """

    BUCKET = "key_bucket"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets
        self.columns = [f.name for f in schema.fields]
        self.parts = PartedTable(spark, path, schema, self.BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        return self.parts.read()

    def merge(self, incoming: DataFrame, prefer: Sequence[Column]) -> DataFrame:
        """Upsert ``incoming``: each of its keys ends with one of its rows.

        Among several incoming rows of a key, the one with the greatest
        ``prefer`` tuple wins, so rerunning a merge with the same input leaves
        the table as it was.
        """
        if not path_exists(self.spark, f"{self.path}/versions"):
            if path_exists(self.spark, self.path):
                raise ValueError(f"{self.path} exists but was not created as a keyed table")
            # Published before any data, so that a merge that dies can be repeated.
            self.parts.versions.publish({})
        incoming = incoming.select(*self.columns)
        touched = [r[0] for r in incoming.select(self._bucket()).distinct().collect()]  # at most one per bucket
        fresh = one_row_per_key(incoming, self.keys, prefer).select(*self.columns)
        kept = self.parts.read(touched).join(fresh.select(*self.keys), self.keys, "left_anti").select(*self.columns)
        merged = kept.unionByName(fresh).withColumn(self.BUCKET, self._bucket())
        # Range partitioning on (bucket, key) gives each task a contiguous
        # slice, so a task writes few bucket folders and a large bucket is
        # spread over several tasks and files.
        self.parts.replace(merged.repartitionByRange(self.BUCKET, *self.keys), touched)
        return self.read()
