"""Publishing folders of data together, so that readers never see half a change.

Data is written to new folders that nothing points to yet.  One small table,
written last, then names the folder of every part.  A writer that dies before
that leaves the previous version as it was, and a reader that has started keeps its
files: nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeside.operators.tables import list_folders, path_exists


class Versions:
    """The folder of each named part of a data set, as last published.

    One writer at a time; of two that publish the same version, the second fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self) -> list[str]:
        return list_folders(self.spark, f"{self.path}/versions")

    def current(self) -> dict[str, str]:
        """Part names and the folders that hold them; empty if nothing was published."""
        finished = [n for n in self._numbers() if path_exists(self.spark, f"{self.path}/versions/{n}/_SUCCESS")]
        if not finished:
            return {}
        rows = self.spark.read.schema("part string, folder string").parquet(f"{self.path}/versions/{max(finished)}").collect()
        return {r.part: f"{self.path}/{r.folder}" for r in rows}

    def new_folder(self) -> str:
        """Where to write data before it is published."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def publish(self, parts: Mapping[str, str], without: Iterable[str] = ()) -> None:
        """Point each part to its new folder; drop ``without``, and keep all others."""
        gone = set(without)
        named = {part: folder for part, folder in self.current().items() if part not in gone} | dict(parts)
        rows = [(part, folder.removeprefix(f"{self.path}/")) for part, folder in sorted(named.items())]
        number = int(max(self._numbers(), default="0")) + 1
        (self.spark.createDataFrame(rows, "part string, folder string").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.path}/versions/{number:012d}"))


class PartedTable:
    """A table whose parts, one per value of a column, are replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str):
        self.versions = Versions(spark, path)
        self.spark, self.path, self.schema, self.by = spark, path, schema, by

    def part(self, value: object) -> str:
        return f"{self.by}={value}"

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """All rows, or those of the parts for ``values``."""
        folders = self.versions.current()
        if values is not None:
            folders = {p: folders[p] for p in map(self.part, values) if p in folders}
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def replace(self, rows: DataFrame, values: Iterable[object]) -> None:
        """Make ``rows`` the content of the parts for ``values``; other parts stay.

        ``rows`` holds the columns of the table and ``by``, with no other values.
        """
        folder = self.versions.new_folder()
        rows.write.partitionBy(self.by).parquet(folder)
        written = {name: f"{folder}/{name}" for name in list_folders(self.spark, folder) if "=" in name}
        self.versions.publish(written, without=map(self.part, values))
