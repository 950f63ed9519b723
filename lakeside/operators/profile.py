"""Column profile: rows, nulls and exact distinct non-null values per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, row_count, null_count, distinct_count.

    All counts come from a single aggregation over the table; Spark evaluates
    the distinct counts together by expanding each row once per column.
    Values compare as their type does: strings exactly, decimals by value,
    timestamps by instant.
    """
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__nulls{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"__distinct{i}"))
    totals = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("row_count"),
                 F.col(f"__nulls{i}").alias("null_count"),
                 F.col(f"__distinct{i}").alias("distinct_count"))
        for i, c in enumerate(cols)])
    return totals.select(F.inline(entries))
