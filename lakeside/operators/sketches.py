"""Approximate summaries with bounded output per partition."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, key: str, support: float, error: float) -> DataFrame:
    """Keys holding at least ``support`` of the rows, with estimated counts.

    Lossy counting: each partition counts its keys and passes on only those
    with at least ``error`` of its own rows, so at most 1/error rows per
    partition enter the shuffle.  A key's estimate undercounts by less than
    ``error`` of all rows; every key with ``support`` of the rows is reported,
    and none with less than ``support - error``.  Null keys are not counted.
    """
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("cnt", T.LongType()),
                           T.StructField("is_total", T.BooleanType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, total = [], 0
        for pdf in batches:
            pieces.append(pdf[key].value_counts())
            total += len(pdf)
        if not total:
            return
        counts = pd.concat(pieces).groupby(level=0).sum()
        kept = counts[counts >= error * total]
        # The total has no key.  It goes apart, as a missing value among integer
        # keys would turn them into floats and alter large ones.
        yield pd.DataFrame({key: kept.index, "cnt": kept.to_numpy().astype("int64"), "is_total": False})
        yield pd.DataFrame({key: [None], "cnt": [total], "is_total": [True]})

    # At most 1/error + 1 rows per partition; kept so both uses below read
    # the same summaries.
    partial = df.select(key).filter(F.col(key).isNotNull()).mapInPandas(summarize, schema)
    partial = partial.checkpoint(eager=True)
    n = partial.filter(F.col("is_total")).agg(F.sum("cnt")).first()[0] or 0
    merged = (partial.filter(~F.col("is_total")).groupBy(key)
              .agg(F.sum("cnt").cast("bigint").alias("est_count")))
    return merged.filter(F.col("est_count") >= F.lit((support - error) * n))


def hash_fraction(c: Column, seed: int) -> Column:
    """A uniform number in [0, 1) drawn from a hash of ``c``.

    The same row gets the same number in every run and on every retry.
    """
    return F.pmod(F.xxhash64(c, F.lit(seed)), F.lit(1 << 52)).cast("double") / float(1 << 52)
