"""A blocked Bloom filter of bounded size, held as a small table.

Each block is one 64-bit word, so testing a value is a broadcast join on its
block and a comparison of bits.  Values that fail are certainly not listed;
those that pass still need an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter takes at most this many rows of 12 bytes.
MOST_BLOCKS = 1 << 20
BITS_PER_VALUE = 4


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int")


def _mask(value: Column) -> Column:
    bits = F.xxhash64(F.lit("bits"), value)
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_VALUE):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def mark_possible(rows: DataFrame, column: str, listed: DataFrame, name: str) -> DataFrame:
    """Add a boolean: whether ``column`` may be among the values in ``listed``.

    ``listed`` has one column of distinct values, which is read twice.  There
    are about four values to a block until ``MOST_BLOCKS`` is reached; beyond
    that more values pass.  Null is never among them.
    """
    blocks = min(MOST_BLOCKS, max(64, listed.count() // 4))
    value = F.col(listed.columns[0])
    words = listed.groupBy(_block(value, blocks).alias("__block")).agg(F.bit_or(_mask(value)).alias("__word"))
    mask = _mask(F.col(column))
    return (rows.withColumn("__block", _block(F.col(column), blocks)).join(F.broadcast(words), "__block", "left")
            .withColumn(name, F.coalesce(F.col(column).isNotNull() & (F.col("__word").bitwiseAND(mask) == mask), F.lit(False)))
            .drop("__block", "__word"))
