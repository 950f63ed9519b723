"""Mixing document sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its share of the
output.  A document appears as often as a Poisson variable with that mean
says, drawn by inverting the distribution at a hash of the document, so the
same seed gives the same mixture on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources up to this number are broadcast with their tables; each of those
#: takes at most a few kilobytes.
MOST_BROADCAST = 5000
#: Above this mean, a count is the sum of several draws with equal, smaller
#: means, which keeps the tables short and is a Poisson variable as well.
LARGE_RATE = 64.0


def repetition_rates(documents: DataFrame, weights: Mapping[str | None, float] | None = None, smoothing: float = 0.5,
                     epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its characters and the mean repetitions per document.

    The output has ``epochs`` times the characters of the input.  Without
    ``weights`` a source's share is its size to the power ``smoothing``, which
    lifts small sources; with them, sources that are not named get none.  Null
    is a source of its own.  A source without characters has the rate 1.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(F.length(text)), F.lit(0)).cast("double").alias("chars"))
    if weights is None:
        weight: Column = F.pow("chars", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(share))).otherwise(weight)
    sized = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    totals = sized.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("chars") > 0, F.coalesce(
        F.try_divide(F.lit(float(epochs)) * F.col("all_chars") * F.col("weight"), F.col("all_weight") * F.col("chars")),
        F.lit(0.0))).otherwise(1.0)
    return sized.join(F.broadcast(totals)).select("source", "chars", rate.alias("rate"))


def poisson_table(rate: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... until what remains is negligible."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 12).cast("int")
    steps = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums")),
        lambda acc, k: F.struct((acc["p"] * rate / k).alias("p"),
                                F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * rate / k)).alias("sums")))
    return steps["sums"]


def uniform(seed: int, *key: Column) -> Column:
    """A number in [0, 1) that follows from the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 1, source: str = "source") -> DataFrame:
    """Repeat each document by its source's rate and shuffle the result globally.

    Returns the columns of ``documents``.  Rows equal in ``doc_id`` and text
    are drawn alike.  Sources missing from ``rates`` are left out.
    """
    columns = documents.columns
    draws = F.greatest(F.ceil(F.col("rate") / LARGE_RATE), F.lit(1)).cast("int")
    table = rates.select(F.col("source").alias("__source"), draws.alias("__draws"), (F.col("rate") / draws).alias("__rate"))
    table = table.withColumn("__sums", poisson_table(F.col("__rate"))).drop("__rate")
    if rates.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        table = F.broadcast(table)
    key = [F.col("doc_id"), F.xxhash64("text")]

    def count(draw: Column) -> Column:
        return F.size(F.filter("__sums", lambda p: p <= draw))

    more = F.when(F.col("__draws") > 1, F.aggregate(
        F.sequence(F.lit(2), F.col("__draws")), F.lit(0), lambda n, i: n + count(uniform(seed, *key, i)))).otherwise(0)
    drawn = (documents.join(table, F.col(source).eqNullSafe(F.col("__source")))
             .withColumn("__draw", uniform(seed, *key))
             .withColumn("__count", count(F.col("__draw")) + more))
    copies = (drawn.filter("__count > 0")
              .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__count"))))
              .withColumn("__place", F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", F.xxhash64("text"), "__copy")))
    return copies.select(*columns, "__place").repartition("__place").sortWithinPartitions("__place").select(*columns)
