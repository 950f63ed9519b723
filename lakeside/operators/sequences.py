"""Frequent ordered sequences in the histories of many owners.

A sequence grows by one item at a time.  For every owner that supports it only the
earliest time at which it can be complete is kept, which is all that a longer
sequence needs to know.  Candidates are sequences whose parts without the first and
without the last item are both frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.session import new_work_dir


def _next(end: str):
    """The first of the sorted ``times`` after ``end``."""
    return F.get(F.filter("times", lambda t: t > F.col(end)), F.lit(0))


def frequent_sequences(events: DataFrame, owner: str, item: str, time: str, least: int) -> DataFrame:
    """All ``sequence`` of two or more items that at least ``least`` owners have in that order.

    ``time`` is a long, and each item must come strictly later than the one before;
    others may lie between.  Returns ``sequence`` and ``owners``.

    Pairs of items are first sought without the owners of most items, at most half
    of ``least`` of them: a frequent pair has enough others, so those few are
    only asked about pairs that can be frequent, not for all pairs they have.
    """
    spark = events.sparkSession
    folder = new_work_dir(spark, "sequences")
    visits = (events.select(F.col(owner).alias("owner"), F.col(item).alias("item"), F.col(time).alias("t"))
              .groupBy("owner", "item").agg(F.sort_array(F.collect_set("t")).alias("times")))
    frequent = visits.groupBy("item").count().filter(F.col("count") >= least).select("item")
    visits.join(frequent, "item").write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")

    busiest = visits.groupBy("owner").count().orderBy(F.desc("count"), "owner").limit(least // 2).select("owner")
    others = visits.join(busiest, "owner", "left_anti")
    first = others.select("owner", F.col("item").alias("a"), F.col("times")[0].alias("begun"))
    pairs = (first.join(others.select("owner", F.col("item").alias("b"), F.array_max("times").alias("last")), "owner")
             .filter("begun < last").groupBy("a", "b").count().filter(F.col("count") >= least - least // 2))
    grown = visits.select("owner", F.array("item").alias("sequence"), F.col("times")[0].alias("done"))
    candidates = pairs.select(F.array("a").alias("sequence"), F.col("b").alias("item"))
    results, length = [], 2
    while True:
        # Each owner of a shorter sequence meets its own visits to the item to add, one row each.
        longer = (grown.join(candidates, "sequence").join(visits, ["owner", "item"])
                  .select("owner", F.concat("sequence", F.array("item")).alias("sequence"), _next("done").alias("done")).filter("done is not null"))
        longer.write.parquet(f"{folder}/{length}_grown")
        longer = spark.read.parquet(f"{folder}/{length}_grown")
        longer.groupBy("sequence").agg(F.count(F.lit(1)).alias("owners")).filter(F.col("owners") >= least).write.parquet(f"{folder}/{length}")
        found = spark.read.parquet(f"{folder}/{length}")
        results.append(f"{folder}/{length}")
        if found.isEmpty():
            return spark.read.schema(found.schema).parquet(*results)
        grown = longer.join(found, "sequence", "left_semi")
        ends = found.select(F.slice("sequence", 2, length - 1).alias("shared"), "sequence")
        starts = found.select(F.slice("sequence", 1, length - 1).alias("shared"), F.element_at("sequence", -1).alias("item"))
        candidates = ends.join(starts, "shared").select("sequence", "item")
        length += 1
