"""Groups in a weighted graph, found by raising modularity.

Nodes move to the neighbouring group that gains most.  When few still want to move,
groups merge as a whole in the same way, and nodes settle again, until neither
gains anything.  All moves of a round happen at once: a random half of the nodes
may move, and of whole groups only one joins another at a time, so that moves which
gain alone do not lose together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeside.operators.graph import connected_components
from lakeside.operators.tables import write_and_read
from lakeside.session import new_work_dir


def common_owners(sets: DataFrame, owner: str, item: str, least: int) -> DataFrame:
    """Pairs of items (``a`` < ``b``) that at least ``least`` owners share, with their number ``w``.

    ``sets`` holds each owner's items once.  The owners with most items, fewer than
    ``least`` of them, are only asked about pairs that others have too: without any other
    owner a pair would have too few.
    """
    sets = sets.select(F.col(owner).alias("owner"), F.col(item).alias("item"))
    busiest = sets.groupBy("owner").count().orderBy(F.desc("count"), "owner").limit(least - 1).select("owner").checkpoint()
    others, busy = sets.join(busiest, "owner", "left_anti"), sets.join(busiest, "owner")
    first, second = (others.select("owner", F.col("item").alias(side)) for side in ("a", "b"))
    pairs = first.join(second, "owner").filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    more = (pairs.select("a", "b").join(busy.withColumnRenamed("item", "a"), "a").join(busy.withColumnRenamed("item", "b"), ["owner", "b"])
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    return pairs.unionByName(more).groupBy("a", "b").agg(F.sum("n").alias("w")).filter(F.col("w") >= least)


def _store(df: DataFrame) -> DataFrame:
    """``df`` written and read back.  A checkpoint would keep what Spark has concluded about
    its columns, which piles up over the rounds until planning takes longer than the work."""
    return write_and_read(df, new_work_dir(df.sparkSession, "communities"))


def _settle(edges: DataFrame, nodes: DataFrame, total: float, whole: bool, restless: float, most: int = 100) -> tuple[DataFrame, bool]:
    """Move nodes (``node``, ``k``, ``grp``) until at most a share ``restless`` of them wants to; and whether any did.

    ``edges`` holds each edge in both directions and one without weight from each node
    to itself.  With ``whole``, groups only take in one node a round.
    """
    moved = False
    for step in range(most):
        sizes = nodes.groupBy("grp").agg(F.sum("k").alias("size"))
        near = (edges.join(nodes.select(F.col("node").alias("dst"), "grp"), "dst")
                .groupBy(F.col("src").alias("node"), "grp").agg(F.sum("w").alias("inner")))
        options = near.join(sizes, "grp").join(nodes.select("node", "k", F.col("grp").alias("own")), "node")
        stays = F.col("grp") == F.col("own")
        gain = F.col("inner") - F.col("k") * (F.col("size") - F.when(stays, F.col("k")).otherwise(0)) / (2 * total)
        best = (options.withColumn("gain", gain).groupBy("node", "k", "own")
                .agg(F.max(F.struct("gain", -F.col("grp"))).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("stay"))
                .select("node", "k", "own", (-F.col("best.col2")).alias("to"), (F.col("best.gain") - F.col("stay")).alias("more"))
                .withColumn("wants", F.col("more") > 1e-9))

        def coin(of: str) -> F.Column:
            return F.pmod(F.xxhash64(of, F.lit(step)), F.lit(2)) == 0

        if whole:
            turn = Window.partitionBy(F.when(F.col("may"), F.col("to")).otherwise(F.col("node"))).orderBy(F.desc("may"), F.desc("more"), "node")
            best = best.withColumn("may", F.col("wants") & coin("own") & ~coin("to")).withColumn("goes", F.col("may") & (F.row_number().over(turn) == 1))
        else:
            best = best.withColumn("goes", F.col("wants") & coin("node"))
        state = best.select("node", "k", F.when(F.col("goes"), F.col("to")).otherwise(F.col("own")).alias("grp"), "wants", "goes")
        state = _store(state)
        wanting, going, count = state.agg(F.count_if("wants"), F.count_if("goes"), F.count(F.lit(1))).first()
        nodes, moved = state.select("node", "k", "grp"), moved or going > 0
        if wanting <= restless * count:
            break
    return nodes, moved


def communities(links: DataFrame) -> DataFrame:
    """The group of each node of ``links`` (``a``, ``b``, ``w``; each pair once, no loops).

    Returns ``node`` and ``group_id``, the smallest node in the group.  Groups are
    connected by links inside them.
    """
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w").cast("double").alias("w"))
    both = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")).checkpoint()
    total = (both.agg(F.sum("w")).first()[0] or 0.0) / 2

    # An edge of no weight from each node to itself makes its own group an option.
    edges = both.unionByName(both.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("w")).distinct()).checkpoint()
    nodes = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k")).withColumn("grp", F.col("node"))
    nodes, _ = _settle(edges, nodes, total, whole=False, restless=0.02)
    while True:
        names = nodes.select("node", "grp")
        between = (edges.join(names.withColumnsRenamed({"node": "src", "grp": "g"}), "src")
                   .join(names.withColumnsRenamed({"node": "dst", "grp": "h"}), "dst").groupBy("g", "h").agg(F.sum("w").alias("w")))
        # Links inside a group go along wherever it moves: as an option, they weigh nothing.
        coarse = between.select(F.col("g").alias("src"), F.col("h").alias("dst"), F.when(F.col("g") == F.col("h"), 0.0).otherwise(F.col("w")).alias("w"))
        sizes = nodes.groupBy(F.col("grp").alias("node")).agg(F.sum("k").alias("k")).withColumn("grp", F.col("node"))
        merged, joined = _settle(_store(coarse), _store(sizes), total, whole=True, restless=0)
        nodes = nodes.join(merged.select(F.col("node").alias("grp"), F.col("grp").alias("into")), "grp").select("node", "k", F.col("into").alias("grp"))
        nodes, moved = _settle(edges, _store(nodes), total, whole=False, restless=0)
        if not (joined and moved):
            break
    inside = (both.join(nodes.select(F.col("node").alias("src"), F.col("grp").alias("g")), "src")
              .join(nodes.select(F.col("node").alias("dst"), F.col("grp").alias("h")), "dst").filter("g = h and src < dst"))
    return connected_components(_store(nodes.select("node")), _store(inside.select("src", "dst")), "node", "src", "dst").withColumnRenamed("label", "group_id")
