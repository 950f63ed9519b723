"""Iterative graph algorithms on edge DataFrames.

Each round is a join and an aggregation; the small per-node state is
checkpointed every few rounds so the plan does not grow with the number of
rounds and a lost executor does not replay the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    back = [F.col(dst).alias("src"), F.col(src).alias("dst")]
    if weight:
        cols.append(F.col(weight).alias("w"))
        back.append(F.col(weight).alias("w"))
    return edges.select(*cols).unionByName(edges.select(*back))


def weighted_pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
                      tol: float = 1e-12, max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """PageRank over an undirected weighted graph given as one row per edge.

    r(v) = (1 - d) / N + d * sum over neighbours u of r(u) * w(u, v) / W(u).
    Every node has an edge, so no rank leaks and the ranks sum to 1.  Stops
    when the L1 change over ``check_every`` rounds falls below ``tol``, and
    fails if that takes more than ``max_iter`` rounds.
    """
    both = _undirected(edges, src, dst, weight)
    out_weight = both.groupBy("src").agg(F.sum("w").alias("__W"))
    trans = (both.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("__W")).alias("p"))
             .checkpoint(eager=True))
    # Start from the weighted degree share, the stationary distribution of
    # the walk without teleports on an undirected graph, which is close to
    # the answer.
    total = out_weight.agg(F.sum("__W")).first()[0]
    if not total:
        return out_weight.select(F.col("src").alias("node"), F.lit(0.0).alias("rank")).limit(0)
    nodes = out_weight.select(F.col("src").alias("node"), (F.col("__W") / F.lit(float(total))).alias("rank"))
    ranks = nodes.checkpoint(eager=True)
    n = ranks.count()
    for i in range(1, max_iter + 1):
        contrib = (trans.join(ranks.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("__in")))
        new = contrib.select("node", (F.lit((1 - damping) / n) + damping * F.col("__in")).alias("rank"))
        if i % check_every == 0 or i == max_iter:
            # Materialize the new ranks beside the previous ones, so the change
            # is read from the checkpoint instead of recomputing the rounds.
            both = new.join(ranks.withColumnRenamed("rank", "__old"), "node").checkpoint(eager=True)
            change = both.agg(F.sum(F.abs(F.col("rank") - F.col("__old")))).first()[0]
            ranks = both.select("node", "rank")
            if change < tol:
                return ranks
        else:
            ranks = new
    raise RuntimeError(f"ranks still change after {max_iter} rounds; raise max_iter or tol")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str,
                         checkpoint_every: int = 2) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label.  Stops when no label changes.
    """
    both = _undirected(edges, src, dst).checkpoint(eager=True)
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    rnd = 0
    while True:
        rnd += 1
        nbr = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
               .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("__nbr")))
        stepped = (labels.join(nbr, "node", "left")
                   .select("node", F.least("label", F.coalesce("__nbr", "label")).alias("label"),
                           F.col("label").alias("__old")))
        jumped = (stepped.alias("s")
                  .join(stepped.select(F.col("node").alias("__via"), F.col("label").alias("__jump")).alias("j"),
                        F.col("s.label") == F.col("j.__via"), "left")
                  .select("node", F.least("label", F.coalesce("__jump", "label")).alias("label"), "__old"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.filter(F.col("label") != F.col("__old")).limit(1).count()
        labels = jumped.drop("__old")
        if not changed:
            return labels
