"""Co-purchase graph jobs: frequent pairs, product importance, product groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators.graph import connected_components, weighted_pagerank
from lakeside.sources.tables import ShopTables


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with a line of positive quantity."""
    return (lines.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def frequent_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs contained together in at least ``min_orders`` orders."""
    return basket_pairs(order_products(lines), min_orders)


def basket_pairs(op: DataFrame, min_orders: int) -> DataFrame:
    """Pairs of products sharing at least ``min_orders`` baskets.

    ``op`` holds distinct (order_id, product_id).  A product in fewer than
    ``min_orders`` baskets can be in no such pair, so those are dropped before
    the per-order self-join (the Apriori rule).
    """
    frequent = (op.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") >= min_orders).select("product_id"))
    op = op.join(frequent, "product_id", "left_semi")
    a = op.select("order_id", F.col("product_id").alias("product_a"))
    b = op.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
            .filter(F.col("order_count") >= min_orders))


def copurchase_pairs(spark: SparkSession, base_dir: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought together in at least five orders."""
    return frequent_pairs(ShopTables(spark, base_dir).lines_by_order, min_orders)


def copurchase_product_rank(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of products in the frequent co-purchase graph."""
    pairs = frequent_pairs(ShopTables(spark, base_dir).lines_by_order)
    ranks = weighted_pagerank(pairs, "product_a", "product_b", "order_count", damping)
    return ranks.select(F.col("node").alias("product_id"), F.col("rank").alias("rank_score"))


def product_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of products linked by appearing in one order.

    Each order links its products to the order's smallest product (a star),
    which connects the same groups as linking every pair, with one edge per
    line instead of one per pair.
    """
    op = order_products(ShopTables(spark, base_dir).lines_by_order)
    roots = op.groupBy("order_id").agg(F.min("product_id").alias("root"))
    edges = (op.join(roots, "order_id").filter(F.col("product_id") != F.col("root"))
             .select("product_id", "root").distinct())
    labels = connected_components(op.select("product_id"), edges, "product_id", "product_id", "root")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("product_id"),
                                              F.col("label").alias("component_id"), "component_size")


def copurchase_lift(spark: SparkSession, base_dir: str, min_orders: int = 5) -> DataFrame:
    """Market-basket measures for the frequent co-purchase pairs.

    For each pair bought together in at least ``min_orders`` orders:
    support = share of baskets (orders with a positive-quantity product line)
    holding both, confidence of a -> b and b -> a, and lift = observed
    together / expected if independent.
    """
    op = order_products(ShopTables(spark, base_dir).lines_by_order).checkpoint(eager=True)
    baskets = op.select("order_id").distinct().count()
    per_product = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = basket_pairs(op, min_orders)
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    j = pairs.join(a, "product_a").join(b, "product_b")
    return j.select(
        "product_a", "product_b", "order_count",
        (F.col("order_count") / F.lit(baskets)).alias("support"),
        (F.col("order_count") / F.col("orders_a")).alias("confidence_a_to_b"),
        (F.col("order_count") / F.col("orders_b")).alias("confidence_b_to_a"),
        (F.col("order_count") * F.lit(baskets) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
