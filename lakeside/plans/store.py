"""Jobs over purchases made in the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.functions.text import clean_category
from lakeside.functions.time import MICROS_PER_DAY
from lakeside.operators.communities import common_owners, communities
from lakeside.operators.sequences import frequent_sequences
from lakeside.sources.tables import ShopTables


def survival(intervals: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group``: the share of intervals that last longer than each length.

    ``intervals`` holds the group, ``days`` and ``ended``, false for an interval that was
    still open when last seen.  There is one row per length at which any ended.
    """
    lengths = intervals.groupBy(group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("repurchases"))
    # One row per group and day: bounded by the calendar.
    longer, shorter = Window.partitionBy(group).orderBy(F.desc("days")), Window.partitionBy(group).orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(longer)).filter("repurchases > 0")
    kept = F.product(1 - F.col("repurchases") / F.col("at_risk")).over(shorter)
    return at_risk.select(group, F.col("days").cast("int").alias("days"), "at_risk", "repurchases", kept.alias("survival"))


def repurchase_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long customers take to buy a product again, per category.

    A purchase that no other has followed yet counts as open up to the last
    purchase in the table.
    """
    t = ShopTables(spark, base_dir)
    end = t.store_purchases.agg(F.unix_micros(F.max("bought_ts"))).first()[0]
    categories = t.catalog_products.select("product_id", clean_category("category").alias("category"))
    bought = (t.store_purchases.filter("customer_id is not null").select("customer_id", "product_id", F.unix_micros("bought_ts").alias("at"))
              .distinct())
    again = F.lead("at").over(Window.partitionBy("customer_id", "product_id").orderBy("at"))
    waited = bought.withColumn("again", again).select(
        "product_id", F.floor((F.coalesce("again", F.lit(end)) - F.col("at")) / F.lit(MICROS_PER_DAY)).alias("days"),
        F.col("again").isNotNull().alias("ended"))
    return survival(waited.join(categories, "product_id"), "category")


def store_purchase_sequences(spark: SparkSession, base_dir: str, least: int = 10, share: int = 5000) -> DataFrame:
    """Products that many customers buy one after another, as sequences of any length.

    A sequence needs ``least`` customers and one in ``share`` of them all.
    """
    bought = (ShopTables(spark, base_dir).store_purchases.filter("customer_id is not null")
              .select("customer_id", "product_id", F.unix_micros("bought_ts").alias("at")))
    customers = bought.select("customer_id").distinct().count()
    found = frequent_sequences(bought, "customer_id", "product_id", "at", max(least, -(-customers // share)))
    return found.select("sequence", F.col("owners").alias("customers"))


def store_taste_groups(spark: SparkSession, base_dir: str, least: int = 5) -> DataFrame:
    """Groups of products that the same customers buy, found from purchases alone.

    Products are linked when at least ``least`` customers bought both; products
    without a link have no row.
    """
    bought = ShopTables(spark, base_dir).store_purchases.filter("customer_id is not null").select("customer_id", "product_id").distinct()
    groups = communities(common_owners(bought, "customer_id", "product_id", least).checkpoint())
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("product_id"), "group_id", "group_size")
