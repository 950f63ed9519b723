"""Sales jobs: revenue by region and time, customer value and ranking.

Line revenue is summed per order first.  That partial aggregate is already
partitioned by ``order_id``, so the join to the orders needs no second shuffle
of the lines, and every later join works on one row per order or per
customer instead of one per line.  Hot customers are harmless: all grouping
uses partial (map-side) aggregation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.functions.money import REVENUE_TYPE, exact_sum, line_revenue
from lakeside.functions.text import clean_category, clean_label, trim_ws
from lakeside.functions.time import utc_month_start, utc_year
from lakeside.operators.ranking import global_position, quintile_score, top_k, top_k_per_group
from lakeside.sources.tables import ShopTables


def revenue_per_order(lines: DataFrame) -> DataFrame:
    """(order_id, line_count, revenue) over every stored line of an order."""
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 exact_sum(line_revenue()).alias("revenue")))


def regional_order_revenue(t: ShopTables) -> DataFrame:
    """Per counted order: region_name, order_ts, line_count and revenue.

    A line counts when its order names a customer whose country is known.
    """
    orders = t.shop_orders.select("order_id", "customer_id", "order_ts")
    customers = t.shop_customers.select("customer_id", "country_id")
    countries = t.country_codes.select("country_id", "region_name")
    return (revenue_per_order(t.order_lines)
            .join(orders, "order_id")
            .join(customers, "customer_id")
            .join(countries, "country_id")
            .select("region_name", "order_ts", "line_count", "revenue"))


def revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net line revenue and line count per customer region and order year."""
    t = ShopTables(spark, base_dir)
    return (regional_order_revenue(t)
            .groupBy("region_name", utc_year("order_ts").alias("order_year"))
            .agg(F.sum("line_count").cast("bigint").alias("line_count"),
                 exact_sum("revenue").alias("revenue")))


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """revenue_by_region_year plus one subtotal per region and a grand total.

    The rollup runs over the (region, year) summary, a few rows, not over the
    lines.
    """
    base = revenue_by_region_year(spark, base_dir)
    rolled = (base.rollup("region_name", "order_year")
              .agg(F.sum("line_count").cast("bigint").alias("line_count"),
                   exact_sum("revenue").alias("revenue"),
                   F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("grouping_level"), "region_name",
                         "order_year", "line_count", "revenue")


def running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per region with running total and month-over-month change."""
    t = ShopTables(spark, base_dir)
    monthly = (regional_order_revenue(t)
               .groupBy("region_name", utc_month_start("order_ts").alias("month"))
               .agg(exact_sum("revenue").alias("revenue")))
    w = Window.partitionBy("region_name").orderBy("month")
    return monthly.select(
        "region_name", "month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast(REVENUE_TYPE).alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast(REVENUE_TYPE)
        .alias("change_from_previous"))


def customer_revenue(t: ShopTables) -> DataFrame:
    """(customer_id, revenue) over lines whose order has a customer_id."""
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (revenue_per_order(t.order_lines).join(orders, "order_id")
            .groupBy("customer_id").agg(exact_sum("revenue").alias("revenue")))


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest net line revenue."""
    t = ShopTables(spark, base_dir)
    best = top_k(customer_revenue(t), [F.desc("revenue"), F.asc("customer_id")], k)
    names = t.shop_customers.select("customer_id", "customer_name")
    return (best.join(names, "customer_id", "left")
            .select(F.col("rank").cast("int"), "customer_id", "customer_name", "revenue"))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: order count, first and last order time, net revenue."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull())
    per_order = orders.select("order_id", "customer_id", "order_ts").join(
        revenue_per_order(t.order_lines).select("order_id", "revenue"), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        exact_sum("revenue").alias("revenue"))
    return (t.shop_customers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    "first_order_ts", "last_order_ts",
                    F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))


# Recency is measured up to 2025-01-01 00:00 UTC.
RFM_REFERENCE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def rfm_scores(spark: SparkSession, base_dir: str,
               reference_time: datetime = RFM_REFERENCE_TIME) -> DataFrame:
    """Recency, frequency and monetary quintile scores per ordering customer.

    Scores come from exact positions in a total order (measure, customer_id),
    computed with a distributed sort rather than a single-partition window.
    """
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull())
    per_order = orders.select("order_id", "customer_id", "order_ts").join(
        revenue_per_order(t.order_lines).select("order_id", "revenue"), "order_id", "left")
    ref_micros = F.lit(int(reference_time.timestamp()) * 1_000_000)
    base = (per_order.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(exact_sum("revenue"), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("monetary"))
        .withColumn("recency_days",
                    F.floor((ref_micros - F.unix_micros("last_ts")) / F.lit(86_400_000_000))
                    .cast("int"))
        .drop("last_ts"))
    base = base.checkpoint(eager=True)
    n = base.count()
    scored = base
    for measure, score, ascending in (("recency_days", "r_score", False),
                                      ("frequency", "f_score", True),
                                      ("monetary", "m_score", True)):
        key = F.asc(measure) if ascending else F.desc(measure)
        scored = global_position(scored, [key, F.asc("customer_id")], "__pos")
        scored = scored.withColumn(score, quintile_score(F.col("__pos"), F.lit(n))).drop("__pos")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def product_revenue(t: ShopTables) -> DataFrame:
    """(product_id, revenue) over lines with a non-null product_id."""
    return (t.order_lines.filter(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(exact_sum(line_revenue()).alias("revenue")))


def top_products_per_category(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k products with the highest net line revenue in each cleaned category."""
    t = ShopTables(spark, base_dir)
    products = t.catalog_products.select("product_id", "product_name",
                                         clean_category("category").alias("category"))
    ranked = top_k_per_group(product_revenue(t).join(products, "product_id"), ["category"],
                             [F.desc("revenue"), F.asc("product_id")], k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "revenue")


def brand_revenue_by_year(spark: SparkSession, base_dir: str,
                          years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Net line revenue per trimmed brand with one column per order year."""
    t = ShopTables(spark, base_dir)
    per_order_product = (t.lines_by_order.filter(F.col("product_id").isNotNull())
                         .groupBy("order_id", "product_id")
                         .agg(exact_sum(line_revenue()).alias("revenue")))
    orders = t.shop_orders.select("order_id", utc_year("order_ts").alias("year"))
    per_product_year = (per_order_product.join(orders, "order_id")
                        .groupBy("product_id", "year").agg(exact_sum("revenue").alias("revenue")))
    products = t.catalog_products.select("product_id", trim_ws("brand").alias("brand"))
    joined = per_product_year.join(products, "product_id")
    cols = [F.coalesce(exact_sum(F.when(F.col("year") == y, F.col("revenue"))),
                       F.lit(0).cast(REVENUE_TYPE)).alias(f"revenue_{y}") for y in years]
    return joined.groupBy("brand").agg(*cols)


def order_total_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored total_amount differs from the sum of their lines."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.filter(F.col("total_amount").isNotNull()).select("order_id", "total_amount")
    sums = revenue_per_order(t.order_lines).select("order_id", F.col("revenue").alias("line_sum"))
    joined = orders.join(sums, "order_id", "left").withColumn(
        "line_sum", F.coalesce("line_sum", F.lit(0)).cast(REVENUE_TYPE))
    return (joined.withColumn("difference", (F.col("total_amount") - F.col("line_sum")).cast(REVENUE_TYPE))
            .filter(F.col("difference") != 0)
            .select("order_id", "total_amount", "line_sum", "difference"))


def orders_by_status_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and stored amount per cleaned status and UTC order month."""
    t = ShopTables(spark, base_dir)
    return (t.shop_orders.groupBy(clean_label("status").alias("status"),
                                  utc_month_start("order_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("amount_sum")))


def currency_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and amount per currency code, case variants merged."""
    t = ShopTables(spark, base_dir)
    return (t.shop_orders.groupBy(F.upper(trim_ws("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("amount_sum"),
                 F.count_if(F.col("total_amount").isNull()).alias("null_amounts")))


def shipping_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month: line count, shipped lines, mean delay in hours, early lines."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.select("order_id", "order_ts")
    lines = t.order_lines.select("order_id", "ship_ts").join(orders, "order_id")
    delay_hours = (F.unix_micros("ship_ts") - F.unix_micros("order_ts")) / F.lit(3_600_000_000.0)
    return (lines.groupBy(utc_month_start("order_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count("ship_ts").alias("shipped_lines"),
                 F.avg(delay_hours).alias("avg_delay_hours"),
                 F.count_if(F.col("ship_ts") < F.col("order_ts")).alias("early_lines")))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per first-order month, and how many order again each later month."""
    t = ShopTables(spark, base_dir)
    active = (t.shop_orders.filter(F.col("customer_id").isNotNull())
              .select("customer_id", utc_month_start("order_ts").alias("month"))
              .distinct())
    w = Window.partitionBy("customer_id")
    # One row per (customer, active month): a customer has at most one row per
    # month, so this window is bounded by the calendar, not by order volume.
    with_cohort = active.withColumn("cohort_month", F.min("month").over(w))
    with_cohort = with_cohort.withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = (with_cohort.groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Every member is active in its first month, so the month-0 count is the
    # cohort size; reading it from the small count table saves two shuffles.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers")


def unmatched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that have no order lines at all."""
    t = ShopTables(spark, base_dir)
    # Distinct ids first: the anti join then shuffles one row per order, not per line.
    return t.shop_orders.join(t.order_lines.select("order_id").distinct(), "order_id", "left_anti")


def customers_without_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids that placed orders but never wrote a review."""
    t = ShopTables(spark, base_dir)
    buyers = t.shop_orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    reviewers = t.review_texts.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return buyers.join(reviewers, "customer_id", "left_anti")


def customers_active_everywhere(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known customers present in orders, app events and reviews alike."""
    t = ShopTables(spark, base_dir)
    buyers = t.shop_orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    # Each side is reduced to distinct ids (combined map-side) before the semi
    # joins, so a user holding a large share of the events is one row.
    users = t.app_events.select(F.col("user_id").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()).distinct()
    reviewers = t.review_texts.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    known = t.shop_customers.select("customer_id")
    return (buyers.join(users, "customer_id", "left_semi")
            .join(reviewers, "customer_id", "left_semi")
            .join(known, "customer_id", "left_semi"))


LINE_STRUCT_FIELDS = ("line_no", "product_id", "quantity", "unit_price", "discount", "ship_ts")


def order_documents_frame(t: ShopTables) -> DataFrame:
    """One row per order with its lines as a sorted array of structs."""
    lines = (t.order_lines.groupBy("order_id")
             .agg(F.sort_array(F.collect_list(F.struct(*LINE_STRUCT_FIELDS))).alias("lines")))
    line_type = lines.schema["lines"].dataType
    orders = t.shop_orders.select("order_id", "customer_id", "order_ts",
                                  clean_label("status").alias("status"))
    return (orders.join(lines, "order_id", "left")
            .withColumn("lines", F.coalesce("lines", F.array().cast(line_type))))


def order_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nested order records written as JSON lines and read back.

    A group holds the lines of one order, so ``collect_list`` stays small.
    """
    from lakeside.session import new_work_dir
    from lakeside.sources.files import read_json_lines, write_json_lines

    docs = order_documents_frame(ShopTables(spark, base_dir))
    out = out_dir or new_work_dir(spark, "order_documents")
    write_json_lines(docs, out)
    return read_json_lines(spark, out, docs.schema)


def verified_buyer_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of reviews per language written by a buyer of the reviewed product."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    bought = (t.lines_by_order.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
              .select("order_id", "product_id").distinct()
              .join(orders, "order_id")
              .select("customer_id", "product_id").distinct()
              .withColumn("verified", F.lit(True)))
    reviews = t.review_texts.select(clean_label("lang").alias("lang"), "customer_id", "product_id")
    flagged = reviews.join(bought, ["customer_id", "product_id"], "left")
    return (flagged.groupBy("lang")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("verified").alias("verified"))
            .withColumn("share", F.col("verified") / F.col("reviews")))


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count and net line revenue per cleaned product category and UTC order month.

    A line counts when its order and its product both exist.  Lines are summed
    per (order, product) first, then per (product, month), so each join works
    on partial sums rather than on lines.
    """
    t = ShopTables(spark, base_dir)
    per_order_product = (t.lines_by_order.filter(F.col("product_id").isNotNull())
                         .groupBy("order_id", "product_id")
                         .agg(F.count(F.lit(1)).alias("line_count"), exact_sum(line_revenue()).alias("revenue")))
    orders = t.shop_orders.select("order_id", utc_month_start("order_ts").alias("month"))
    per_product_month = (per_order_product.join(orders, "order_id")
                         .groupBy("product_id", "month")
                         .agg(F.sum("line_count").alias("line_count"), exact_sum("revenue").alias("revenue")))
    products = t.catalog_products.select("product_id", clean_category("category").alias("category"))
    return (per_product_month.join(products, "product_id")
            .groupBy("category", "month")
            .agg(F.sum("line_count").cast("bigint").alias("line_count"), exact_sum("revenue").alias("revenue")))


SLA_DAYS = (2, 5, 10)


def shipping_sla_by_month(spark: SparkSession, base_dir: str, days: tuple[int, ...] = SLA_DAYS) -> DataFrame:
    """Per UTC order month: lines shipped on or after the order and the share
    shipped within 2, 5 and 10 days; lines shipped before their order are
    counted apart.  Lines whose order does not exist are left out."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.select("order_id", "order_ts")
    lines = (t.order_lines.filter(F.col("ship_ts").isNotNull()).select("order_id", "ship_ts")
             .join(orders, "order_id"))
    delay = F.unix_micros("ship_ts") - F.unix_micros("order_ts")
    on_time = [F.count_if((F.col("__d") >= 0) & (F.col("__d") <= d * 86_400_000_000)).alias(f"within_{d}_days")
               for d in days]
    summary = (lines.withColumn("__d", delay)
               .groupBy(utc_month_start("order_ts").alias("month"))
               .agg(F.count_if(F.col("__d") >= 0).alias("shipped_lines"),
                    F.count_if(F.col("__d") < 0).alias("early_lines"), *on_time))
    shares = [(F.col(f"within_{d}_days") / F.col("shipped_lines")).alias(f"share_{d}_days") for d in days]
    return summary.select("*", *shares)


def product_return_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: units sold, units returned (negative quantities) and the
    return rate, over lines whose order exists."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.select("order_id")
    lines = (t.order_lines.filter(F.col("product_id").isNotNull())
             .select("order_id", "product_id", "quantity").join(orders, "order_id"))
    per_product = lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("units_sold"),
        F.coalesce(-F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("units_returned"))
    rate = F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold"))
    return per_product.withColumn("return_rate", rate)
