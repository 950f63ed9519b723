"""Data-quality jobs: profiles, duplicates, validation, quarantine, integrity
checks and conformed dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.json import is_json_object
from lakeside.functions.text import clean_category, clean_label, trim_ws
from lakeside.operators import profile
from lakeside.operators.keyed import KeyedTable
from lakeside.operators.tables import write_and_read
from lakeside.session import new_work_dir
from lakeside.sources.tables import ORDER_LINES, ShopTables

LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, null and exact distinct counts for each column of shop_orders."""
    return profile.profile_columns(ShopTables(spark, base_dir).shop_orders)


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order_id, line_no) keys held by several rows, with their version count."""
    lines = ShopTables(spark, base_dir).order_lines.filter(
        F.col("order_id").isNotNull() & F.col("line_no").isNotNull())
    # One exchange on the key serves both groupings.
    versions = lines.repartition("order_id", "line_no").groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("order_id", "line_no")
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("row_count") >= 2))


def dedup_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with exact copies removed; differing versions all kept."""
    return ShopTables(spark, base_dir).order_lines.distinct()


def upsert_order_lines(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge order_lines into a table keyed by (order_id, line_no).

    Versions of a key are not ordered by the data; the merge keeps the one
    with the greatest (quantity, unit_price), a whole stored row.
    """
    lines = ShopTables(spark, base_dir).order_lines
    table = KeyedTable(spark, table_dir or new_work_dir(spark, "order_lines_current"),
                       ORDER_LINES, ["order_id", "line_no"])
    prefer = [F.col(c) for c in ("quantity", "unit_price", "product_id", "discount", "ship_ts")]
    return table.merge(lines, prefer)


LINE_RULES = ("orphan_order", "missing_product", "unknown_product", "zero_quantity",
              "ship_before_order")


def checked_lines(t: ShopTables) -> DataFrame:
    """order_lines with ``reason``: the first rule a line breaks, or null."""
    orders = t.shop_orders.select("order_id", "order_ts", F.lit(True).alias("__order"))
    products = t.catalog_products.select("product_id", F.lit(True).alias("__product"))
    j = t.order_lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("__order").isNull(), "orphan_order")
              .when(F.col("product_id").isNull(), "missing_product")
              .when(F.col("__product").isNull(), "unknown_product")
              .when(F.col("quantity") == 0, "zero_quantity")
              .when(F.col("ship_ts") < F.col("order_ts"), "ship_before_order"))
    return j.select(*LINE_COLUMNS, reason.alias("reason"))


def quarantine_bad_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines failing validation, each with the first rule it breaks.

    Writes the quarantined rows and the clean lines to two tables and returns
    the quarantine table.
    """
    out = out_dir or new_work_dir(spark, "order_lines_checked")
    checked = checked_lines(ShopTables(spark, base_dir)).checkpoint(eager=True)
    write_and_read(checked.filter(F.col("reason").isNull()).drop("reason"), f"{out}/clean_lines")
    return write_and_read(checked.filter(F.col("reason").isNotNull()), f"{out}/quarantine")


ORDER_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "returned")


def checked_orders(t: ShopTables) -> DataFrame:
    """shop_orders with cleaned status, upper-case currency and ``reason``."""
    known = t.shop_customers.select("customer_id", F.lit(True).alias("__known"))
    j = t.shop_orders.join(known, "customer_id", "left")
    status = clean_label("status")
    reason = (F.when(F.col("customer_id").isNull(), "missing_customer")
              .when(F.col("__known").isNull(), "unknown_customer")
              .when(~F.coalesce(status.isin(*ORDER_STATUSES), F.lit(False)), "bad_status")
              .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), "bad_amount"))
    return j.select("order_id", "customer_id", "order_ts", status.alias("status"),
                    F.upper("currency").alias("currency"), "total_amount", "note",
                    reason.alias("reason"))


def ingest_orders_validated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid shop_orders rows, cleaned; invalid rows go to a quarantine table."""
    out = out_dir or new_work_dir(spark, "orders_ingest")
    checked = checked_orders(ShopTables(spark, base_dir)).checkpoint(eager=True)
    write_and_read(checked.filter(F.col("reason").isNotNull()).select("order_id", "reason"),
                   f"{out}/quarantine")
    return write_and_read(checked.filter(F.col("reason").isNull()).drop("reason"), f"{out}/orders")


def _rule_rows(df: DataFrame, table: str, rules: dict) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(cond).alias(f"__r{i}") for i, cond in enumerate(rules.values())]
    entries = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule_name"),
                 F.col(f"__r{i}").alias("bad_rows"), F.col("__rows").alias("row_count"))
        for i, name in enumerate(rules)])
    return df.agg(*aggs).select(F.inline(entries))


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows of each shop table break each named rule."""
    t = ShopTables(spark, base_dir)
    parts = [
        _rule_rows(t.shop_orders, "shop_orders", {
            "null_customer": F.col("customer_id").isNull(),
            "null_amount": F.col("total_amount").isNull()}),
        _rule_rows(t.order_lines, "order_lines", {
            "nonpositive_quantity": F.col("quantity") <= 0,
            "null_ship": F.col("ship_ts").isNull()}),
        _rule_rows(t.app_events, "app_events", {
            "null_user": F.col("user_id").isNull(),
            "bad_props": ~is_json_object("props")}),
        _rule_rows(t.review_texts, "review_texts", {
            "null_rating": F.col("rating").isNull(),
            "null_body": F.col("body").isNull()}),
        _rule_rows(t.catalog_products, "catalog_products", {
            "null_price": F.col("list_price").isNull()}),
        _rule_rows(t.shop_customers, "shop_customers", {
            "null_country": F.col("country_id").isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts)


def dangling_references(source: DataFrame, column: str, target: DataFrame, key: str,
                        name: str) -> DataFrame:
    """One row: null references and references naming no target row.

    References are counted per distinct value first, so a value held by a
    third of the rows is one row in the join.
    """
    per_value = source.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = target.select(F.col(key).alias("ref"), F.lit(True).alias("__found")).distinct()
    j = per_value.join(keys, "ref", "left")
    dangling = F.col("ref").isNotNull() & F.col("__found").isNull()
    return j.agg(
        F.lit(name).alias("source"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count_if(dangling).alias("dangling_values"))


def referential_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per foreign-key link: null references, dangling rows and dangling values."""
    t = ShopTables(spark, base_dir)
    links = [
        (t.shop_orders, "customer_id", t.shop_customers, "customer_id", "shop_orders.customer_id"),
        (t.app_events, "user_id", t.shop_customers, "customer_id", "app_events.user_id"),
        (t.review_texts, "customer_id", t.shop_customers, "customer_id", "review_texts.customer_id"),
        (t.order_lines, "order_id", t.shop_orders, "order_id", "order_lines.order_id"),
        (t.order_lines, "product_id", t.catalog_products, "product_id", "order_lines.product_id"),
        (t.review_texts, "product_id", t.catalog_products, "product_id", "review_texts.product_id"),
        (t.shop_customers, "country_id", t.country_codes, "country_id", "shop_customers.country_id"),
    ]
    return reduce(DataFrame.unionByName, [dangling_references(*link) for link in links])


def conform_products_frame(t: ShopTables) -> DataFrame:
    return t.catalog_products.select(
        "product_id", "product_name", trim_ws("brand").alias("brand"),
        clean_category("category").alias("category"), "list_price",
        F.col("list_price").isNotNull().alias("has_price"))


def conform_products(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product dimension with cleaned category and brand, written as a table."""
    dim = conform_products_frame(ShopTables(spark, base_dir))
    return write_and_read(dim, out_dir or new_work_dir(spark, "product_dimension"))


def customer_dimension_frame(t: ShopTables) -> DataFrame:
    countries = t.country_codes.select("country_id", "iso_code", "country_name", "region_name")
    return (t.shop_customers.join(countries, "country_id", "left")
            .select("customer_id", "customer_name", clean_label("segment").alias("segment"),
                    "country_id", "iso_code", "country_name", "region_name", "signup_ts"))


def customer_dimension(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer dimension with country and region, written as a table."""
    dim = customer_dimension_frame(ShopTables(spark, base_dir))
    return write_and_read(dim, out_dir or new_work_dir(spark, "customer_dimension"))
