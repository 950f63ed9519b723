import pytest
from pyspark.sql import functions as F

from lakeside.plans import quality, reference_sql
from lakeside.operators.keyed import KeyedTable
from lakeside.sources.tables import ORDER_LINES

from .compare import assert_same_rows

QUALITY_JOBS = [
    "profile_columns", "duplicate_keys", "dedup_order_lines", "quarantine_bad_lines",
    "ingest_orders_validated", "validation_report", "referential_integrity_check",
    "conform_products", "customer_dimension", "upsert_order_lines",
]


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(quality, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(quality, name)(spark, odd), reference_sql(name), odd)


def test_upsert_rerun_leaves_table_unchanged(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    table = KeyedTable(spark, f"{scratch}/lines", ORDER_LINES, ["order_id", "line_no"], buckets=4)
    prefer = [F.col("quantity"), F.col("unit_price")]
    first = sorted(map(tuple, table.merge(lines, prefer).collect()), key=str)
    second = sorted(map(tuple, table.merge(lines, prefer).collect()), key=str)
    assert first == second
    keys = lines.select("order_id", "line_no").distinct().count()
    assert len(first) == keys


def test_upsert_replaces_only_given_keys(spark, scratch):
    rows = [(1, 1, 10, 1, 2.0), (1, 2, 11, 1, 3.0), (2, 1, 12, 5, 4.0)]
    schema = "order_id long, line_no int, product_id long, quantity int, price double"
    table = KeyedTable(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema,
                       ["order_id", "line_no"], buckets=2)
    table.merge(spark.createDataFrame(rows, schema), [F.col("quantity")])
    out = table.merge(spark.createDataFrame([(1, 2, 11, 9, 3.5), (3, 1, 13, 1, 1.0)], schema),
                      [F.col("quantity")])
    got = {(r.order_id, r.line_no): r.quantity for r in out.collect()}
    assert got == {(1, 1): 1, (1, 2): 9, (2, 1): 5, (3, 1): 1}


def test_keyed_table_refuses_a_folder_it_did_not_create(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/other")
    schema = spark.createDataFrame([], "order_id long, line_no int, quantity int").schema
    table = KeyedTable(spark, f"{scratch}/other", schema, ["order_id", "line_no"], buckets=2)
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([(1, 1, 1)], schema), [F.col("quantity")])
    assert spark.read.parquet(f"{scratch}/other").count() == 3
