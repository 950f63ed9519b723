import pytest

from lakeside.operators.versions import Versions
from lakeside.plans import reference_sql, warehouse
from lakeside.sources.tables import ShopTables

from .compare import assert_same_rows


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_facts_match_reference_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    assert assert_same_rows(warehouse.sales_warehouse_load(spark, folder), reference_sql("sales_warehouse_load"), folder)


def test_every_fact_joins_once_and_every_line_is_somewhere(spark, odd, scratch):
    t = ShopTables(spark, odd)
    parts = {name: spark.read.parquet(folder) for name, folder in warehouse.load_sales_warehouse(t, scratch).current().items()}
    sales = parts["sales"]
    for table, key in (("customers", "customer_key"), ("products", "product_key"), ("dates", "order_date")):
        assert parts[table].groupBy(key).count().filter("count > 1").isEmpty()
        assert sales.join(parts[table], key).count() == sales.count()
        if table != "dates":
            assert parts[table].filter(f"{key} = -1").count() == 1
    lines = t.order_lines.distinct()
    assert parts["unknown_orders"].count() > 0
    assert sales.select(lines.columns).unionByName(parts["unknown_orders"].select(lines.columns)).exceptAll(lines).isEmpty()
    assert sales.count() + parts["unknown_orders"].count() == lines.count()


def test_a_load_that_dies_leaves_the_tables_of_the_last_one(spark, sf0001, odd, scratch, monkeypatch):
    warehouse.load_sales_warehouse(ShopTables(spark, sf0001), scratch)
    before = Versions(spark, scratch).current()
    rows = {name: spark.read.parquet(folder).count() for name, folder in before.items()}

    def die(*_):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "sales_lines", die)  # the dimensions are written by then
        with pytest.raises(RuntimeError):
            warehouse.load_sales_warehouse(ShopTables(spark, odd), scratch)
    assert Versions(spark, scratch).current() == before
    warehouse.load_sales_warehouse(ShopTables(spark, odd), scratch)
    after = Versions(spark, scratch).current()
    assert set(after) == set(before) and not set(after.values()) & set(before.values())
    assert {name: spark.read.parquet(folder).count() for name, folder in before.items()} == rows
