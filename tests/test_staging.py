import uuid

from lakeside.plans import sales
from lakeside.sources.staging import StagedShopTables, stage_order_tables
from lakeside.sources.tables import ShopTables


def test_bucketed_order_tables_join_without_shuffles(spark, sf001, scratch):
    db = f"stage_{uuid.uuid4().hex[:8]}"
    stage_order_tables(spark, sf001, db, f"{scratch}/stage", buckets=8)
    staged = StagedShopTables(spark, sf001, db)
    per_order = sales.revenue_per_order(staged.order_lines).join(staged.shop_orders, "order_id")
    # As with large tables: no broadcast, so the join must be a sort-merge join.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        plan = per_order._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    plain = sales.revenue_per_order(ShopTables(spark, sf001).order_lines).join(
        ShopTables(spark, sf001).shop_orders, "order_id")
    assert sorted(map(tuple, per_order.collect())) == sorted(map(tuple, plain.collect()))


def test_region_revenue_from_bucketed_tables_matches(spark, sf001, scratch):
    db = f"stage_{uuid.uuid4().hex[:8]}"
    stage_order_tables(spark, sf001, db, f"{scratch}/stage", buckets=8)
    got = sales.regional_order_revenue(StagedShopTables(spark, sf001, db))
    want = sales.regional_order_revenue(ShopTables(spark, sf001))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
