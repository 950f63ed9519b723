import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeside.operators.events import distinct_events
from lakeside.operators.graph import weighted_pagerank
from lakeside.operators.ranking import global_position, top_k_per_group
from lakeside.operators.sketches import heavy_hitters
from lakeside.operators.keyed import KeyedTable


def test_global_position_numbers_rows_in_order(spark):
    random.seed(5)
    rows = [(i, random.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    got = {r.id: r.position for r in global_position(df, [F.desc("v"), F.asc("id")], "position").collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(want)}


def test_heavy_hitters_with_one_key_holding_a_third(spark):
    random.seed(9)
    keys = [1] * 3000 + [2] * 150 + [3] * 80 + [random.randint(10, 5000) for _ in range(5770)]
    random.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 50, "user_id long").repartition(6)
    got = {r.user_id: r.est_count for r in heavy_hitters(df, "user_id", 0.01, 0.004).collect()}
    n = len(keys)
    counts = {k: keys.count(k) for k in set(keys)}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * n


def test_top_k_per_group_keeps_ties_ordered(spark):
    rows = [("a", i, float(i % 3)) for i in range(10)] + [("b", 1, 5.0)]
    df = spark.createDataFrame(rows, "g string, id long, score double")
    got = [(r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 3)
           .orderBy("g", "rank").collect()]
    assert got == [("a", 1, 2), ("a", 2, 5), ("a", 3, 8), ("b", 1, 1)]


def test_distinct_events_keeps_the_first_arrival(spark):
    from datetime import datetime

    # Made-up deliveries for the test: the later copy lost its user.
    rows = [(1, datetime(2024, 1, 1, 0, 5), 7, "view"), (1, datetime(2024, 1, 1, 0, 1), 8, "view"),
            (1, datetime(2024, 1, 1, 0, 9), None, "VIEW"), (2, datetime(2024, 1, 2), None, "click")]
    df = spark.createDataFrame(rows, "event_id long, received_at timestamp, user_id long, event_type string")
    got = sorted(tuple(r) for r in distinct_events(df).collect())
    assert got == [(1, datetime(2024, 1, 1, 0, 1), 8, "view"), (2, datetime(2024, 1, 2), None, "click")]


def test_heavy_hitters_keep_large_ids(spark):
    ids = [9007199254740993] * 6 + [9007199254740995] * 4
    rows = heavy_hitters(spark.createDataFrame([(i,) for i in ids], "id long"), "id", support=0.1, error=0.01).collect()
    assert sorted(map(tuple, rows)) == [(9007199254740993, 6), (9007199254740995, 4)]


def test_keyed_table_recovers_from_a_first_merge_that_died(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, f"{scratch}/table", schema, ["id"], buckets=4)
    rows = spark.createDataFrame([(1, 1), (2, 5)], schema)
    with pytest.raises(Exception, match="made to fail"):
        table.merge(rows.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("v"))), [F.col("v")])
    assert sorted(map(tuple, table.merge(rows, [F.col("v")]).collect())) == [(1, 1), (2, 5)]


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0)], "a long, b long, w double")
    with pytest.raises(RuntimeError, match="still change"):
        weighted_pagerank(edges, "a", "b", "w", max_iter=1)


def test_keyed_table_survives_a_merge_that_dies_before_it_is_published(spark, scratch, monkeypatch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, f"{scratch}/table", schema, ["id"], buckets=2)
    table.merge(spark.createDataFrame([(i, i) for i in range(20)], schema), [F.col("v")])
    change = spark.createDataFrame([(3, 99), (50, 1)], schema)

    def die(*_, **__):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patched:
        patched.setattr(table.parts.versions, "publish", die)
        with pytest.raises(RuntimeError):
            table.merge(change, [F.col("v")])
    assert sorted(map(tuple, table.read().collect())) == [(i, i) for i in range(20)]
    want = sorted({i: i for i in range(20)} | {3: 99, 50: 1})
    assert sorted(r.id for r in table.merge(change, [F.col("v")]).collect()) == want
    assert {r.id: r.v for r in table.read().collect()}[3] == 99
