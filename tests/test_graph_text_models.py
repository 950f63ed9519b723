import itertools
import re

import numpy as np
import pytest

from lakeside.plans import graph, models, reference_sql, reviews

from .compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", ["copurchase_pairs", "product_components", "copurchase_lift"])
def test_graph_jobs_match_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(graph, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", ["copurchase_pairs", "product_components", "copurchase_lift"])
def test_graph_jobs_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(graph, name)(spark, odd), reference_sql(name), odd)


def test_pagerank_solves_the_rank_equation(spark, sf001):
    got = {r.product_id: r.rank_score for r in graph.copurchase_product_rank(spark, sf001).collect()}
    _, pairs = duckdb_rows(reference_sql("copurchase_pairs"), sf001)
    nodes = sorted({p for a, b, _ in pairs for p in (a, b)})
    assert sorted(got) == nodes
    ix = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        w[ix[a], ix[b]] += c
        w[ix[b], ix[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    for node, i in ix.items():
        assert abs(got[node] - want[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def _shingles(body: str) -> set:
    ws = [w.lower() for w in re.findall(r"[^\W_]+", body)]
    if len(ws) < 5:
        return {" ".join(ws)}
    return {" ".join(ws[i:i + 5]) for i in range(len(ws) - 4)}


def test_near_duplicates_against_all_pairs(spark, sf001):
    got = {(r.review_a, r.review_b): r.similarity for r in reviews.near_duplicate_reviews(spark, sf001).collect()}
    _, rows = duckdb_rows("SELECT review_id, body FROM review_texts WHERE body IS NOT NULL", sf001)
    sets = {rid: _shingles(body) for rid, body in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= 0.9:
            assert (a, b) in got
        if (a, b) in got:
            assert sim >= 0.7
            assert abs(got[(a, b)] - sim) < 1e-12


def test_near_duplicates_find_edited_copies(spark, scratch):
    # Made-up review bodies for the test: one text, an edited copy and an unrelated text.
    base = " ".join(f"word{i}" for i in range(200))
    edited = base.replace("word100", "changed")
    other = " ".join(f"other{i}" for i in range(200))
    rows = [(1, 10, 20, "en", 5, None, base), (2, 11, 21, "en", 4, None, edited),
            (3, 12, 22, "en", 3, None, other), (4, 13, 23, "en", 3, None, base),
            (5, 14, 24, "en", None, None, None)]
    schema = ("review_id long, product_id long, customer_id long, lang string, rating int, "
              "created_ts timestamp, body string")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/review_texts.parquet")
    got = {(r.review_a, r.review_b): r.similarity for r in reviews.near_duplicate_reviews(spark, scratch).collect()}
    assert set(got) == {(1, 2), (1, 4), (2, 4)}
    assert got[(1, 4)] == 1.0
    assert abs(got[(1, 2)] - 191 / 201) < 1e-12


def test_language_detection_accuracy(spark, sf001):
    rows = models.review_language_detect(spark, sf001).collect()
    known = [r for r in rows if r.known_lang is not None]
    assert known
    assert all(r.predicted_lang in ("en", "de", "fr", "es") for r in rows)
    assert sum(r.known_lang == r.predicted_lang for r in known) >= 0.95 * len(known)
    _, expected = duckdb_rows("SELECT count(*) FROM review_texts WHERE body IS NOT NULL AND "
                              "(lang IS NULL OR review_id % 5 = 0)", sf001)
    assert len(rows) == expected[0][0]


def test_rating_classifier_scores_every_held_out_review(spark, sf001):
    rows = models.review_rating_classifier(spark, sf001).collect()
    _, expected = duckdb_rows("SELECT count(*) FROM review_texts WHERE body IS NOT NULL AND "
                              "rating IS NOT NULL AND review_id % 5 = 0", sf001)
    assert len(rows) == expected[0][0]
    assert all(0.0 <= r.score <= 1.0 and r.predicted == (r.score > 0.5) for r in rows)


def test_kmeans_segments_cover_every_customer(spark, sf001):
    seg = models.customer_kmeans_segments(spark, sf001, k=4)
    _, expected = duckdb_rows("SELECT count(*) FROM shop_customers", sf001)
    rows = seg.collect()
    assert len(rows) == expected[0][0]
    assert {r.segment for r in rows} <= {0, 1, 2, 3}


def test_recommendations_top_five_per_buyer(spark, sf001):
    recs = models.product_recommendations(spark, sf001).collect()
    per_customer = {}
    for r in recs:
        per_customer.setdefault(r.customer_id, []).append(r)
    assert all(sorted(x.rank for x in v) == list(range(1, len(v) + 1)) and len(v) <= 5
               for v in per_customer.values())
    for v in per_customer.values():
        scores = [x.score for x in sorted(v, key=lambda x: x.rank)]
        assert scores == sorted(scores, reverse=True)


def test_kmeans_segments_are_tighter_than_random_groups(spark, sf001):
    import math
    import random

    rows = models.customer_kmeans_segments(spark, sf001, k=5).collect()
    cols = list(models.FEATURE_COLUMNS)
    pts = [[math.copysign(math.log1p(abs(getattr(r, c))), getattr(r, c)) for c in cols] for r in rows]
    means = [sum(p[i] for p in pts) / len(pts) for i in range(len(cols))]
    sds = [max(1e-12, math.sqrt(sum((p[i] - means[i]) ** 2 for p in pts) / len(pts))) for i in range(len(cols))]
    z = [[(p[i] - means[i]) / sds[i] for i in range(len(cols))] for p in pts]

    def spread(labels):
        total = 0.0
        for lab in set(labels):
            members = [v for v, g in zip(z, labels) if g == lab]
            centre = [sum(m[i] for m in members) / len(members) for i in range(len(cols))]
            total += sum(sum((m[i] - centre[i]) ** 2 for i in range(len(cols))) for m in members)
        return total

    random.seed(3)
    shuffled = [r.segment for r in rows]
    random.shuffle(shuffled)
    assert spread([r.segment for r in rows]) < 0.6 * spread(shuffled)


def test_recommendations_are_new_to_the_customer(spark, sf001):
    recs = models.product_recommendations(spark, sf001).collect()
    _, bought = duckdb_rows(
        "SELECT DISTINCT o.customer_id, l.product_id FROM order_lines l JOIN shop_orders o "
        "ON l.order_id = o.order_id WHERE l.quantity > 0 AND l.product_id IS NOT NULL "
        "AND o.customer_id IS NOT NULL", sf001)
    products = {p for _, p in bought}
    unsold = {}
    for c, p in bought:
        unsold.setdefault(c, set(products)).discard(p)
    found = {}
    for r in recs:
        found.setdefault(r.customer_id, set()).add(r.product_id)
    assert all(found.get(c, set()) <= free and len(found.get(c, ())) == min(5, len(free)) for c, free in unsold.items())


def test_recommendations_follow_the_tastes_of_similar_customers(spark):
    import random

    # Made-up purchases: even customers buy products 0 to 19, odd ones 20 to 39; each has a third of them.
    rng = random.Random(3)
    rows = [(c, p + 20 * (c % 2), 1.0) for c in range(80) for p in rng.sample(range(20), 7)]
    rows += [(1000, p, 1.0) for p in range(40)]  # owns everything
    recs = models.recommend(spark.createDataFrame(rows, "customer_id long, product_id long, units float")).collect()
    assert {r.customer_id for r in recs} == set(range(80)) and len(recs) == 400
    assert sum(r.product_id // 20 == r.customer_id % 2 for r in recs) >= 380
