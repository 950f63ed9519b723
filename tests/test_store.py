import itertools
import random
from datetime import datetime, timedelta, timezone

import pytest

from lakeside.operators.communities import common_owners, communities
from lakeside.plans import reference_sql, store
from lakeside.sources.tables import CATALOG_PRODUCTS, STORE_PURCHASES

from .compare import assert_same_rows


def write_store(spark, folder, purchases, categories=None):
    """Made-up tables from (customer_id, product_id, day) and the products' categories."""
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    spark.createDataFrame([(i, c, p, start + timedelta(days=d)) for i, (c, p, d) in enumerate(purchases)],
                          STORE_PURCHASES).write.parquet(f"{folder}/store_purchases.parquet")
    spark.createDataFrame([(p, f"product {p}", None, c, None) for p, c in (categories or {}).items()],
                          CATALOG_PRODUCTS).write.parquet(f"{folder}/catalog_products.parquet")


@pytest.mark.parametrize("name", ["repurchase_survival"])
@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, base, name):
    folder = request.getfixturevalue(base)
    assert assert_same_rows(getattr(store, name)(spark, folder), reference_sql(name), folder)


def test_survival_of_a_worked_example(spark, scratch):
    bought = [(1, 10, 0), (1, 10, 5), (1, 10, 5), (1, 10, 15),  # waits of 5 and 10 days, then open for 5
              (2, 10, 10),  # open for 10 days
              (3, 11, 0), (3, 11, 5.5),  # 5 days; open for 14
              (3, 12, 0), (3, 12, 1), (None, 10, 1), (None, 10, 2), (4, 99, 20)]  # the last purchase ends the open ones
    write_store(spark, scratch, bought, {10: " Toys ", 11: "TOYS", 12: "garden  tools"})
    got = sorted((r.category, r.days, r.at_risk, r.repurchases, round(r.survival, 9)) for r in store.repurchase_survival(spark, scratch).collect())
    assert got == [("garden tools", 1, 2, 1, 0.5), ("toys", 5, 6, 2, round(4 / 6, 9)), ("toys", 10, 3, 1, round(4 / 6 * 2 / 3, 9))]


def supports(history, sequence):
    """Whether purchases [(day, product)] hold the products in order, each on a later day."""
    last = -1
    for product in sequence:
        last = min((day for day, p in history if p == product and day > last), default=None)
        if last is None:
            return False
    return True


def test_sequences_equal_brute_force(spark, scratch):
    rng = random.Random(8)
    bought = [(1, rng.randrange(6), day) for day in range(60)]  # one customer buys everything
    for customer in range(2, 60):
        habit = rng.choice([(0, 1, 2, 0), (3, 3, 4), (5, 1)])
        day = 0
        for product in habit + tuple(rng.choices(range(6), k=2)):
            bought.append((customer, product, day))
            day += rng.choice([0, 1, 1, 2])
    write_store(spark, scratch, bought + [(None, 0, 3), (None, 1, 4)])
    histories = {}
    for customer, product, day in bought:
        histories.setdefault(customer, []).append((day, product))
    want, longer = {}, [(p,) for p in range(6)]
    while longer:
        counts = {s: sum(supports(h, s) for h in histories.values()) for s in longer}
        frequent = [s for s in longer if counts[s] >= 10]
        want |= {s: counts[s] for s in frequent if len(s) > 1}
        longer = [(*s, p) for s in frequent for p in range(6)]
    got = {tuple(r.sequence): r.customers for r in store.store_purchase_sequences(spark, scratch).collect()}
    assert got == want and max(map(len, got)) >= 4


def modularity(links, group):
    weight = sum(links.values())
    inside, degree = {}, {}
    for (a, b), w in links.items():
        inside[group[a]] = inside.get(group[a], 0) + (w if group[a] == group[b] else 0)
        for node in (a, b):
            degree[group[node]] = degree.get(group[node], 0) + w
    return sum(inside.get(g, 0) / weight - (d / 2 / weight) ** 2 for g, d in degree.items())


def test_planted_tastes_are_found_again(spark, scratch):
    rng = random.Random(6)
    planted = {product: product // 9 for product in range(72)}
    bought = []
    for customer in range(2, 400):
        taste = rng.randrange(8)
        products = rng.sample([p for p in planted if planted[p] == taste], 5) + rng.sample(range(72), 1)
        bought += [(customer, p, rng.randrange(100)) for p in products for _ in range(rng.choice([1, 1, 3]))]
    bought += [(1, p, 0) for p in range(90)] + [(None, p, 0) for p in range(90)]  # no taste at all
    write_store(spark, scratch, bought)
    owned = {}
    for customer, product, _ in bought:
        if customer is not None:
            owned.setdefault(customer, set()).add(product)
    links = {}
    for products in owned.values():
        for pair in itertools.combinations(sorted(products), 2):
            links[pair] = links.get(pair, 0) + 1
    links = {pair: n for pair, n in links.items() if n >= 5}
    table = spark.createDataFrame([(c, p) for c, products in owned.items() for p in products], "c long, p long")
    assert {(r.a, r.b): r.w for r in common_owners(table, "c", "p", 5).collect()} == links

    rows = store.store_taste_groups(spark, scratch).collect()
    got = {r.product_id: r.group_id for r in rows}
    assert got == {p: 9 * taste for p, taste in planted.items()}
    assert {r.group_size for r in rows} == {9}
    best = modularity(links, got)
    for a, b in itertools.combinations(set(got.values()), 2):
        assert modularity(links, {p: a if g == b else g for p, g in got.items()}) < best


def test_groups_are_connected_and_single_links_are_groups(spark):
    links = spark.createDataFrame([(1, 2, 9), (2, 3, 9), (1, 3, 9), (7, 8, 5)], "a long, b long, w long")
    assert sorted(map(tuple, communities(links).collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]
