"""Clusters, codes and fingerprints against brute force, on made-up rows with odd ones among them."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeside.llm import centroids, codes, fingerprints, lloyd

VECTOR_ROWS = "vec_id long, embedding array<double>, cluster string, error string"


def vector_table(spark, n=400, size=8):
    rng = random.Random(5)
    groups = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i * 3, [x + rng.gauss(0, 0.1) for x in rng.choice(groups)], "c", "e") for i in range(n)]
    rows += [(7, groups[0], "c", "e")] * 150  # one very common vector, repeated rows
    rows += [(None, groups[1], "c", "e"), (1, None, None, None), (2, [], "c", "e"), (4, [0.5] * 5, "c", "e"),
             (5, [float("nan")] * size, "c", "e"), (8, [float("inf")] * size, "c", "e"), (10, [None] * size, "c", "e"), (11, [1e300] * size, "c", "e")]
    return spark.createDataFrame(rows, VECTOR_ROWS)


def plain_rounds(vectors, centres, rounds):
    """Assign and move ``rounds`` times, then assign once more."""
    for step in range(rounds + 1):
        gaps = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        best = gaps.argmin(axis=1)
        if step == rounds:
            return centres, best, gaps.min(axis=1)
        centres = np.array([vectors[best == k].sum(axis=0) // (best == k).sum() if (best == k).any() else c for k, c in enumerate(centres)])


def test_clusters_equal_plain_k_means(spark):
    table = vector_table(spark).withColumn("v", lloyd.comparable(F.col("embedding"), 64)).filter("size(v) = 8")
    rows = [(r.vec_id, r.v) for r in table.collect()]
    assert len(rows) == 551
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)[:10]
    centres, best, distance = plain_rounds(np.array([v for _, v in rows]), np.array([v for _, v in first]), 4)
    members, found = centroids.cluster(table, k=10, rounds=4, seed=3)
    assert found.tolist() == centres.tolist()
    assert members.columns == ["vec_id", "embedding", "error", "v", "cluster", "distance"]
    got = sorted((r.vec_id or -1, r.v, r.cluster, r.distance) for r in members.collect())
    assert got == sorted((i or -1, v, int(b), int(d)) for (i, v), b, d in zip(rows, best, distance))


def test_pivots_rule_out_most_distances_and_never_the_nearest():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (16, 12))
    vectors = centres[rng.integers(0, 16, 3000)] + rng.integers(-40, 40, (3000, 12))
    pivots = centroids.pivot_pairs(centres)
    apart = np.sqrt(((pivots[:, 0] - pivots[:, 1]) ** 2).sum(axis=1))
    bound = centroids.lower_bounds(centroids.pivot_distances(vectors, pivots), centroids.pivot_distances(centres, pivots), apart)
    exact = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (bound <= exact).all()
    assert (bound <= exact.min(axis=1)[:, None]).mean() < 0.3


def test_codes_equal_plain_codebooks_and_decode(spark):
    table = vector_table(spark).withColumn("v", lloyd.comparable(F.col("embedding"), 256))
    rows = [(r.vec_id, r.v) for r in table.filter("size(v) = 8").collect()]
    vectors = np.array([v for _, v in rows])
    first = [v for _, v in sorted((i, v) for i, v in rows if i is not None)[:20]]
    encoded, codebooks = codes.compress(table, parts=2, entries=20, rounds=3)
    parts = [plain_rounds(vectors[:, a:a + 4], np.array(first)[:, a:a + 4], 3) for a in (0, 4)]
    assert codebooks.tolist() == [p[0].tolist() for p in parts]
    want = sorted((i or -1, v, bytes([int(parts[0][1][n]), int(parts[1][1][n])]), int(parts[0][2][n] + parts[1][2][n])) for n, (i, v) in enumerate(rows))
    got = codes.decompress(encoded, codebooks).collect()
    assert sorted((r.vec_id or -1, r.v, bytes(r.code), r.error) for r in got) == want
    assert all(sum((a - b) ** 2 for a, b in zip(r.v, r.decoded)) == r.error for r in got)
    assert encoded.columns == ["vec_id", "embedding", "cluster", "v", "code", "error"]


def test_parts_share_the_trie_across_bundles(monkeypatch):
    monkeypatch.setattr(codes, "LEAVES", 3)
    rng = np.random.default_rng(1)
    rows = rng.integers(-2, 3, (200, 4))
    parts, which, counts = codes.distinct_parts(rows)
    assert (parts[which] == rows).all() and counts.sum() == 200 and len(parts) == len(np.unique(rows, axis=0))
    entries = rng.integers(-2, 3, (9, 4))
    index, distance = codes.nearest_entries(parts, entries)
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_vector_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, v array<int>")
    members, found = centroids.cluster(empty)
    assert members.count() == 0 and members.columns == ["vec_id", "v", "cluster", "distance"] and len(found) == 0
    encoded, _ = codes.compress(empty)
    assert encoded.count() == 0 and encoded.columns == ["vec_id", "v", "code", "error"]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int]) -> dict[int, int]:
    """The smallest value that each value reaches over steps of at most three bits."""
    lowest = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_documents_group_by_fingerprint(spark):
    long = " ".join(f"word{i % 977} Über{i % 13}" for i in range(60_000))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "Ünï  Cödé three", "ünï cödé three", long, long + " end", long.replace("word5 ", "word6 ", 1)]
    rows = [(i + 20, t, "clash", "clash") for i, t in enumerate(texts)] * 2 + [(None, "one", "x", "x"), (None, "alone here", "x", "x"), (3, long, "x", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string").repartition(3)
    got = fingerprints.near_duplicates(table).collect()
    lowest = components(sorted({plain_fingerprint(r[1]) for r in rows}))
    first: dict[int, int] = {}
    for doc, text, *_ in rows:
        group = lowest[plain_fingerprint(text)]
        if doc is not None:
            first[group] = min(doc, first.get(group, doc))
    want = [(doc or -1, plain_fingerprint(text), first.get(lowest[plain_fingerprint(text)], -1)) for doc, text, *_ in rows]
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64, r.component_id or -1) for r in got) == sorted(want)
    assert fingerprints.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [10_000, 5])
def test_links_connect_what_all_pairs_would(spark, crowded):
    rng = random.Random(9)
    values = {0, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for _ in range(rng.choice([1, 2, 3, 3, 4, 5])):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    table = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprints.link_fingerprints(table, crowded).collect()]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in links)
    lowest = {v: v for v in values}
    for _ in values:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert lowest == components(values)
