import pyarrow as pa
import pytest

from lakeside.plans import reference_sql, search

from .compare import assert_same_rows


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_matches_a_scan_of_all_reviews(spark, request, base):
    folder = request.getfixturevalue(base)
    assert assert_same_rows(search.review_search(spark, folder), reference_sql("review_search"), folder, rel=2e-6)


def test_phrases_and_ties(spark, scratch):
    texts = [(1, "Red, red\n WINE  glass"), (2, "wine red glass"), (3, "red wine"), (4, "red wine"), (5, None), (6, " ... "), (7, "Größe XL"), (8, "no match")]
    search.build_index(spark.createDataFrame(texts, "id long, text string"), scratch + "/index")
    asked = [(1, "red wine"), (2, "red red wine"), (3, "GRÖSSE größe"), (4, "!"), (5, None), (6, "absent"), (7, "XL")]
    found = search.search(spark, scratch + "/index", spark.createDataFrame(asked, "query_id long, query string"), k=3).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.id, r.is_phrase))
    assert got == {1: [(3, True), (4, True), (1, True)], 2: [(3, False), (4, False), (1, True)], 3: [(7, False)], 7: [(7, True)]}


def test_blocks_give_the_same_best_texts(spark, scratch, monkeypatch):
    vocabulary = ["red", "white", "dry", "sweet", "wine", "glass"]
    texts = [(i, " ".join(w for place, w in enumerate(vocabulary) if i >> place & 1) + " bottle" * (i % 3)) for i in range(1, 200)]
    asked = [(i, f"{a} {b}") for i, (a, b) in enumerate((a, b) for a in vocabulary for b in vocabulary)]
    search.build_index(spark.createDataFrame(texts, "id long, text string"), scratch + "/index")
    questions = spark.createDataFrame(asked, "query_id long, query string")
    whole = sorted(search.search(spark, scratch + "/index", questions, k=4).collect())
    assert len(whole) == 4 * len(asked)
    monkeypatch.setattr(search, "BLOCK", 7)
    assert sorted(search.search(spark, scratch + "/index", questions, k=4).collect()) == whole


def test_a_block_returns_only_the_best_texts():
    block = pa.table({"ids": [[5, 3, 9], [9, 4]], "scores": [[1.0, 1.0, 0.5], [0.75, 0.25]], "asked": [[1, 2], [2]]})
    assert search._best_of_block(2)(block).to_pylist() == [
        {"query_id": 1, "id": 3, "score": 1.0}, {"query_id": 1, "id": 5, "score": 1.0},
        {"query_id": 2, "id": 9, "score": 1.25}, {"query_id": 2, "id": 3, "score": 1.0}]
