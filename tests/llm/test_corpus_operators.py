"""Corpus operators on small made-up rows: nulls, repeats, empty and long texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeside.llm import (chat, language, likelihood, mixing, near_duplicates, quality, queries, secrets, urls, vectors)

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


def test_secrets_match_plain_search(spark):
    # Made-up credentials for the test.
    texts = ['é token = "abcdefgh12345678" and SECRET:short1', "secret=token:abcdefgh", "AKIA" + "Z9" * 8 + " " + "0f" * 20,
             "xoxb-1234567890-abc", "", None, "password" * 3, "token=" + "a" * 50_000, "api_key: abcdefgh api_key: abcdefgh"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[0], "clash"), (0, texts[0], "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    rules = secrets.BASE_RULES
    got = secrets.find_secrets(df, rules).select("text", secrets.describe(F.col("secrets"), rules).alias("spans")).collect()
    assert len(got) == len(rows)
    assign = re.compile(rules[0].pattern)
    for row in got:
        text = row.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), i, m.end()) for i in (1, 2) for m in re.finditer(rules[i].pattern, text)]
        assert row.spans == ",".join(f"{rules[k].kind}:{a}:{b}" for a, k, b in sorted(want)), text[:60]
    clean = {r.text for r in secrets.redact(df.drop("secrets")).collect()}
    assert 'é [assign]" and SECRET:short1' in clean and "[chat_token]" in clean and None in clean


def test_trigram_queries_follow_from_patterns():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("(?i)(cats|dogs)[0-9]+") == [[frozenset({"ats", "cat"}), frozenset({"dog", "ogs"})]]


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rng = random.Random(4)
    passage = sentence(rng, 40)
    texts = [None, "", " \n", "One two", "one  TWO", "a b c d e f g", "a b c d e f g h"]
    for _ in range(25):
        words = sentence(rng, rng.choice([8, 12, 40, 90, 300])).split()
        texts.append(" ".join(words))
        for edits in (1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(passage + " " + sentence(rng, 12))
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, near_duplicates.near_duplicates(df).collect()))
    assert got == [(i, len(sets[i]), root[i]) for i in range(len(texts))]


def test_similar_sets_share_one_of_few_keys():
    rng = np.random.default_rng(3)
    for n in (40, 150, 1000, 9000):
        for share_of_frequent in (0.0, 0.1, 0.5, 1.0):
            hashes = rng.integers(0, 2**63, n + n // 7, dtype=np.uint64) * np.uint64(2)
            # All differences are rare shingles, as far as there are any.
            frequent = np.arange(len(hashes)) >= len(hashes) * (1 - share_of_frequent)
            a, b = np.arange(len(hashes)) >= n // 7, (np.arange(len(hashes)) < n // 7 - 1) | (np.arange(len(hashes)) >= 2 * (n // 7))
            order = np.argsort(hashes)
            a, b = order[a[order]], order[b[order]]
            assert near_duplicates.similar(hashes[a], hashes[b])
            keys = [near_duplicates.published_keys(hashes[x], frequent[x]) for x in (a, b)]
            assert len(np.intersect1d(*keys)) and max(map(len, keys)) <= 2 * near_duplicates.KEYS


def test_sketches_bound_differences_and_rule_out_most_sets_that_are_not_similar():
    rng = np.random.default_rng(5)
    for n in (5, 300, 2040, 2060, 9000):
        hashes = np.sort(rng.integers(0, 2**63, 2 * n, dtype=np.uint64))
        for differences in (1, n // 10, n // 4, n // 2):
            a, b = hashes[:n], hashes[differences:n + differences]
            least = near_duplicates.least_differences(*(np.frombuffer(near_duplicates.sketch(s), np.uint64) for s in (a, b)))
            assert least <= 2 * differences
            if differences == n // 4:  # a similarity of 0.6
                assert 7 * least > 2 * n


def test_rows_without_id_connect_near_duplicates(spark):
    words = sentence(random.Random(8), 60).split()
    # The sets of the first and the last text are too different, each is similar to the middle one.
    texts = [" ".join(words), " ".join([*words[6:], "x1"]), " ".join([*words[13:], "x1", "x2"])]
    df = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2])], "doc_id long, text string")
    got = near_duplicates.near_duplicates(df).collect()
    assert len(got) == 4 and {r.component_id for r in got} == {1}
    assert {r.component_id for r in near_duplicates.near_duplicates(df.filter("doc_id is not null")).collect()} == {1, 2}


def test_text_statistics():
    import pyarrow as pa

    found = quality.text_statistics(pa.array(["é b\né b\n\n\né b", None, "", "a b c a b c", "#x $\n#x $", "x\ty"]))
    assert {k: v.tolist() for k, v in found.items()} == {
        "n_words": [6, 0, 0, 6, 4, 2], "word_chars": [6, 0, 0, 6, 6, 2], "n_symbols": [0, 0, 0, 0, 4, 0],
        "n_dup_lines": [2, 0, 0, 0, 1, 0], "n_repeat_words": [6, 0, 0, 6, 0, 0]}


def test_quality_learns_from_labels(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 60) if i % 2 else " ".join(w + "$$$" for w in sentence(rng, 60).split()), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = df.filter("doc_id < 200").select("doc_id", F.col("good").alias("quality"))
    got = quality.assess(df, quality.fit(df, labels)).filter("doc_id >= 200").collect()
    assert sum(r.kept == bool(r.doc_id % 2) for r in got) >= 0.98 * len(got)
    assert all(r.quality is None for r in quality.assess(df.limit(3), quality.fit(df, labels.limit(0))).collect())


def test_language_on_held_out_documents(spark, sf001):
    got = queries.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = got.filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "")], "doc_id long, text string")
    model = language.LanguageModel(["en"], np.zeros((1 << 14, 1), np.float32), np.zeros(1), 1.0, 0.0)
    assert {(r.lang_pred, r.score, r.accepted) for r in language.identify(odd, model).collect()} == {("und", 0.0, False)}


@pytest.mark.parametrize("unknown", ["en", "fr"])
def test_a_language_that_was_never_learned_is_rejected(spark, sf001, unknown):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").filter("lang is not null")
    held_out = F.col("doc_id") % 3 == 1
    model = language.fit(documents, ~held_out & (F.col("lang") != unknown))
    rows = language.identify(documents.filter(held_out), model).collect()
    strange, known = ([r.accepted for r in rows if (r.lang == unknown) == side] for side in (True, False))
    assert sum(strange) <= 0.1 * len(strange)
    assert sum(known) >= 0.97 * len(known)


def test_secrets_are_found_beside_clashing_columns(spark):
    # A made-up credential for the test.
    table = spark.createDataFrame([("token=abcdefgh1234", 1, "x", "y")], "text string, doc_id long, rules string, trigram string")
    row = secrets.find_secrets(table, secrets.BASE_RULES).first()
    assert len(row.secrets) == 1 and (row.rules, row.trigram) == ("x", "y")


def test_url_rules_and_list(spark):
    found = ["http://Spam.example.net/a?x=1", "https://www.spam.example.net/a.html", "http://spam.example.net/b", "x", None, "http://a.org/z"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(found)], "page_id long, url string")
    listed = spark.createDataFrame([("spam.example.net/a",), (None,), ("a.org/z",)], "canonical string")
    got = urls.judge_urls(df, listed, [urls.Rule("org", "/", "allow")]).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert (got[0].host, got[0].path, got[3].host, got[5].rule) == ("spam.example.net", "/a", "", "org/")


def test_chat_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    # Made-up turns, some of which imitate the template.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</turn>\n<turn user> \\l \\b"), (2, 0, "user", "hi"), (2, 1, "assistant", "é" * 5000),
            (3, 0, "user", "hi"), (4, 0, None, None), (4, 1, "assistant", ""), (5, 0, "user", "x"), (5, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree, ways = chat.format_conversations(df, ranks)
    assert tree.count() == 7  # three conversations share their first turn
    back = {(r.conv_id, r.depth): (r.role, r.text) for r in chat.read_turns(tree, ways, ranks).collect()}
    assert back == {**{(c, t + 1): (r or "", x or "") for c, t, r, x in rows}, (5, 2): ("user", "x")}
    nodes = {r.node: r for r in tree.collect()}
    steps = {(r.conv_id, r.depth): nodes[r.node] for r in ways.collect()}
    for conv in (1, 2):
        first, second = steps[conv, 1], steps[conv, 2]
        assert second.position == len(first.tokens) and first.start < second.start < first.visible_to
    spans = sorted((n.start, n.start + len(n.tokens)) for n in nodes.values())
    assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "w" * 100, "big" if i % 10 else None, 100) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    rates = mixing.repetition_rates(df, {"big": 1.0, None: 1.0})
    got = {r.source: r["count"] for r in mixing.mix_sources(df, rates).groupBy("source").count().collect()}
    assert abs(got["big"] - 3000) < 250 and abs(got[None] - 3000) < 250
    assert mixing.mix_sources(df.limit(0), mixing.repetition_rates(df.limit(0))).count() == 0


def test_high_rates_repeat_documents_by_a_poisson_variable(spark):
    df = spark.createDataFrame([(i, "w", "small") for i in range(1000)], "doc_id long, text string, source string")
    rates = spark.createDataFrame([("small", 150.5)], "source string, rate double")
    mean, variance = mixing.mix_sources(df, rates).groupBy("doc_id").count().agg(F.avg("count"), F.variance("count")).first()
    assert abs(mean - 150.5) < 2 and abs(variance - 150.5) < 30


def test_exact_vector_search(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=(300, 20)), 2)
    values[50:80] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [None] * 20), (902, [float("nan")] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", vectors.scaled_integers(F.col("e")).alias("v"))
    got = sorted(map(tuple, vectors.top_products(df, df.filter("vec_id % 30 = 0"), 5).collect()))
    whole = np.floor(256 * values).astype(np.int64)
    want = []
    for q in range(0, 300, 30):
        order = sorted((-int(whole[q] @ whole[c]), c) for c in range(300) if c != q)[:5]
        want += [(q, i + 1, c, -s) for i, (s, c) in enumerate(order)]
    assert got == want


def test_likelihood_prefers_word_order_of_the_corpus(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(WORDS[(s + k) % 13] for s in [rng.randrange(13)] for k in range(60))) for i in range(300)]
    shuffled = [(1000 + i, " ".join(rng.sample(t.split(), 60))) for i, t in rows[:20]]
    df = spark.createDataFrame([*rows, *shuffled, (5000, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.score_documents(df).collect()}
    assert got[5000].per_word is None and got[5000].log_likelihood == 0
    assert min(got[i].per_word for i in range(20)) > max(got[1000 + i].per_word for i in range(20))


def test_likelihood_predicts_each_word_of_a_larger_vocabulary(spark):
    # Every word follows from its neighbours, so classes of several words each would cost over 1.3 a word.
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{(s + k) % 400}" for s in [rng.randrange(400)] for k in range(100))) for i in range(3000)]
    got = likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.agg(F.avg("per_word")).first()[0] > -1


def test_digests_are_of_empty_text_without_secrets(spark, odd):
    row = queries.document_secrets(spark, odd).filter("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()
