"""A search index over review texts, and searches answered from it."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.text import words
from lakeside.operators.ranking import top_k_per_group
from lakeside.session import new_work_dir
from lakeside.sources.tables import ShopTables

#: BM25 parameters: how soon repeats of a word stop counting, and how much long texts lose.
REPEATS, LENGTH = 1.2, 0.75

#: Texts and questions that one call scores against each other, which bounds its memory.
BLOCK = 32_768


def build_index(texts: DataFrame, path: str) -> None:
    """Write the words of ``texts`` (``id``, ``text``) as an index below ``path``.

    ``postings`` holds, sorted by word, one row per word and text with the word's
    positions; ``texts`` holds the number of words of each text.  Texts without
    words are left out.
    """
    split = texts.select("id", words("text").alias("words")).filter("size(words) > 0")
    split.select("id", F.size("words").alias("length")).write.parquet(f"{path}/texts")
    placed = split.select("id", F.size("words").alias("length"), F.posexplode("words").alias("position", "word"))
    # Sorted, so that the statistics in the files let a search skip most of them.
    (placed.groupBy("word", "id", "length").agg(F.sort_array(F.collect_list("position")).alias("positions"))
     .repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/postings"))


def _best_of_block(k: int):
    """Scores the questions of a block against its texts and gives the ``k`` best texts of each.

    The block has a row per word: the texts (``ids``) that hold it, its ``scores`` there, and the questions (``asked``) with it.
    """
    def best(block: pa.Table) -> pa.Table:
        texts = [row.values.to_numpy(zero_copy_only=False) for row in block["ids"]]
        scores = [row.values.to_numpy() for row in block["scores"]]
        ids, places = np.unique(np.concatenate(texts), return_inverse=True)
        places = np.split(places, np.cumsum([len(t) for t in texts])[:-1])
        questions = defaultdict(list)
        for word, asked in enumerate(block["asked"].to_pylist()):
            for question in asked:
                questions[question].append(word)
        found = []
        for question, words_ in questions.items():
            held = np.concatenate([places[w] for w in words_])
            total = np.bincount(held, np.concatenate([scores[w] for w in words_]), len(ids))
            # A text stands here once per word: look among the best first, and at all if those are too few texts.
            top = min(len(held), k * len(words_))
            cut = np.partition(total[held], -top)[-top] - 1e-6
            near = np.unique(held[total[held] >= cut])
            if len(near) < k:
                near = np.unique(held)
            rounded = np.round(total[near], 6)
            first = np.lexsort((near, -rounded))[:k]
            found.append((question, ids[near[first]], rounded[first]))
        return pa.table({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                         "id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found])})
    return best


def search(spark: SparkSession, path: str, questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best texts of the index at ``path`` for each question (``query_id``, ``query``).

    Texts that hold any word of the question are ranked by BM25, ties to the smaller
    id.  ``is_phrase`` tells whether a text holds the question's words in order with no
    others between.
    """
    texts = spark.read.parquet(f"{path}/texts")
    postings = spark.read.parquet(f"{path}/postings")
    number, average = texts.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = questions.select("query_id", words("query").alias("words"))
    wanted = asked.select("query_id", F.explode(F.array_distinct("words")).alias("word"))

    # Each word is weighed and scored once, however many questions hold it.
    found = postings.join(wanted.select("word").distinct(), "word", "left_semi").select("word", "id", "length", F.size("positions").alias("f"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    weight = F.log(1 + (F.lit(number) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    long = 1 - LENGTH + LENGTH * F.col("length") / F.lit(average)
    scored = found.join(spread, "word").select("word", "id", (weight * (REPEATS + 1) * F.col("f") / (F.col("f") + REPEATS * long)).alias("score"))

    # Blocks of questions meet blocks of texts, so that only the best pairs of each leave their task.
    def block(column: str, blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(blocks)).alias(f"{column}_block")

    many = max(questions.count() // BLOCK + 1, spark.sparkContext.defaultParallelism)
    held = (scored.groupBy("word", block("id", number // BLOCK + 1))
            .agg(F.collect_list(F.struct("id", "score")).alias("texts")).select("word", "id_block", "texts.id", "texts.score")
            .toDF("word", "id_block", "ids", "scores"))
    asking = wanted.groupBy("word", block("query_id", many)).agg(F.collect_list("query_id").alias("asked"))
    types = {"query_id": questions.schema["query_id"].dataType, "id": texts.schema["id"].dataType}
    near = (held.join(asking, "word").select("id_block", "query_id_block", "ids", "scores", "asked").groupBy("id_block", "query_id_block")
            .applyInArrow(_best_of_block(k), ", ".join(f"{name} {t.simpleString()}" for name, t in types.items()) + ", score double"))
    best = top_k_per_group(near, ["query_id"], [F.desc("score"), F.asc("id")], k)

    # A phrase begins where every word, moved back by its place in the question, meets the others.
    row = ["query_id", "rank", "id", "score"]
    placed = best.join(asked, "query_id").select(*row, F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    begins = (placed.join(postings.select("word", "id", "positions"), ["word", "id"], "left")
              .select(*row, "n", F.transform("positions", lambda position: position - F.col("place")).alias("starts"))
              .groupBy(*row, "n").agg(F.collect_list("starts").alias("starts")))
    shared = F.aggregate("starts", F.get("starts", F.lit(0)), F.array_intersect)
    return begins.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score",
                         ((F.size("starts") == F.col("n")) & (F.size(shared) > 0)).alias("is_phrase"))


def review_search(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """The ten reviews that match each product's name best, from an index over all reviews."""
    t = ShopTables(spark, base_dir)
    path = index_dir or new_work_dir(spark, "review_index")
    build_index(t.review_texts.select(F.col("review_id").alias("id"), F.col("body").alias("text")), path)
    found = search(spark, path, t.catalog_products.select(F.col("product_id").alias("query_id"), F.col("product_name").alias("query")))
    return found.withColumnsRenamed({"query_id": "product_id", "id": "review_id"}).select("product_id", "rank", "review_id", "score", "is_phrase")
