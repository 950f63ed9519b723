"""Jobs over review texts: cleaning, word statistics, duplicates and models.

Text is split into words with one JVM regular expression (a word is a
maximal run of Unicode letters or digits) and counted with ordinary
aggregations, so frequent words are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.text import clean_label, normalize_whitespace, word_count, words
from lakeside.operators.ranking import top_k_per_group
from lakeside.sources.tables import ShopTables


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return ShopTables(spark, base_dir).review_texts


def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with cleaned language and white space; rows without a body dropped."""
    r = _reviews(spark, base_dir).filter(F.col("body").isNotNull())
    return r.select("review_id", "product_id", "customer_id", clean_label("lang").alias("lang"),
                    "rating", "created_ts", normalize_whitespace("body").alias("body"),
                    word_count("body").cast("int").alias("word_count"))


def _review_words(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _reviews(spark, base_dir).filter(F.col("lang").isNotNull() & F.col("body").isNotNull())
    return r.select("review_id", clean_label("lang").alias("lang"), words("body").alias("words"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each lower-cased word occurs in review bodies, per language."""
    w = _review_words(spark, base_dir).select("lang", F.explode("words").alias("word"))
    return w.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("word_count"))


def tfidf_top_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k terms with the highest summed tf-idf per review language.

    score(word) = ln(D / df) * sum over reviews of tf, so one pass over the
    (review, word) counts gives both the document frequency and the summed
    term frequency.
    """
    docs = _review_words(spark, base_dir).withColumn("__len", F.size("words"))
    per_doc = (docs.select("lang", "review_id", "__len", F.explode("words").alias("word"))
               .groupBy("lang", "review_id", "word", "__len").agg(F.count(F.lit(1)).alias("__n")))
    per_word = per_doc.groupBy("lang", "word").agg(
        F.sum(F.col("__n") / F.col("__len")).alias("__tf"),
        F.count(F.lit(1)).alias("__df"))
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("__d"))
    scored = per_word.join(sizes, "lang").withColumn(
        "score", F.log(F.col("__d") / F.col("__df")) * F.col("__tf"))
    top = top_k_per_group(scored, ["lang"], [F.desc("score"), F.asc("word")], k)
    return top.select("lang", F.col("rank").cast("int"), "word", "score")


def duplicate_review_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of reviews with byte-identical bodies.

    Bodies are grouped by a 256-bit digest first, so only digests (not whole
    texts) are shuffled; the review ids of a group are kept in order.
    """
    r = _reviews(spark, base_dir).filter(F.col("body").isNotNull()).select(
        "review_id", F.sha2(F.col("body"), 256).alias("__digest"), F.length("body").alias("__len"))
    groups = r.groupBy("__digest", "__len").agg(
        F.min("review_id").alias("first_review_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("review_id")).alias("review_ids"))
    return groups.filter(F.col("copies") >= 2).select("first_review_id", "copies", "review_ids")


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewed product: reviews, rated reviews, mean rating, count per star."""
    r = _reviews(spark, base_dir)
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    return r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"), *stars)


def near_duplicate_reviews(spark: SparkSession, base_dir: str, threshold: float = 0.8,
                           shingle_words: int = 5) -> DataFrame:
    """Pairs of reviews whose bodies share most of their 5-word shingles.

    Candidates come from MinHash LSH; every reported pair carries its exact
    Jaccard similarity, which is at least ``threshold``.
    """
    from lakeside.operators.minhash import shingle_set, similar_pairs

    r = _reviews(spark, base_dir).filter(F.col("body").isNotNull())
    docs = r.select("review_id", shingle_set(words("body"), shingle_words).alias("shingles"))
    pairs = similar_pairs(docs, "review_id", "shingles", threshold)
    return pairs.select(F.col("id_a").alias("review_a"), F.col("id_b").alias("review_b"), "similarity")
