"""Jobs that apply the corpus operators to a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm import (centroids, chat, codes, fingerprints, language, likelihood, lloyd, mixing, near_duplicates, quality,
                          secrets, vectors)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from two thirds of the ids."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = language.fit(documents, ~held_out)
    return (language.identify(documents.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics, quality score and verdict of every document."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return quality.assess(documents, quality.fit(documents, _table(spark, base_dir, "labels")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One epoch of the documents with small sources lifted, in random order."""
    documents = _table(spark, base_dir, "documents")
    return mixing.mix_sources(documents, mixing.repetition_rates(documents))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = (_table(spark, base_dir, "embeddings")
                  .select("vec_id", vectors.scaled_integers(F.col("embedding")).alias("v")).filter("v is not null"))
    return vectors.top_products(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    found = secrets.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"), rules)

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["order"] == order)).cast("long")

    counts = [count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(secrets.BASE_RULES)]
    base = F.filter("secrets", lambda s: s["order"] < len(secrets.BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(secrets.describe(base, rules), 256).alias("base_sha256"),
                        secrets.describe(F.col("secrets"), rules).alias("spans"))


def conversation_digests(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Format the conversations and describe what the formatted tokens hold.

    Per conversation: turns and a digest of their roles and texts, characters
    and digest of all text under the loss mask, and the formatted length.
    ``ranks`` is the content of a tiktoken vocabulary file.
    """
    tree, ways = chat.format_conversations(conversations, ranks)
    turns = chat.read_turns(tree, ways, ranks)
    gathered = turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("depth", "role", "text", "learned"))).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.col("turns.learned"), "")
    return gathered.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                           F.sha2(learned, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    return likelihood.score_documents(_table(spark, base_dir, "documents").select("doc_id", "text"))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, among 16 found by k-means."""
    embeddings = (_table(spark, base_dir, "embeddings").select("vec_id", lloyd.comparable(F.col("embedding"), 64).alias("v"))
                  .filter("size(v) = 64"))
    members, found = centroids.cluster(embeddings)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.tolist())]
    described = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster.
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    return (members.join(F.broadcast(inertia.join(described, "cluster").crossJoin(total)), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte code of every embedding, and how much is lost, by vector and label."""
    embeddings = _table(spark, base_dir, "embeddings").select("vec_id", "label", lloyd.comparable(F.col("embedding"), 1024).alias("v"))
    encoded, codebooks = codes.compress(embeddings)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (encoded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and its group of documents with close ones."""
    found = fingerprints.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
