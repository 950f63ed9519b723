"""Learned models with Spark MLlib: language identification, review
sentiment, customer segments and product recommendations.

Features are built with DataFrame aggregations and MLlib's hashing
transformers, so no vocabulary or id table is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.money import line_revenue
from lakeside.functions.text import clean_label
from lakeside.operators.events import distinct_events
from lakeside.operators.ranking import global_position
from lakeside.sources.tables import ShopTables

# Splits text on everything that is not a Unicode letter or digit.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def _held_out(id_col: str = "review_id") -> F.Column:
    """Every fifth review (by id) is held out for testing."""
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def _text_features(num_features: int = 1 << 18) -> list:
    """Lower-cased words hashed into a sparse count vector."""
    tokens = RegexTokenizer(inputCol="body", outputCol="tokens", pattern=NON_WORD, gaps=True,
                            toLowercase=True)
    return [tokens, HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)]


def review_language_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of reviews whose language is missing or held out.

    A multinomial naive Bayes model over hashed word counts, trained on
    reviews with a known language outside the held-out fifth.
    """
    r = (ShopTables(spark, base_dir).review_texts.filter(F.col("body").isNotNull())
         .select("review_id", "body", clean_label("lang").alias("known_lang")))
    train = r.filter(F.col("known_lang").isNotNull() & ~_held_out())
    score = r.filter(F.col("known_lang").isNull() | _held_out())
    if score.isEmpty():
        return spark.createDataFrame([], "review_id bigint, known_lang string, predicted_lang string")
    if train.isEmpty():
        raise ValueError("no reviews with a known language to learn from")
    indexer = StringIndexer(inputCol="known_lang", outputCol="label")
    model = Pipeline(stages=[indexer, *_text_features(),
                             NaiveBayes(smoothing=0.5, modelType="multinomial")]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels)
    scored = back.transform(model.transform(score))
    return scored.select("review_id", "known_lang", "predicted_lang")


def review_rating_classifier(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Predict whether a review is positive (rating 4 or 5) from its words.

    Logistic regression on tf-idf weighted hashed words, trained on all rated
    reviews outside the held-out fifth (every review whose id is a multiple of
    five); scores the held-out reviews.
    """
    r = (ShopTables(spark, base_dir).review_texts
         .filter(F.col("rating").isNotNull() & F.col("body").isNotNull())
         .select("review_id", "body", (F.col("rating") >= 4).alias("label_bool")))
    r = r.withColumn("label", F.col("label_bool").cast("double"))
    train, test = r.filter(~_held_out()), r.filter(_held_out())
    if test.isEmpty():
        return spark.createDataFrame([], "review_id bigint, label boolean, predicted boolean, score double")
    if train.isEmpty():
        raise ValueError("no rated reviews to learn from")
    stages = _text_features()
    stages[-1].setOutputCol("tf")
    lr = LogisticRegression(maxIter=100, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[*stages, IDF(inputCol="tf", outputCol="features", minDocFreq=2), lr])
    # The strength of regularization is chosen on a validation split of the
    # training rows: when words carry little signal a strong penalty wins and
    # the model falls back to the label prior instead of fitting noise.
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0, 10.0]).build()
    search = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, trainRatio=0.75, seed=seed,
                                  evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    scored = search.fit(train).transform(test)
    return scored.select("review_id", F.col("label_bool").alias("label"),
                         (F.col("prediction") > 0.5).alias("predicted"),
                         vector_to_array("probability")[1].alias("score"))


def customer_features(t: ShopTables) -> DataFrame:
    """Behavioural features per known customer from orders, lines and events."""
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    per_order = (t.order_lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"),
                                                       F.sum("quantity").alias("units")))
    buying = (orders.join(per_order, "order_id", "left").groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
                   F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units")))
    ev = distinct_events(t.app_events.select("event_id", "received_at", "user_id",
                                             clean_label("event_type").alias("event_type")),
                         ["event_id", "user_id", "event_type"])
    acting = (ev.filter(F.col("user_id").isNotNull())
              .groupBy(F.col("user_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(F.col("event_type") == "purchase").alias("purchase_events"),
                   F.count_if(F.col("event_type") == "view").alias("view_events")))
    base = t.shop_customers.select("customer_id")
    feats = base.join(buying, "customer_id", "left").join(acting, "customer_id", "left").na.fill(0)
    return feats.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in
          ("orders", "revenue", "units", "events", "purchase_events", "view_events")])


FEATURE_COLUMNS = ("orders", "revenue", "units", "events", "purchase_events", "view_events")


def customer_kmeans_segments(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster known customers into k behavioural segments with k-means.

    Counts and amounts are log-scaled (signed for refunds) and standardized
    so no single feature dominates the distance.
    """
    # The fit passes over the features many times.
    feats = customer_features(ShopTables(spark, base_dir)).checkpoint(eager=True)
    if feats.isEmpty():
        return spark.createDataFrame([], "customer_id bigint, segment int, " + ", ".join(
            f"{c} double" for c in FEATURE_COLUMNS))
    logged = feats.select("customer_id", *FEATURE_COLUMNS, *[
        (F.signum(c) * F.log1p(F.abs(c))).alias(f"log_{c}") for c in FEATURE_COLUMNS])
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURE_COLUMNS], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    return model.transform(logged).select("customer_id", F.col("segment").cast("int"), *FEATURE_COLUMNS)


def _dense_ids(values: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct value of ``col`` to a dense int id 0..n-1."""
    distinct = values.select(col).distinct()
    return global_position(distinct, [F.asc(col)], name).withColumn(name, F.col(name).cast("int"))


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Up to k products for each ordering customer that the customer has not bought yet."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return recommend(t.order_lines.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
                     .select("order_id", "product_id", "quantity").join(orders, "order_id")
                     .groupBy("customer_id", "product_id").agg(F.sum("quantity").cast("float").alias("units")), k)


def recommend(bought: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """The k products of highest score per customer, without those in ``bought``.

    ``bought`` has one row (customer_id, product_id, units) per pair.  Scores come
    from alternating least squares over implicit feedback; ids are mapped to dense
    integers with a distributed sort, not a driver-side index.  The factors of
    the products sold, 16 numbers each, go to every task, so the catalog may
    have a few million products; customers are scored in blocks.
    """
    bought = bought.checkpoint(eager=True)
    schema = "customer_id bigint, rank int, product_id bigint, score double"
    if bought.isEmpty():
        return bought.sparkSession.createDataFrame([], schema)
    users = _dense_ids(bought, "customer_id", "user_ix")
    items = _dense_ids(bought, "product_id", "item_ix")
    ratings = bought.join(users, "customer_id").join(items, "product_id").checkpoint(eager=True)
    als = ALS(userCol="user_ix", itemCol="item_ix", ratingCol="units", implicitPrefs=True, rank=16,
              maxIter=10, regParam=0.2, alpha=2.0, seed=seed, checkpointInterval=5)
    model = als.fit(ratings)
    catalog = model.itemFactors.join(items, F.col("id") == F.col("item_ix")).select("product_id", "features").toPandas()
    catalog = catalog.sort_values("product_id")
    shared = bought.sparkSession.sparkContext.broadcast((catalog["product_id"].to_numpy(), np.stack(catalog["features"]).T))
    owned = ratings.groupBy("user_ix", "customer_id").agg(F.collect_list("product_id").alias("owned"))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, factors = shared.value
        size = max(1, 5_000_000 // len(products))
        for batch in batches:
            for first in range(0, len(batch), size):
                block = batch.iloc[first:first + size]
                scores = np.stack(block["features"]) @ factors
                for row, known in zip(scores, block["owned"]):
                    row[np.searchsorted(products, known)] = -np.inf
                top = np.argpartition(-scores, min(k, len(products)) - 1, axis=1)[:, :k]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, axis=1), axis=1, kind="stable"), axis=1)
                found = pd.DataFrame({"customer_id": np.repeat(block["customer_id"].to_numpy(), top.shape[1]),
                                      "rank": np.tile(np.arange(1, top.shape[1] + 1), len(block)),
                                      "product_id": products[top].ravel(),
                                      "score": np.take_along_axis(scores, top, axis=1).ravel()})
                yield found[np.isfinite(found["score"])]

    return (model.userFactors.join(owned, F.col("id") == F.col("user_ix")).select("customer_id", "features", "owned")
            .mapInPandas(best, schema))
