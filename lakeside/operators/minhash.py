"""Near-duplicate detection with MinHash signatures and banded LSH.

Each text becomes a set of word shingles (hashed to 64 bits).  A signature of
``bands * rows`` min-hashes (computed with numpy in a pandas UDF) is cut into
bands; texts sharing any band hash are
candidates, and each candidate pair is then scored by its exact Jaccard
similarity.  Texts with identical shingle sets are first collapsed to one
representative, so a body copied many times costs one signature, and its
pairs are produced directly from the copy groups: the work grows with the
number of reported pairs, not with the square of a bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shingle_set(words: Column, size: int) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` consecutive words.

    Fewer than ``size`` words give one shingle of all of them.
    """
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), n - size + 1),
                       lambda i: F.concat_ws(" ", F.slice(words, i, size)))
    shingles = F.when(n < size, F.array(F.concat_ws(" ", words))).otherwise(runs)
    return F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))


def _signature_udf(count: int, seed: int = 11):
    """A pandas UDF giving ``count`` min-hashes of an array of 64-bit shingle hashes.

    Hash i of x is the top 63 bits of (a_i * x + b_i) mod 2**64 with a_i odd
    (multiply-shift hashing), computed for all shingles and all i at once with
    numpy; an interpreted lambda per shingle and hash costs far more.
    """
    rng = np.random.default_rng(seed)
    mult = rng.integers(1, 2**63, size=count, dtype=np.uint64) | np.uint64(1)
    add = rng.integers(0, 2**63, size=count, dtype=np.uint64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(sets: pd.Series) -> pd.Series:
        out = []
        for values in sets:
            x = np.asarray(values, dtype=np.int64).view(np.uint64)
            hashed = (x[:, None] * mult[None, :] + add[None, :]) >> np.uint64(1)
            out.append(hashed.min(axis=0).astype(np.int64))
        return pd.Series(out)
    return signature


def _signature(shingles: Column, count: int) -> Column:
    return _signature_udf(count)(shingles)


def similar_pairs(docs: DataFrame, id_col: str, set_col: str, threshold: float,
                  bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (a < b) of ids whose sets have Jaccard similarity >= threshold.

    A pair of similarity s becomes a candidate with probability
    1 - (1 - s**rows)**bands (for 20 x 5: above 0.9996 at s = 0.8).
    """
    sets = docs.select(F.col(id_col).alias("id"), F.array_sort(F.col(set_col)).alias("set"))
    # Materialize the sets once: they feed the grouping, the signatures and
    # the final scoring, and a set expression inlined into a lambda would be
    # evaluated again for every hash function.
    sets = sets.withColumn("digest", F.xxhash64("set", F.lit(1))).checkpoint(eager=True)
    # One representative per identical set (digest plus the set itself).
    members = sets.groupBy("digest", "set").agg(F.min("id").alias("rep"))
    member_of = sets.join(members, ["digest", "set"]).select("id", "rep")
    reps = members.select("rep", "set")

    sig = reps.select("rep", "set", _signature(F.col("set"), bands * rows).alias("sig"))
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * rows + 1, rows)))
    buckets = sig.select("rep", F.posexplode(band_keys).alias("band", "bkey"))
    left, right = buckets.alias("l"), buckets.alias("r")
    cands = (left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.bkey") == F.col("r.bkey"))
                       & (F.col("l.rep") < F.col("r.rep")))
             .select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b")).distinct())
    sa, sb = reps.select(F.col("rep").alias("a"), F.col("set").alias("sa")), \
        reps.select(F.col("rep").alias("b"), F.col("set").alias("sb"))
    scored = (cands.join(sa, "a").join(sb, "b")
              .withColumn("similarity", F.size(F.array_intersect("sa", "sb"))
                          / F.size(F.array_union("sa", "sb")))
              .filter(F.col("similarity") >= threshold)
              .select("a", "b", "similarity"))

    ma = member_of.select(F.col("rep").alias("a"), F.col("id").alias("x"))
    mb = member_of.select(F.col("rep").alias("b"), F.col("id").alias("y"))
    across = scored.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    l2, r2 = member_of.alias("l"), member_of.alias("r")
    within = (l2.join(r2, (F.col("l.rep") == F.col("r.rep")) & (F.col("l.id") < F.col("r.id")))
              .select(F.col("l.id").alias("id_a"), F.col("r.id").alias("id_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
