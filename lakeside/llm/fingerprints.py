"""Near duplicates by 64-bit fingerprints that differ in few bits.

A fingerprint is cut into ``SEGMENTS`` segments in a ring.  If two differ in at most
``DIFFERENCES`` bits, then from some segment on, every chain of consecutive segments
holds no more than its proportional share of them: none in the first two segments,
at most one in the first five, and so on around the ring.  So the two are equal in
the first two segments and in two of the next three, which are their common keys.
Fingerprints that share a key are pruned by the shares of the longer chains
and then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeside.operators.graph import connected_components
from lakeside.session import new_work_dir

WIDTH, SEED = 3, 42
BITS, SEGMENTS, DIFFERENCES = 64, 8, 3
#: Keys with more fingerprints than this are not compared within one task.
CROWDED = 10_000
SLICE = 1 << 14
LINK = "a long, b long"


def _segments(places: list[int]) -> int:
    """A mask of the bits of some segments of the ring."""
    size = BITS // SEGMENTS
    return sum(((1 << size) - 1) << size * (place % SEGMENTS) for place in places)


CHAINS = np.array([[_segments(list(range(i, i + n))) for n in range(SEGMENTS + 1)] for i in range(SEGMENTS)], dtype=np.uint64)
#: For each kind of key its first segment and the bits that must be equal.
KEYS = [(i, _segments([i, i + 1, *kept])) for i in range(SEGMENTS) for kept in combinations((i + 2, i + 3, i + 4), 2)]
STARTS = np.array([i for i, _ in KEYS])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint(text: bytes) -> int:
    """Majority vote, bit by bit, of the hashes of all ``WIDTH``-word shingles.

    ``text`` is UTF-8, A-Z are lower-cased, and words end at ASCII white space.  A
    shorter text is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(WIDTH, len(words))
    spans = zip([0, *(ends[:-width] + 1).tolist()], ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[first:first + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row; a null ``text`` is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(measure, "doc_id long, fingerprint long")


def alike(difference: np.ndarray, start: np.ndarray | int) -> np.ndarray:
    """Which differing bits stay within the share of every chain from ``start``, the whole ring last."""
    kept = np.ones(len(difference), dtype=bool)
    for length in range(1, SEGMENTS + 1):
        kept &= np.bitwise_count(difference & CHAINS[start, length]) <= DIFFERENCES * length // SEGMENTS
    return kept


def group_links(members: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members that are alike, fewer than there are members."""
    left = members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            centre = reached.pop()
            near = alike(left ^ centre, start)
            if near.any():
                yield np.full(int(near.sum()), centre), left[near]
                reached.extend(left[near])
                left = left[~near]


def _links_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come sorted by key."""

    def links(kind: np.ndarray, key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | (key[1:] != key[:-1])]))
        size = np.diff(np.append(first, len(key)))
        pair = first[size == 2]
        close = alike(value[pair] ^ value[pair + 1], STARTS[kind[pair]])
        found = [(value[pair[close]], value[pair[close] + 1])]
        for a, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            found.extend(group_links(value[a:a + n], STARTS[kind[a]]))
        ends = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)]
        yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    held = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]
    for batch in batches:
        new = [batch.column("kind").to_numpy(), batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)]
        kind, key, value = (np.concatenate(c) for c in zip(held, new))
        if len(key):
            # The last key may go on in the next batch.
            cut = int(np.argmax((kind == kind[-1]) & (key == key[-1])))
            if cut:
                yield from links(kind[:cut], key[:cut], value[:cut])
            held = [kind[cut:], key[cut:], value[cut:]]
    if len(held[0]):
        yield from links(*held)


def _links_of_neighbours(crowded: DataFrame) -> DataFrame:
    """Links among fingerprints that share a key with very many others.

    Each publishes the values up to two bits away from it that have the same key.  Of two
    that differ in three bits, some value is one bit from the one and two from the
    other; a value has a bounded number of publishers, however many share the key.
    """
    flips = []
    for kind, (_, equal) in enumerate(KEYS):
        free = [1 << b for b in range(BITS) if not equal >> b & 1]
        flips += [(kind, _signed(sum(bits)), n < 2) for n in range(3) for bits in combinations(free, n)]
    near = crowded.sparkSession.createDataFrame(flips, "kind int, flip long, beside boolean")
    published = (crowded.join(F.broadcast(near), "kind")
                 .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), "fingerprint", "beside").distinct())
    centre = F.min(F.when(F.col("beside"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    return published.select(centre.alias("a"), F.col("fingerprint").alias("b")).filter("a <> b").distinct()


def link_fingerprints(values: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``DIFFERENCES`` bits apart.

    Chains of links connect the same values as all pairs would, but there are never
    more links than keys.
    """
    spark = values.sparkSession
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(_signed(equal))).alias("key"))
                      for kind, (_, equal) in enumerate(KEYS)])
    keys = values.select("fingerprint", F.inline(kinds))
    path = new_work_dir(spark, "crowded_keys")
    keys.groupBy("kind", "key").count().filter(F.col("count") > crowded).select("kind", "key").write.parquet(path)
    busy = spark.read.parquet(path)
    links = (keys.join(busy, ["kind", "key"], "left_anti").repartition("kind", "key").sortWithinPartitions("kind", "key")
             .mapInArrow(_links_of_keys, LINK))
    if not busy.isEmpty():
        links = links.unionByName(_links_of_neighbours(keys.join(busy, ["kind", "key"]).select("kind", "fingerprint")))
    return links.distinct()


def near_duplicates(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``DIFFERENCES`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest
    doc_id that can be reached over links, for every row of ``documents``.  Texts without
    words share fingerprint 0 and are linked like others.  So are rows without
    doc_id; a group that has only such rows has no component_id.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "fingerprints")
    add_fingerprints(documents).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")

    # A fingerprint goes by its smallest doc_id, so that the smallest name of a group is the
    # result.  Names of fingerprints without any doc_id sort behind all others.
    name = F.struct(F.min("doc_id").isNull().alias("unnamed"), F.coalesce(F.min("doc_id"), F.col("fingerprint")).alias("id"))
    found.groupBy("fingerprint").agg(name.alias("name")).write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    link_fingerprints(values.select("fingerprint"), crowded).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    for side in ("a", "b"):
        links = links.join(values.select(F.col("fingerprint").alias(side), F.col("name").alias(f"{side}_name")), side)
    nodes = links.select(F.explode(F.array("a_name", "b_name")).alias("name"))
    groups = connected_components(nodes, links, "name", "a_name", "b_name").withColumnRenamed("node", "name")
    first = F.coalesce("label", "name")
    named = values.join(groups, "name", "left").select("fingerprint", F.when(~first["unnamed"], first["id"]).alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
