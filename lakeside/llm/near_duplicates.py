"""Exact set-similarity join of documents on their word shingles.

Shingles are hashed, which puts them in one random order for all sets.  Two sets
with a Jaccard similarity of at least 3/4 differ in at most a third of either's
size, so they share one of the first shingles in that order.  Each set publishes
as many as a partner could miss, plus one, but no more than ``KEYS``: with so many,
the chance that all of them are among the differences is that of a clash of two
64-bit hashes.  Sets that publish an equal key are compared exactly.  Very small
sets also publish themselves and all their one-element deletions.

Shingles that are frequent in the corpus come last in the order, since many sets
would meet at them.  Only sets that have too few others publish them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.llm.bloom import mark_possible
from lakeside.llm.scan import mix, word_shingles
from lakeside.operators.graph import connected_components
from lakeside.session import new_work_dir

WIDTH = 5
TINY = 7
#: Most keys that a set publishes of its rare shingles, and of its frequent ones.
KEYS = 48
#: Cells in which frequent shingles are counted; a bit for each is broadcast.
CELLS = 1 << 22
FREQUENT = 64
KEYS_PER_TASK = 1_500_000
#: Sets that share a key are compared in blocks of this many.
BLOCK = 2000
#: 64-bit words in the shortest sketch.
WORDS = 32
FAR = np.iinfo(np.int32).max
_U = np.uint64


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, alike for equal sets."""
    return int(mix(np.array([np.sum(mix(shingles)) + _U(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles have a Jaccard similarity of 0.75 or more."""
    if not len(a) or not len(b) or 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= 75 * (len(both) - common)


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of 2048 or more parts of all hashes: whether it holds an odd number of the shingles.

    There are always more parts than shingles.
    """
    parts = 1 << max(11, len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & _U(parts - 1)).astype(np.int64), minlength=parts).astype(np.uint8) & 1).tobytes()


def least_differences(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles only one of two sets has, at least, by the words of their sketches."""
    a, b = sorted((a, b), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def published_keys(shingles: np.ndarray, frequent: np.ndarray | None = None) -> np.ndarray:
    """The keys of a sorted set; any two similar sets have one in common.

    ``frequent`` marks the costly shingles; it must be the same rule for all sets.

    If a sixth or less of a set is costly, at most 2/5 of the cheap shingles in the
    union with a similar set are differences; otherwise both sets publish both
    kinds, and at most 1/4 of one kind are.  All ``KEYS`` first ones are
    differences with a probability below 0.4 ** 48, about 2 ** -63.
    """
    n = len(shingles)
    keys = []
    if n <= TINY:
        mixed = mix(shingles)
        total = np.sum(mixed, keepdims=True)
        keys += [mix(total + _U(n)), *([mix(total - mixed + _U(n - 1))] if n > 3 else [])]
    if n > TINY - 2:
        costly = np.zeros(n, dtype=bool) if frequent is None else frequent
        cheap, needed = shingles[~costly], n // 3 + 1
        keys.append(cheap[:min(needed, KEYS)])
        if needed <= KEYS:
            keys.append(shingles[costly][:max(needed - len(cheap), 0)])
        elif 6 * len(cheap) < 5 * n:
            keys.append(shingles[costly][:KEYS])
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def document_sets(documents: DataFrame) -> DataFrame:
    """Per document ``n_shingles``, ``set_id`` and ``sketch``, and rows (null doc_id, with
    ``cells``) that list cells in which a task counted many shingles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, dtype=np.uint32)
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("sketch", pa.binary()),
                            ("cells", pa.list_(pa.struct([("cell", pa.int32()), ("n", pa.int64())])))])
        for batch in batches:
            sizes, names, sketches = [], [], []
            for shingles in word_shingles(batch.column("text"), WIDTH):
                counts[(shingles >> _U(42)).astype(np.int64)] += 1
                sizes.append(len(shingles))
                names.append(set_name(shingles) if len(shingles) else None)
                sketches.append(sketch(shingles))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                              pa.array(sketches, pa.binary()), pa.nulls(len(sizes), schema.field("cells").type)], schema=schema)
        many = np.flatnonzero(counts >= 8 + 2 * int(counts.mean()))
        for first in range(0, len(many), 10_000):
            own = many[first:first + 10_000]
            cells = pa.array([[{"cell": int(c), "n": int(counts[c])} for c in own]], schema.field("cells").type)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [pa.nulls(1, pa.binary()), cells], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_shingles long, set_id long, sketch binary, cells array<struct<cell:int,n:bigint>>")


def _shared_keys(documents: DataFrame, frequent: np.ndarray, lanes: int) -> DataFrame:
    """Rows (key, set_id, first, n) for keys that at least two different sets
    publish; ``first`` is the smallest of those sets.

    Keys that exactly the same sets publish lead to the same comparisons, so
    they become one, named after its sets; ``n`` tells how many they were.
    """
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costly = np.unpackbits(shared.value).astype(bool)
        seen: set[int] = set()  # copies within a task publish once
        keys: list[np.ndarray] = []
        owners: list[int] = []

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(k) for k in keys])
            flat, owner = np.concatenate(keys), np.repeat(np.arange(len(keys)), sizes)
            lane = (flat % _U(lanes)).astype(np.int32)
            order = np.argsort(lane, kind="stable")
            flat, owner, lane = flat[order], owner[order], lane[order]
            names = np.array(owners, dtype=np.int64)
            rows = []
            edges = np.searchsorted(lane, np.arange(lanes + 1))
            for i in np.flatnonzero(np.diff(edges)):
                here = owner[edges[i]:edges[i + 1]]
                starts = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
                rows.append((int(i), flat[edges[i]:edges[i + 1]].tobytes(), names[here[starts]].tobytes(),
                             np.diff(np.append(starts, len(here))).astype(np.uint32).tobytes()))
            keys.clear()
            owners.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3))],
                ["lane", "keys", "sets", "counts"])

        held = 0
        for batch in batches:
            for shingles in word_shingles(batch.column("text"), WIDTH):
                if len(shingles) and (name := set_name(shingles)) not in seen:
                    seen.add(name)
                    keys.append(published_keys(shingles, costly[(shingles >> _U(42)).astype(np.int64)]))
                    owners.append(name)
                    held += len(keys[-1])
                    if held > KEYS_PER_TASK:
                        yield packed()
                        held = 0
        if keys:
            yield packed()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = [], []
        for batch in batches:
            for k, s, c in zip(*(batch.column(n).to_pylist() for n in ("keys", "sets", "counts"))):
                keys.append(np.frombuffer(k, np.uint64))
                owners.append(np.repeat(np.frombuffer(s, np.int64), np.frombuffer(c, np.uint32)))
        if not keys:
            return
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key)
        key = key[order]
        again = np.concatenate([[False], key[1:] == key[:-1]])
        kept = again | np.concatenate([again[1:], [False]])
        key, owner = key[kept], owner[order][kept]
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])[:len(key)]
        key, owner = key[new], owner[new]
        if not len(key):
            return
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(start, len(key)))
        start, size = start[size > 1], size[size > 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(owner.view(np.uint64)))])
        members, at, times = np.unique(mix(sums[start + size] - sums[start] + size.astype(np.uint64)), return_index=True, return_counts=True)
        start, size = start[at], size[at]
        rows = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
        columns = np.repeat(members, size).view(np.int64), owner[rows], np.repeat(owner[start], size), np.repeat(times, size)
        for i in range(0, len(rows), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i:i + 100_000]) for x in columns], ["key", "set_id", "first", "n"])

    return (documents.select("text").mapInArrow(publish, "lane int, keys binary, sets binary, counts binary")
            .repartition(lanes, "lane").mapInArrow(match, "key long, set_id long, first long, n long")
            .groupBy("key", "set_id", "first").agg(F.sum("n").alias("n")))


def _may_be_similar(pairs: DataFrame, named: DataFrame) -> DataFrame:
    """Pairs (a, b) that their sketches do not rule out, with their documents."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([least_differences(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(
                batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())], dtype=np.int64)
            size_a, size_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            near = ((7 * apart <= size_a + size_b)
                    & (4 * np.minimum(size_a, size_b) >= 3 * np.maximum(size_a, size_b)))
            yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(near))

    for side in ("a", "b"):
        pairs = pairs.join(named.select(F.col("set_id").alias(side), F.col("doc_id").alias(f"doc_{side}"),
                                        F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.select("a", "b", "doc_a", "doc_b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(
        bound, "a long, b long, doc_a long, doc_b long")


def _texts_without_id(documents: DataFrame) -> DataFrame:
    """One text for each set of the rows without doc_id, with the set's name as doc_id."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [set_name(shingles) if len(shingles) else None for shingles in word_shingles(batch.column("text"), WIDTH)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column("text")], ["doc_id", "text"])

    return (documents.filter("doc_id is null").select("text").mapInArrow(name, "doc_id long, text string")
            .filter("doc_id is not null").dropDuplicates(["doc_id"]))


def _verify(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, by the texts of doc_a and doc_b."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Another row with the same doc_id may hold another text.
            kept = [similar(a, b) and set_name(a) == name_a and set_name(b) == name_b for a, b, name_a, name_b in zip(
                word_shingles(batch.column("text_a"), WIDTH), word_shingles(batch.column("text_b"), WIDTH),
                batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    # Few documents are wanted; most others are not even shuffled.
    texts = mark_possible(documents, "doc_id", wanted, "wanted").filter("wanted").drop("wanted")
    return (pairs.join(texts.withColumnsRenamed({"doc_id": "doc_b", "text": "text_b"}), "doc_b")
            .join(texts.withColumnsRenamed({"doc_id": "doc_a", "text": "text_a"}), "doc_a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct())


def _close_pairs(keys: DataFrame, groups: DataFrame, named: DataFrame, spanning: bool) -> DataFrame:
    """Pairs (a, b) that share a key, are in different groups and may be similar.

    The sets of a frequent key are compared in square blocks of ``BLOCK`` sets,
    so its work is spread over tasks, and only pairs that their sketches do not
    rule out become rows.  With ``spanning``, a block gives only the closest pairs that
    connect all its sets, so there are fewer pairs than sets.
    """
    labelled = keys.join(groups.select(F.col("node").alias("set_id"), "label"), "set_id").select("key", "set_id", "label")
    mixed = (labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"))
             .filter("low <> high").select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (labelled.join(mixed, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "label")
             .join(named.select("set_id", "n_shingles", "sketch"), "set_id")
             .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))

    def pairs_of(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        labels, sizes, i, j, own, key = (table[c].to_numpy() for c in ("label", "n_shingles", "i", "j", "own", "key"))
        sketches = [np.frombuffer(s, np.uint64) for s in table["sketch"].to_pylist()]
        short = np.stack([s if len(s) == WORDS else np.bitwise_xor.reduce(s.reshape(-1, WORDS)) for s in sketches])
        edges = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]), [True]]))

        def distances(row: int, others: np.ndarray) -> np.ndarray:
            """How far the sketches are apart, or ``FAR`` where the two sets can't be similar or meet in another block."""
            apart = np.bitwise_count(short[others] ^ short[row]).sum(axis=1, dtype=np.int32)
            near = (7 * apart <= sizes[others] + sizes[row]) & (4 * np.minimum(sizes[others], sizes[row]) >= 3 * np.maximum(sizes[others], sizes[row]))
            if i[row] != j[row]:
                near &= own[others] != own[row]
            if len(sketches[row]) > WORDS:
                for at in np.flatnonzero(near):
                    apart[at] = least_differences(sketches[row], sketches[others[at]])
                near &= 7 * apart <= sizes[others] + sizes[row]
            return np.where(near, apart, FAR)

        def tree(first: int, last: int) -> Iterator[tuple[int, int]]:
            """Sets are taken up one by one, each by its closest link to those taken before."""
            row, left = first, np.arange(first + 1, last)
            least, partner = np.full(len(left), FAR), np.full(len(left), first)
            while len(left):
                apart = np.where(labels[left] == labels[row], -1, distances(row, left))  # linked already
                closer = apart < least
                least[closer], partner[closer] = apart[closer], row
                at = int(np.argmin(least))
                row = int(left[at])
                if 0 <= least[at] < FAR:
                    yield int(partner[at]), row
                kept = np.arange(len(left)) != at
                left, least, partner = left[kept], least[kept], partner[kept]

        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if spanning:
                links = np.array(list(tree(first, last)), dtype=np.int64).reshape(-1, 2)
                yield links[:, 0], links[:, 1]
                continue
            for row in range(first, last):
                others = np.arange(row + 1, last)
                others = others[labels[others] != labels[row]]
                others = others[distances(row, others) < FAR]
                yield np.full(len(others), row), others

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            parts = list(pairs_of(table))
            if parts:
                ids = table["set_id"].to_numpy()
                x, y = (ids[np.concatenate(p)] for p in zip(*parts))
                pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            last = [held[c][-1] for c in ("key", "i", "j")]
            same = [held[c].to_numpy() == v.as_py() for c, v in zip(("key", "i", "j"), last)]
            cut = int(np.argmax(same[0] & same[1] & same[2]))  # a cell may go on in the next batch
            if cut:
                yield from found(held.slice(0, cut).combine_chunks())
                held = held.slice(cut)
        if held is not None and len(held):
            yield from found(held.combine_chunks())

    return cells.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` (distinct five-word shingles, A-Z
    lower-cased; a shorter text is one shingle) and ``component_id``, the
    smallest doc_id that can be reached over links, for every row.  A text that
    is null or has no words has no shingles and no links.  Rows without doc_id
    are linked like others.

    Links inside a group that is already connected are not all compared; every
    pair that could connect two groups is.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "near_duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    document_sets(documents).write.parquet(f"{folder}/sets")
    measured = spark.read.parquet(f"{folder}/sets")
    sets = measured.filter("n_shingles is not null").drop("cells")
    busy = (measured.filter("cells is not null").select(F.inline("cells")).groupBy("cell").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= FREQUENT).select("cell").toPandas()["cell"].to_numpy())
    frequent = np.zeros(CELLS, dtype=bool)
    frequent[busy] = True
    total = sets.agg(F.sum(F.least("n_shingles", F.lit(2 * KEYS)))).first()[0] or 0
    lanes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // KEYS_PER_TASK)
    _shared_keys(documents, frequent, lanes).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    # A set that only rows without doc_id have goes by its own name.
    _texts_without_id(documents).write.parquet(f"{folder}/unnamed")
    texts = documents.filter("doc_id is not null").unionByName(spark.read.parquet(f"{folder}/unnamed"))
    matched = keys.select("set_id").distinct()
    (mark_possible(sets, "set_id", matched, "matched").filter("matched").groupBy("set_id")
     .agg(F.coalesce(F.min("doc_id"), F.col("set_id")).alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
     .write.parquet(f"{folder}/named"))
    named = spark.read.parquet(f"{folder}/named")

    def linked(pairs: DataFrame, step: str) -> DataFrame:
        _may_be_similar(pairs, named).write.parquet(f"{folder}/{step}_pairs")
        _verify(spark.read.parquet(f"{folder}/{step}_pairs"), texts).write.parquet(f"{folder}/{step}_links")
        return spark.read.parquet(f"{folder}/{step}_links")

    # First each set is compared with one that it shares many keys with.
    likely = (keys.filter("set_id <> first").groupBy("set_id", "first").agg(F.sum("n").alias("n"))
              .groupBy(F.col("set_id").alias("b")).agg(F.max_by("first", F.struct("n", "first")).alias("a")))
    links = linked(likely, "first")
    groups = connected_components(matched, links, "set_id", "a", "b")

    # Then the closest pairs that would connect all sets of a key, which joins nearly all
    # that belong together, and last all pairs that share a key but no group yet.
    links = links.unionByName(linked(_close_pairs(keys, groups, named, spanning=True), "second"))
    groups = connected_components(matched, links, "set_id", "a", "b")
    compared = spark.read.parquet(f"{folder}/second_pairs").select("a", "b")
    _close_pairs(keys, groups, named, spanning=False).write.parquet(f"{folder}/rest")
    rest = spark.read.parquet(f"{folder}/rest").join(compared, ["a", "b"], "left_anti")
    groups = connected_components(matched, links.unionByName(linked(rest, "third")), "set_id", "a", "b")

    grouped = (sets.filter("n_shingles > 0").join(groups.withColumnsRenamed({"node": "set_id"}), "set_id", "left")
               .select("doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label")))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "label").select("doc_id", "n_shingles", "component_id")
            .unionByName(sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
