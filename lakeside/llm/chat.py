"""Chat formatting into a prefix tree of tokens.

Conversations that begin with the same turns share those turns' tokens.  The
tree is laid out depth first as one long sequence; each node carries the
position its first token has in a conversation, and the interval of the
sequence from which its tokens may be attended to.

A turn is written as ``<turn role>``, a line break, the text, a line break,
``</turn>`` and a line break.  Inside roles and texts the characters ``\\``,
``<`` and ``>`` are written as ``\\b``, ``\\l`` and ``\\g``, so no text can end a
turn or start one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeside.session import new_work_dir

ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
LEARNED_ROLE = "assistant"
#: Texts are tokenized in pieces of this many characters, which bounds the
#: tokenizer's work on texts without white space.
PIECE = 4096
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from lines of a base64 token and its rank."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def _running_total(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row in a total order.

    Rows are range-partitioned and each partition's total is added to those
    after it; the table of totals has one row per partition.
    """
    placed = rows.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    totals = placed.groupBy("__part").agg(F.sum(value).alias("__total"))
    before = totals.select("__part", F.coalesce(
        F.sum("__total").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    inside = F.sum(value).over(Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (placed.join(F.broadcast(before), "__part").withColumn(name, F.col("__before") + F.coalesce(inside, F.lit(0)))
            .drop("__part", "__before"))


def _tokenize(nodes: DataFrame, ranks: bytes) -> DataFrame:
    shared = nodes.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)

        def tokens(text: str) -> list[int]:
            return [t for i in range(0, len(text), PIECE) for t in encoding.encode_ordinary(text[i:i + PIECE])]

        for batch in batches:
            all_tokens, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head, body, tail = tokens(f"<turn {role}>\n"), tokens(text), tokens("\n</turn>\n")
                all_tokens.append(head + body + tail)
                learned = role == LEARNED_ROLE
                starts.append(len(head) if learned else 0)
                ends.append(len(head) + len(body) if learned else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("depth"), pa.array(all_tokens, pa.list_(pa.int32())),
                 pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["node", "depth", "tokens", "loss_start", "loss_end"])

    return nodes.mapInArrow(encode, "node string, depth int, tokens array<int>, loss_start int, loss_end int")


def format_conversations(conversations: DataFrame, ranks: bytes) -> tuple[DataFrame, DataFrame]:
    """The token tree and each conversation's way through it.

    The tree has one row per distinct beginning of a conversation: ``node``,
    ``depth`` (from 1), ``tokens``, the span ``loss_start`` to ``loss_end`` of
    its tokens to learn from (assistant texts), ``start``, the place of the
    first token in the depth-first sequence, ``position``, its position id, and
    ``visible_to``: tokens of the sequence from ``start`` up to there have this
    node among their ancestors or are in it, and may attend to it.  The other
    table has ``conv_id``, ``depth`` and ``node``.

    Null roles and texts count as empty.  Turns are ordered by turn, role and
    text, those without a turn number last; equal rows are separate turns.  Rows without ``conv_id`` form one
    conversation.  ``ranks`` is the content of a tiktoken vocabulary file.
    """
    spark = conversations.sparkSession
    folder = new_work_dir(spark, "conversation_tree")
    order = (Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = (conversations.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                                  escape(F.coalesce("text", F.lit(""))).alias("text"))
             .withColumn("depth", F.row_number().over(order)))
    # Two running hashes over (depth, turn) name the beginning up to this turn.
    for i in (1, 2):
        turns = turns.withColumn(f"h{i}", F.bit_xor(F.xxhash64(F.lit(i), "depth", "role", "text")).over(order))
    turns = turns.select("conv_id", "depth", "role", "text", F.concat(F.lpad(F.hex("h1"), 16, "0"), F.lpad(F.hex("h2"), 16, "0")).alias("node"))
    turns.write.parquet(f"{folder}/turns")
    turns = spark.read.parquet(f"{folder}/turns")

    nodes = turns.groupBy("node").agg(F.min("depth").alias("depth"), F.min("role").alias("role"), F.min("text").alias("text"))
    _tokenize(nodes, ranks).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    sizes = tokens.select("node", F.size("tokens").cast("long").alias("size"))

    # In the order of their ways through the tree, conversations that share a
    # beginning are neighbours; a node belongs where its first one is.
    ways = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("way"))
            .select(F.col("way.node").alias("way")).distinct())
    ranked = _running_total(ways.withColumn("one", F.lit(1)), ["way"], "one", "rank")
    steps = (ranked.select("rank", F.posexplode("way").alias("depth", "node")).join(sizes, "node")
             .withColumn("position", F.sum("size").over(Window.partitionBy("rank").orderBy("depth")) - F.col("size")))
    steps.write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    placed = steps.groupBy("node").agg(F.min("rank").alias("first"), F.min("depth").alias("depth"), F.min("size").alias("size"),
                                       F.min("position").alias("position"))
    placed = _running_total(placed, ["first", "depth"], "size", "start").checkpoint(eager=True)
    # A node's tokens are visible up to the end of the last way through it.
    ends = (steps.groupBy("rank").agg(F.max_by("node", "depth").alias("node"))
            .join(placed.select("node", (F.col("start") + F.col("size")).alias("end")), "node").select("rank", "end"))
    visible = steps.join(ends, "rank").groupBy("node").agg(F.max("end").alias("visible_to"))
    tree = tokens.join(placed.select("node", "start", "position"), "node").join(visible, "node")
    tree.write.parquet(f"{folder}/tree")
    return spark.read.parquet(f"{folder}/tree"), turns.select("conv_id", "depth", "node")


def read_turns(tree: DataFrame, ways: DataFrame, ranks: bytes) -> DataFrame:
    """Read roles, texts and learned texts back from the tokens.

    One row per turn: ``conv_id``, ``depth``, ``role``, ``text``, ``learned``
    (the text under the loss mask) and ``formatted_chars``.
    """
    shared = tree.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            tokens = batch.column("tokens").to_pylist()
            written = [encoding.decode_bytes(t).decode() for t in tokens]
            learned = [encoding.decode_bytes(t[a:b]).decode() for t, a, b in zip(
                tokens, batch.column("loss_start").to_pylist(), batch.column("loss_end").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(written, pa.string()), pa.array(learned, pa.string())],
                                             ["node", "written", "learned"])

    texts = tree.select("node", "tokens", "loss_start", "loss_end").mapInArrow(decode, "node string, written string, learned string")
    head = F.instr("written", ">")
    read = texts.select(
        "node", unescape(F.substring("written", F.lit(7), head - 7)).alias("role"),
        unescape(F.substring("written", head + 2, F.length("written") - head - 1 - len("\n</turn>\n"))).alias("text"),
        unescape(F.col("learned")).alias("learned"), F.length("written").alias("formatted_chars"))
    return ways.join(read, "node").drop("node")
