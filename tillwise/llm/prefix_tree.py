"""The tree of all beginnings of conversations.

Conversations that begin with the same turns share these turns' nodes.  The
conversations are sorted by their turns and dealt out in ranges, so nearly every
node has all its conversations in one range.  A task walks through its range with
one stack, the node of each turn of the current conversation, and hands out a node
when the range leaves it.

Only the nodes where one range ends and the next begins lie in several.  These are
the beginnings that the two conversations at such a border share; how many turns
that are, per border, is all the tasks need to know of each other.  Everything
counted for a node is a sum, so the parts of a border node are added up afterwards.
What must count once for a node (it itself, as a child, and its words) counts in the
first range that holds it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import ensure_checkpoint_dir, ship_package

WORDS = r"[^\x20\x09-\x0D]+"
NODE = {
    "key": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends": pa.string(), "border": pa.bool_(),
}
NODE_SCHEMA = (
    "key binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends string, border boolean"
)
BATCH = 10_000


def shared_turns(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two conversations have in common from the start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Node:
    """A beginning that the current conversation has, with the sums so far."""

    __slots__ = ("key", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "new")

    def __init__(self, key: bytes, words: int, new: bool):
        self.key, self.words, self.new = key, words, new
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = None

    def end(self, conv_id: int | None) -> None:
        """Count a conversation that has no further turn."""
        text = str(conv_id).encode()
        if self.ends is None:
            self.ends, self.conv_id = hashlib.sha256(text), conv_id
        else:
            self.ends.update(b"," + text)
        self.n_convs += 1


def nodes_of_range(rows: Iterator[tuple], before: int, after: int) -> Iterator[tuple]:
    """All nodes of a sorted range of conversations (``conv_id``, the digest of
    every turn, its words).  The first conversation shares ``before`` turns with
    the last one of the range before, and the last one ``after`` turns with the
    first one of the next range."""
    stack: list[Node] = []
    path: list[bytes] = []
    first = True

    def leave(depth: int, border: int) -> Iterator[tuple]:
        """Hand out the nodes beyond ``depth``; those up to ``border`` turns go on
        in the next range."""
        while len(stack) > depth:
            node = stack.pop()
            level = len(stack)
            goes_on = level <= border
            if node.new and node.n_children == 0 and not goes_on:
                node.n_leaves = 1
            node.saved += (node.n_convs - node.new) * node.words
            if stack:
                above = stack[-1]
                above.n_convs += node.n_convs
                above.n_children += node.new
                above.n_leaves += node.n_leaves
                above.saved += node.saved
                if above.conv_id is None or node.conv_id is not None and node.conv_id < above.conv_id:
                    above.conv_id = node.conv_id
            yield (
                node.key, stack[-1].key if stack else None, node.conv_id, level, node.n_convs, node.n_children, node.n_leaves,
                node.saved, node.ends and node.ends.hexdigest(), goes_on or not node.new,
            )

    for conv_id, turns, words in rows:
        same = shared_turns(path, turns) if stack else -1
        yield from leave(same + 1, -1)
        for depth in range(same + 1, len(turns) + 1):
            key = hashlib.md5(stack[-1].key + turns[depth - 1]).digest() if depth else b""
            stack.append(Node(key, words[depth - 1] if depth else 0, not (first and depth <= before)))
        stack[-1].end(conv_id)
        path, first = turns, False
    yield from leave(0, after)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, as digests, with their words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(WORDS))
    turn = F.struct("turn", digest.alias("digest"), words.alias("words")).alias("at")
    paths = turns.select("conv_id", turn).groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    if conversations is not None:
        rest = conversations.select("conv_id").distinct().where("conv_id is not null").join(turns, "conv_id", "left_anti")
        paths = paths.unionByName(rest.withColumn("at", F.array().cast(paths.schema["at"].dataType)))
    return paths.select("conv_id", F.col("at.digest").alias("path"), F.col("at.words").alias("words"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other
    columns are left out.  Turns are taken by ``turn``, nulls first, equal ones in a
    fixed order.  Null roles and texts count as empty.  ``conversations`` may name
    (in ``conv_id``) conversations that count even without a turn.  Without any
    conversation there is no node, not even the root.

    Returns the smallest ``conv_id`` that begins so, ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes below without
    a child, or 1), ``saved_tokens`` (words that need not be processed again when
    every node below is processed once) and ``ends_sha256``, the hash of the ids that
    end here.

    A task holds the digests of one conversation's turns, 16 bytes each, and no text.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # Stored, so that the borders are those of the ranges that are walked through.
    paths = _paths(turns, conversations).repartitionByRange("path").sortWithinPartitions("path", "conv_id").checkpoint()
    ends = paths.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ranges = sorted(ends.collect())
    shared = [-1, *[shared_turns(a["high"], b["low"]) for a, b in zip(ranges, ranges[1:])], -1]
    borders = {row["range"]: (shared[i], shared[i + 1]) for i, row in enumerate(ranges)}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: list[int] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                at[:] = at or [batch.column(3)[0].as_py()]
                yield from zip(*(column.to_pylist() for column in batch.columns[:3]))

        rows_in = rows()
        start = next(rows_in, None)
        if start is None:
            return
        nodes = nodes_of_range(itertools.chain([start], rows_in), *borders[at[0]])
        while found := [*itertools.islice(nodes, BATCH)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), NODE.values())], [*NODE])

    nodes = paths.select("conv_id", "path", "words", F.spark_partition_id().alias("range")).mapInArrow(walk, NODE_SCHEMA).checkpoint()
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.where("border").groupBy("key", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("ends").alias("ends")
    )
    whole = nodes.where("not border").drop("border").unionByName(parts)
    parents = whole.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends", F.lit(nothing)).alias("ends_sha256")
    )
