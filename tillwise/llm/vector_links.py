"""Exact near-duplicate search among embeddings with cover trees.

Vectors are grouped by label, equal ones are merged, and each group is cut into
blocks of bounded size around a few pivots.  Every block becomes a cover tree:
nested levels of centres whose covering radius halves from level to level.  Two
nodes, from the roots down, are compared only if their centres are no farther
apart than both covering radii and the threshold distance together, so every
pair left out is proven to be below the threshold.

The blocks of a label are dealt to groups, and each pair of groups meets in a
task of its own.  A tree thus travels once per group instead of once per other
block, and a label with most of the vectors gives more tasks, not larger ones.
"""

from __future__ import annotations

import math
import pickle
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.session import ensure_checkpoint_dir, ship_package

THRESHOLD = 0.98
#: Vectors of a block on average; two blocks have one link matrix.
BLOCK = 1024
#: Vectors of a group, in bytes on average; a task holds two groups.
GROUP_BYTES = 16 << 20
#: Vectors around which blocks form; their number doesn't grow with the input.
PIVOTS = 8
#: Distances are compared with this margin, far above their rounding error.
MARGIN = 1e-6


class Node(NamedTuple):
    centre: int
    radius: float
    members: np.ndarray
    children: list[Node]


class Block(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    root: Node


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def grow(vectors: np.ndarray, members: np.ndarray, finest: float) -> Node:
    """A cover tree of unit vectors.  The first child of a node has the node's
    own centre.  Nodes of a radius up to ``finest`` have no children."""
    radius = float(distances(vectors[members], vectors[members[:1]]).max())
    children = []
    if radius > max(finest, MARGIN):
        step, rest = 2.0 ** (math.ceil(math.log2(radius)) - 1), members
        while len(rest):
            near = distances(vectors[rest], vectors[rest[:1]])[:, 0] <= step
            near[0] = True
            children.append(grow(vectors, rest[near], finest))
            rest = rest[~near]
    return Node(int(members[0]), radius, members, children)


def links_between(a: Block, b: Block, threshold: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have at least this cosine."""
    linked = np.zeros((len(a.ids), len(b.ids)), bool)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + MARGIN
    apart = distances(a.vectors[a.root.centre], b.vectors[b.root.centre])
    pairs = [(a.root, b.root)] if apart <= a.root.radius + b.root.radius + reach else []
    while pairs:
        x, y = pairs.pop()
        if not x.children and not y.children:
            linked[np.ix_(x.members, y.members)] = a.vectors[x.members] @ b.vectors[y.members].T >= threshold
            continue
        xs, ys = x.children or [x], y.children or [y]
        apart = distances(a.vectors[[n.centre for n in xs]], b.vectors[[n.centre for n in ys]])
        covered = np.array([n.radius for n in xs])[:, None] + np.array([n.radius for n in ys])
        pairs += [(xs[i], ys[j]) for i, j in np.argwhere(apart <= covered + reach)]
    return linked


def linked_rows(a: Block, b: Block, threshold: float) -> list[tuple[int, int, int]]:
    """For each vector with a link between the blocks: its id, how many other
    vectors (copies counted) it links to, and the smallest id it is connected
    with inside this pair of blocks."""
    linked = links_between(a, b, threshold)
    if a is b:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(rows, columns)]
    low_a, low_b, before = a.ids[rows], b.ids[columns], None
    largest = np.iinfo(np.int64).max
    while len(rows) and (before is None or (low_a != before).any()):
        before = low_a
        low_b = np.minimum(low_b, np.where(linked, low_a[:, None], largest).min(axis=0))
        low_a = np.minimum(low_a, np.where(linked, low_b, largest).min(axis=1))
    found = [*zip(a.ids[rows].tolist(), (linked @ b.copies[columns]).tolist(), low_a.tolist())]
    if a is not b:
        found += zip(b.ids[columns].tolist(), (a.copies[rows] @ linked).tolist(), low_b.tolist())
    return found


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links`` (other vectors of the
    same label with at least this cosine), ``component_id`` (smallest key
    reachable through links) and ``kept`` (whether that is the row itself).

    Rows with a null label, and vectors that are null, empty, zero or have null
    or non-finite components, link with nothing.  Vectors of different lengths
    don't link.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & _usable(F.col("vector")), F.lit(False))
    same = rows.where(usable).groupBy("label", "vector").agg(F.min("key").alias("id"), F.count("*").alias("copies"))
    same = same.checkpoint()
    blocks = _blocks(same, math.sqrt(max(0.0, 2 - 2 * threshold)))
    found = _compare(blocks, threshold).checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    same = same.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = rows.where(usable).join(same, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where(~usable).select("key", F.lit(0).cast("bigint"), "key")
    return joined.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept")
    )


def _blocks(same: DataFrame, reach: float) -> DataFrame:
    """Cover trees of about ``BLOCK`` vectors of one label and length around one
    pivot."""
    pivots = [row.vector for row in same.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]

    @F.arrow_udf("int")
    def nearest(column: pa.Array) -> pa.Array:
        own = column.value_lengths().to_numpy()
        result = np.zeros(len(column), np.int32)
        for length in np.unique(own):
            at = np.flatnonzero(own == length)
            if fitting := [p for p in pivots if len(p) == length]:
                centres = _unit_rows(pa.array(fitting, pa.list_(pa.float64())))
                result[at] = (_unit_rows(column.take(pa.array(at))) @ centres.T).argmax(axis=1)
        return pa.array(result)

    cell = ["label", "length", "pivot"]
    placed = same.withColumns({"length": F.size("vector"), "pivot": nearest("vector")})
    sizes = placed.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = placed.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def tree(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        units = _unit_rows(table["vector"])
        root = grow(units, np.arange(len(units)), reach / 2)
        ids, copies = (table[name].to_numpy() for name in ("id", "copies"))
        return pa.table({
            "label": table["label"][:1], "length": table["length"][:1], "block": pa.array([int(ids.min())], pa.int64()),
            "tree": pa.array([pickle.dumps(Block(ids, copies, units, root))], pa.binary()),
        })

    kind = f"label {same.schema['label'].dataType.simpleString()}, length int, block bigint, tree binary"
    columns = [*cell, "part", "id", "copies", "vector"]
    # Dealt anew, or all parts of a cell would stay in the task that counted it.
    dealt = placed.select(columns).repartition(*cell, "part")
    return dealt.groupBy(*cell, "part").applyInArrow(tree, kind).checkpoint()


def _compare(blocks: DataFrame, threshold: float) -> DataFrame:
    """The linked vectors of every two blocks of one label and length, as
    ``linked_rows`` gives them."""
    same = ["label", "length"]
    groups = F.ceil(F.count("*") * F.col("length") * (8 * BLOCK) / GROUP_BYTES)
    placed = blocks.join(blocks.groupBy(same).agg(groups.alias("groups")), same)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("block"), F.col("groups")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))
    met = met.select(*same, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "tree")

    def compared(table: pa.Table) -> pa.Table:
        own, trees = table["own"].to_numpy(), [pickle.loads(tree.as_py()) for tree in table["tree"]]
        if table["low"][0] == table["high"][0]:
            pairs = combinations_with_replacement(trees, 2)
        else:
            sides = [[trees[i] for i in np.flatnonzero(own == table[side][0].as_py())] for side in ("low", "high")]
            pairs = product(*sides)
        found = [row for a, b in pairs for row in linked_rows(a, b, threshold)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["id", "links", "low"])

    met = met.repartition(*same, "low", "high")  # not all groups of a label in one task
    return met.groupBy(*same, "low", "high").applyInArrow(compared, "id bigint, links bigint, low bigint")
