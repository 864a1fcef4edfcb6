"""Minority oversampling (SMOTE) as a Spark job.

Each synthetic row is a + g (b - a) for a minority row a, one of its k nearest
other minority rows b and a gap 0 <= g < 1.  Which a, b and g are used is
fixed by seeded hashes of the row ids, so reruns on any cluster layout give
the same rows.  The number of synthetic rows per parent is fixed by
arithmetic (every parent gets the same count, give or take one), so the
output classes are exactly equal and no parent is a hot key.

Nearest neighbours:

* exact (``nearest_neighbours``): a k-d tree cuts the space of all features into
  leaves with about equally many rows.  Each row first searches its own leaf, then
  just the leaves whose box is no farther than the k-th row found there.  Rows with
  k equals need no search.
* approximate (``smote_balance_approx``): rows are ordered along seeded random
  projections and cut into blocks of bounded size; neighbours are searched in
  a block and its two adjacent blocks, and the best candidates of all
  projections are kept.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle
from tillwise.operators.ranking import global_position

# The neighbour search runs in Python workers; ship this module's code with
# the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 5
SEED = 42
# Minority rows of a leaf, leaves at most, and rows per leaf in the sample that places the
# cuts; it is collected, so these two bound what the driver holds.
LEAF_ROWS = 1000
MOST_LEAVES = 50_000
SAMPLED_PER_LEAF = 16
# Visitors that search a leaf together, in rows per row of the leaf.
VISITORS = 8
APPROX_BLOCK = 4096
APPROX_PROJECTIONS = 3
_UNIT = float(1 << 52)


class MinorityTooSmallError(ValueError):
    """The minority class has too few rows to have k neighbours."""


def nearest_rows(
    q: np.ndarray, qids: np.ndarray, r: np.ndarray, rids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``r`` and squared distances of the k nearest rows of every
    row of ``q``, nearest first; ties go to the row that comes first in ``r``.  A
    row is no neighbour of itself (equal ids).  Missing neighbours have an
    infinite distance."""
    at = np.zeros((len(q), min(k, len(r))), np.int64)
    apart = np.full(at.shape, np.inf)
    block = max(1, 4_000_000 // max(1, r.size))
    for s in range(0, len(q), block):
        d = ((q[s : s + block, None, :] - r[None, :, :]) ** 2).sum(axis=2)
        d[qids[s : s + block, None] == rids[None, :]] = np.inf
        at[s : s + block] = np.argsort(d, axis=1, kind="stable")[:, :k]
        apart[s : s + block] = np.take_along_axis(d, at[s : s + block], axis=1)
    return at, apart


_FOUND = "array<struct<dist: double, id: string, point: array<double>>>"


def _found(at: np.ndarray, apart: np.ndarray, points: np.ndarray, ids: np.ndarray) -> list[list[dict]]:
    return [
        [{"dist": d, "id": ids[j], "point": points[j]} for j, d in zip(row, dists) if np.isfinite(d)]
        for row, dists in zip(at, apart)
    ]


class Boxes(NamedTuple):
    """A k-d tree: inner nodes halve the rows along the feature where they spread most.
    ``low`` and ``high`` hold the values that occur below each node."""

    feature: np.ndarray
    at: np.ndarray
    left: np.ndarray  # -1 in leaves
    right: np.ndarray
    low: np.ndarray
    high: np.ndarray


def split_space(sample: np.ndarray, leaf_rows: int) -> Boxes:
    """Halve a sample until parts have ``leaf_rows`` rows or no feature tells their rows
    apart.  The boxes are still unknown."""
    nodes: list[list[float]] = []
    waiting = [(sample, -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        nodes.append([0, 0.0, -1, -1])
        if len(rows) <= leaf_rows:
            continue
        ordered = np.sort(rows, axis=0)
        feature = int((ordered[-1] - ordered[0]).argmax())
        column = ordered[:, feature]
        at = column[(len(column) - 1) // 2]
        if at == column[-1]:  # more than half are tied at the top
            below = column[column < at]
            if not len(below):
                continue
            at = below[-1]
        nodes[-1][:2] = feature, at
        left = rows[:, feature] <= at
        waiting += [(rows[left], len(nodes) - 1, 2), (rows[~left], len(nodes) - 1, 3)]
    feature, at, left, right = (np.array(column) for column in zip(*nodes))
    none = np.full((len(nodes), sample.shape[1]), np.inf)
    return Boxes(feature.astype(int), at, left.astype(int), right.astype(int), none, -none)


def leaf_of(tree: Boxes, points: np.ndarray) -> np.ndarray:
    node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    while (inner := tree.left[node] >= 0).any():
        left = points[rows, tree.feature[node]] <= tree.at[node]
        node = np.where(inner, np.where(left, tree.left[node], tree.right[node]), node)
    return node


def near_leaves(tree: Boxes, points: np.ndarray, reach: np.ndarray) -> list[list[int]]:
    """For each point, the leaves whose box is no farther than ``reach`` (squared)."""
    found: list[list[int]] = [[] for _ in points]
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        outside = np.maximum(0, np.maximum(tree.low[node] - points[rows], points[rows] - tree.high[node]))
        rows = rows[(outside**2).sum(axis=1) * (1 - 1e-9) <= reach[rows]]
        if tree.left[node] >= 0:
            waiting += [(tree.left[node], rows), (tree.right[node], rows)] if len(rows) else []
        else:
            for row in rows:
                found[row].append(int(node))
    return found


def nearest_neighbours(
    minority: DataFrame, features: list[str], k: int = NEIGHBOURS, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """``customer_id``, the features, and ``neighbours``: the k nearest other
    minority rows as feature arrays, by distance, then id.  Exact at any size."""
    rows = minority.select("customer_id", F.array(*[F.col(f).cast("double") for f in features]).alias("point"))
    # Rows with k equals have these as neighbours; of more no one needs to know.
    equals = Window.partitionBy("point")
    copies = rows.withColumn("copy", F.row_number().over(equals.orderBy("customer_id"))).where(F.col("copy") <= k + 1)
    known = copies.select("customer_id", "point", (F.max("copy").over(equals) > k).alias("crowded")).checkpoint()
    crowded = known.where("crowded").select("point").distinct()
    easy = rows.join(crowded, "point", "left_semi").select("customer_id", "point", F.array_repeat("point", k).alias("neighbours"))

    n = known.count()
    leaves = min(MOST_LEAVES, math.ceil(n / leaf_rows))
    # The sample only says where to cut; a bad cut costs time, not neighbours.
    sample = known.orderBy(F.xxhash64(F.lit(SEED), "customer_id")).limit(SAMPLED_PER_LEAF * leaves).select("point").collect()
    tree = split_space(np.array([row.point for row in sample], float).reshape(-1, len(features)), max(1, len(sample) // leaves))

    @F.pandas_udf("bigint")
    def leaf(points: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(tree, np.stack(points)) if len(points) else [], dtype="int64")

    placed = known.withColumn("leaf", leaf("point")).checkpoint()
    ends = placed.groupBy("leaf").agg(*[end(F.get("point", F.lit(i))) for end in (F.min, F.max) for i in range(len(features))]).collect()
    for number, *bounds in ends:
        tree.low[number], tree.high[number] = np.split(np.array(bounds), 2)
    for node in reversed(range(len(tree.left))):  # children come after their parents
        if tree.left[node] >= 0:
            below = [tree.left[node], tree.right[node]]
            tree.low[node], tree.high[node] = tree.low[below].min(axis=0), tree.high[below].max(axis=0)
    tasks = max(1, len(ends))

    def own_leaf(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("customer_id", kind="stable")
        asking = pdf[~pdf["crowded"]]
        if asking.empty:
            return pd.DataFrame({name: [] for name in ("customer_id", "point", "leaves", "found")}, dtype=object)
        points, ids = np.stack(asking["point"]), asking["customer_id"].to_numpy()
        others, their_ids = np.stack(pdf["point"]), pdf["customer_id"].to_numpy()
        at, apart = nearest_rows(points, ids, others, their_ids, k)
        reach = apart[:, -1] if at.shape[1] == k else np.full(len(asking), np.inf)
        near = [[leaf for leaf in row if leaf != own] for row, own in zip(near_leaves(tree, points, reach), asking["leaf"])]
        return asking[["customer_id", "point"]].assign(leaves=near, found=_found(at, apart, others, their_ids))

    def other_leaf(asking: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or pdf.empty:
            return pd.DataFrame({"customer_id": [], "found": []}, dtype=object)
        pdf = pdf.sort_values("customer_id", kind="stable")
        points, ids = np.stack(pdf["point"]), pdf["customer_id"].to_numpy()
        at, apart = nearest_rows(np.stack(asking["point"]), asking["customer_id"].to_numpy(), points, ids, k)
        return pd.DataFrame({"customer_id": asking["customer_id"], "found": _found(at, apart, points, ids)})

    schema = f"customer_id string, point array<double>, leaves array<bigint>, found {_FOUND}"
    begun = placed.repartition(tasks, "leaf").groupBy("leaf").applyInPandas(own_leaf, schema).checkpoint()
    # A leaf that many rows visit is copied to several groups of visitors.
    asking = begun.select("customer_id", "point", F.explode("leaves").alias("leaf"))
    visits = asking.groupBy("leaf").agg(F.ceil(F.count("*") / (VISITORS * leaf_rows)).alias("groups"))
    asking = asking.join(visits, "leaf").withColumn("group", F.pmod(F.xxhash64("customer_id"), "groups")).drop("groups")
    asked = placed.join(visits, "leaf").withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1))).drop("groups")
    more = [side.repartition(tasks, "leaf", "group").groupBy("leaf", "group") for side in (asking, asked)]
    found = begun.select("customer_id", "found").union(more[0].cogroup(more[1]).applyInPandas(other_leaf, f"customer_id string, found {_FOUND}"))
    best = found.groupBy("customer_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("best"))
    searched = begun.join(best, "customer_id").select("customer_id", "point", F.col("best.point").alias("neighbours"))
    return searched.union(easy).select("customer_id", *[F.get("point", F.lit(i)).alias(f) for i, f in enumerate(features)], "neighbours")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """The k best (distance, then neighbour id) candidates of every query, as
    feature arrays in that order.  A query has at most k candidates per
    projection, so every group here is small."""
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("dist", "nbr_id"))
    top = candidates.withColumn("_r", rank).filter(F.col("_r") <= k)
    return top.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "nbr"))), lambda s: s["nbr"]).alias("neighbours")
    )


def approx_neighbours(
    minority: DataFrame,
    features: list[str],
    k: int = NEIGHBOURS,
    block_rows: int = APPROX_BLOCK,
    projections: int = APPROX_PROJECTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Approximate k nearest neighbours with bounded groups (see module doc)."""
    rng = np.random.default_rng(seed)
    cols = ["customer_id", *features]
    base = minority.select(*cols)
    candidates = []
    for p in range(projections):
        w = rng.normal(size=len(features))
        proj = sum(F.col(f) * float(w[i]) for i, f in enumerate(features))
        ranked = global_position(base.withColumn("_proj", proj), [F.col("_proj"), F.col("customer_id")], "_pos")
        blocked = ranked.withColumn("_block", F.floor((F.col("_pos") - 1) / block_rows).cast("bigint"))
        # Each row is a query in its own block and a reference in the two next to it.
        spread = blocked.select(
            *cols, F.col("_block").alias("_home"), F.explode(F.array(F.col("_block") - 1, F.col("_block"), F.col("_block") + 1)).alias("_group")
        )

        def search(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("customer_id", kind="stable")
            r = pdf[features].to_numpy(dtype=float)
            rids = pdf["customer_id"].to_numpy()
            home = pdf[pdf["_home"] == pdf["_group"]]
            if home.empty:
                return pd.DataFrame({name: [] for name in ("customer_id", "nbr_id", "dist", "nbr")}, dtype=object)
            at, apart = nearest_rows(home[features].to_numpy(dtype=float), home["customer_id"].to_numpy(), r, rids, k)
            near = np.isfinite(apart)
            return pd.DataFrame({
                "customer_id": np.repeat(home["customer_id"].to_numpy(), near.sum(axis=1)),
                "nbr_id": rids[at[near]], "dist": apart[near], "nbr": list(r[at[near]]),
            })

        found = spread.groupBy("_group").applyInPandas(
            search, "customer_id string, nbr_id string, dist double, nbr array<double>"
        )
        candidates.append(found)
    union = candidates[0]
    for c in candidates[1:]:
        union = union.unionByName(c)
    best = union.dropDuplicates(["customer_id", "nbr_id"])
    return base.join(_top_k_per_query(best, k), "customer_id")


def _synthesise(with_neighbours: DataFrame, features: list[str], gap: int, n_min: int, label: str, minority_class: int, seed: int, k: int) -> DataFrame:
    base, extra = divmod(gap, n_min)
    ranked = global_position(
        with_neighbours, [F.xxhash64(F.lit(seed), F.col("customer_id")), F.col("customer_id")], "_pos"
    )
    count = F.lit(base) + F.when(F.col("_pos") <= extra, 1).otherwise(0)
    exploded = ranked.withColumn("_count", count).filter(F.col("_count") > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_s")
    )
    n_nb = F.size("neighbours")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id"), F.col("_s"), F.lit("neighbour")), n_nb)
    gap_frac = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("customer_id"), F.col("_s")), F.lit(1 << 52)) / F.lit(_UNIT)
    b = F.element_at(F.col("neighbours"), (pick + 1).cast("int"))
    a = F.array(*[F.col(f) for f in features])
    made = exploded.select(
        F.zip_with(a, b, lambda x, y: x + gap_frac * (y - x)).alias("_v")
    )
    return made.select(
        *[F.col("_v")[i].alias(f) for i, f in enumerate(features)],
        F.lit(minority_class).cast("int").alias(label),
        F.lit(True).alias("is_synthetic"),
    )


def smote_balance(
    train: DataFrame,
    features: list[str],
    label: str = "churned",
    k: int = NEIGHBOURS,
    seed: int = SEED,
    approximate: bool = False,
    leaf_rows: int = LEAF_ROWS,
    block_rows: int = APPROX_BLOCK,
) -> DataFrame:
    """Train rows (``is_synthetic`` false) plus synthetic minority rows until
    both classes (0 and 1) are equal.

    Fails when a class has k rows or fewer, since its rows then lack k
    neighbours.  The neighbour search is exact unless ``approximate`` is true.
    """
    counts = {0: 0, 1: 0} | {int(r[label]): int(r["n"]) for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    minority_class = min(counts, key=lambda c: (counts[c], c))
    n_min, n_maj = counts[minority_class], max(counts.values())
    if n_min <= k:
        raise MinorityTooSmallError(f"minority class has {n_min} rows; need more than {k}")
    original = train.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias(label), F.lit(False).alias("is_synthetic"))
    if n_min == n_maj:
        return original
    minority = train.filter(F.col(label) == minority_class).select(
        "customer_id", *[F.col(f).cast("double").alias(f) for f in features]
    )
    if approximate:
        nb = approx_neighbours(minority, features, k, block_rows=block_rows, seed=seed)
    else:
        nb = nearest_neighbours(minority, features, k, leaf_rows)
    synthetic = _synthesise(nb, features, n_maj - n_min, n_min, label, minority_class, seed, k)
    return original.unionByName(synthetic)
