"""Second-order boosted trees on histograms.

Every feature is cut into bins once.  A tree then needs only, for each node and
bin, the sums of the first and second derivatives of the log loss; the best split
of a node follows from these sums.  The rows stay in the tasks that first read
them, as one byte per feature.  The tasks of a barrier stage add up their sums and
each derives the same tree from them, so a round moves a few hundred kilobytes
and starts no Spark job.  Such a stage starts anew when it loses an executor;
``ROUNDS_PER_STAGE`` bounds what is lost then.

The trained trees become a Spark ``GBTClassificationModel``, which scores rows in
the JVM and is saved, loaded and explained like any other Spark model.
"""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bins of a feature at most; features with fewer values have one bin each.
BINS = 128
#: An exchange between tasks takes about a quarter of a second, as long as the sums of
#: so many rows.
ROWS_PER_TASK = 2_000_000
ROUNDS_PER_STAGE = 50
#: Penalty on leaf values, and the second derivatives a leaf has at least.
PENALTY = 1.0
LEAST_WEIGHT = 1.0


class Tree(NamedTuple):
    """Nodes in order of creation, the root first.  ``left`` and ``right`` are -1 in
    leaves; a row goes left if its bin of ``feature`` is at most ``bin``."""

    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    right: np.ndarray


def bin_edges(rows: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """The highest value of every bin but the last, per feature."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(f, shares, 100 * bins).alias(f) for f in features]).first()
    return [np.unique(np.array(found[f] or [], float)) for f in features]


def best_splits(sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and bin of the best split of each node.

    ``sums`` holds both derivatives by node, feature and bin, ``allowed`` the
    features of this round.  The gain is not positive where no split helps.
    """
    left = sums.cumsum(axis=3)[..., :-1]
    whole = sums.sum(axis=3, keepdims=True)
    right = whole - left

    def score(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / (part[1] + PENALTY)

    gain = score(left) + score(right) - score(whole)
    gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT)] = 0
    gain[:, ~allowed] = 0
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    return gain.reshape(len(gain), -1)[range(len(gain)), best], best // gain.shape[2], best % gain.shape[2]


def grow(data: np.ndarray, first: np.ndarray, second: np.ndarray, drawn: np.ndarray, allowed: np.ndarray, bins: int, depth: int, add_up) -> Tree:
    """One tree on the rows ``drawn``; ``add_up`` sums an array over all tasks."""
    nodes: list[list] = []
    data, first, second = data[drawn], first[drawn], second[drawn]
    place = np.zeros(len(data), np.int64)  # each row's node among those of the level
    level = [None]
    for at in range(depth + 1):
        # Any one feature gives the sums of a node; the others are for splits.
        needed = np.flatnonzero(allowed & (at < depth) | (np.arange(len(allowed)) == 0))
        part = np.zeros((2, len(level), len(needed), bins))
        count = np.bincount(place, minlength=len(level)).astype(float)
        lowest = place * bins
        for j, f in enumerate(needed):
            key = lowest + data[:, f]
            for i, slope in enumerate((first, second)):
                part[i, :, j] = np.bincount(key, slope, len(level) * bins).reshape(-1, bins)
        together = add_up(np.append(part.ravel(), count))
        part, count = together[: part.size].reshape(part.shape), together[part.size :]
        whole = part[:, :, 0].sum(axis=2)
        gain, feature, cut = best_splits(part, allowed[needed])
        feature = needed[feature]
        split = (gain > 1e-9) & (at < depth)
        start, new = len(nodes), []
        for i, parent in enumerate(level):
            if parent is not None:
                nodes[parent[0]][parent[1]] = start + i
            nodes.append([-whole[0, i] / (whole[1, i] + PENALTY), gain[i], count[i], feature[i], cut[i], -1, -1])
            if split[i]:
                new += [(start + i, 5), (start + i, 6)]
        if not new:
            break
        stays = split[place]
        data, first, second, place = data[stays], first[stays], second[stays], place[stays]
        right = data[np.arange(len(data)), feature[place]] > cut[place]
        place = 2 * (np.cumsum(split) - 1)[place] + right
        level = new
    columns = list(zip(*nodes))
    return Tree(*(np.array(c, float) for c in columns[:3]), *(np.array(c, np.int64) for c in columns[3:]))


def values(tree: Tree, data: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches."""
    node, rows = np.zeros(len(data), np.int64), np.arange(len(data))
    while (inner := tree.left[node] >= 0).any():
        right = data[rows, tree.feature[node]] > tree.bin[node]
        node = np.where(inner, np.where(right, tree.right[node], tree.left[node]), node)
    return tree.value[node]


def _added_up(part: np.ndarray) -> np.ndarray:
    """The sum of an array over all tasks of the stage."""
    task = BarrierTaskContext.get()
    if len(task.getTaskInfos()) == 1:
        return part
    return sum(np.frombuffer(base64.b64decode(text)) for text in task.allGather(base64.b64encode(part.tobytes()).decode()))


def boosted_trees(
    rows: DataFrame, features: list[str], label: str, edges: list[np.ndarray], rounds: int, depth: int, step: float,
    row_share: float, feature_share: float, seed: int,
) -> list[Tree]:
    """Trees of all rounds.  Each is grown on a random ``row_share`` of the rows and
    ``feature_share`` of the features, drawn anew per round."""
    bins = max(len(e) for e in edges) + 1
    n_drawn = max(1, round(feature_share * len(features)))
    # Sorted, so that a task that runs again draws the same rows.
    parts = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK)))
    dealt = rows.select(*features, F.col(label).cast("double").alias(label)).repartition(parts, *features)
    dealt = dealt.sortWithinPartitions(*features, label)
    trees: list[Tree] = []

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, labels = [np.empty((0, len(features)), np.uint8)], [np.empty(0)]
        for batch in batches:
            columns = [np.searchsorted(e, c.to_numpy(zero_copy_only=False)) for e, c in zip(edges, batch.columns)]
            data.append(np.stack(columns, axis=1).astype(np.uint8))
            labels.append(batch.columns[-1].to_numpy(zero_copy_only=False))
        data, target = np.concatenate(data), np.concatenate(labels)
        margin = np.zeros(len(data))
        for tree in trees:
            margin += step * values(tree, data)
        part = BarrierTaskContext.get().partitionId()
        for number in range(len(trees), min(rounds, len(trees) + ROUNDS_PER_STAGE)):
            allowed = np.zeros(len(features), bool)
            allowed[np.random.default_rng([seed, number]).permutation(len(features))[:n_drawn]] = True
            drawn = np.random.default_rng([seed, number, part]).random(len(data)) < row_share
            chance = 1 / (1 + np.exp(-margin))
            tree = grow(data, chance - target, chance * (1 - chance), drawn, allowed, bins, depth, _added_up)
            margin += step * values(tree, data)
            if part == 0:
                yield pa.RecordBatch.from_pylist([{"round": number, "tree": [list(map(float, c)) for c in tree]}])

    while len(trees) < rounds:
        found = dealt.mapInArrow(train, "round bigint, tree array<array<double>>", barrier=True).collect()
        for row in sorted(found):
            columns = row["tree"]
            trees.append(Tree(*map(np.array, columns[:3]), *(np.array(c, np.int64) for c in columns[3:])))
    return trees


def as_spark_model(
    spark: SparkSession, trees: list[Tree], features: list[str], edges: list[np.ndarray], step: float, path: str
) -> GBTClassificationModel:
    """The trees as a Spark model, whose files are written to ``path``.  Spark takes
    the churn probability from twice the weighted sum, hence the half step."""
    nodes = []
    for number, tree in enumerate(trees):
        for i, (value, gain, rows, feature, cut, left, right) in enumerate(zip(*(c.tolist() for c in tree))):
            inner = left >= 0
            split = (feature, [float(edges[feature][cut])], -1) if inner else (-1, [], -1)
            nodes.append((number, (i, value, 0.0, [rows, 0.0, 0.0], int(rows), gain if inner else -1.0, left, right, split)))
    node = (
        "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, leftChild int, "
        "rightChild int, split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
    )

    def about(kind: str, uid: str, **more: object) -> str:
        params = {"timestamp": 0, "sparkVersion": spark.version, "uid": uid, "paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", **params, **more})

    model = about("classification.GBTClassificationModel", "boosted_trees", numFeatures=len(features), numTrees=len(trees))
    weights = [(i, about("regression.DecisionTreeRegressionModel", f"tree_{i}"), step / 2) for i in range(len(trees))]
    spark.createDataFrame(nodes, f"treeID int, nodeData struct<{node}>").coalesce(1).write.parquet(f"{path}/data")
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return GBTClassificationModel.load(path)
