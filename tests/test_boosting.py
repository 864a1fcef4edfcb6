"""Boosted trees against splits found by trying all of them, and their law on
held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.churn import boosting as B
from tillwise.churn import models as M
from tillwise.operators.metrics import roc_auc

RNG = np.random.default_rng(5)


def brute_force_gain(values, first, second, at):
    left = values <= at
    parts = [(first[rows].sum(), second[rows].sum()) for rows in (left, ~left, left | ~left)]
    if min(parts[0][1], parts[1][1]) < B.LEAST_WEIGHT:
        return 0.0
    a, b, whole = (g * g / (h + B.PENALTY) for g, h in parts)
    return a + b - whole


def test_the_root_takes_the_best_split_of_the_allowed_features():
    data = RNG.integers(0, 6, (300, 3)).astype(np.uint8)
    first, second = RNG.normal(size=300) + (data[:, 1] > 2), RNG.random(300)
    allowed = np.array([True, True, False])
    tree = B.grow(data, first, second, np.ones(300, bool), allowed, 6, 3, lambda part: part)
    gains = {(f, b): brute_force_gain(data[:, f], first, second, b) for f in (0, 1) for b in range(5)}
    assert (tree.feature[0], tree.bin[0]) == max(gains, key=gains.get)
    assert np.isclose(tree.gain[0], max(gains.values())) and 2 not in tree.feature[tree.left >= 0]
    # Each leaf has the value that fits its rows, and rows are counted.
    found = B.values(tree, data)
    for value in np.unique(found):
        rows = found == value
        assert np.isclose(value, -first[rows].sum() / (second[rows].sum() + B.PENALTY))
    inner = tree.left >= 0
    assert tree.rows[0] == 300 and (tree.rows[inner] == tree.rows[tree.left[inner]] + tree.rows[tree.right[inner]]).all()


def test_tasks_together_grow_the_tree_of_one_task(spark, monkeypatch):
    rows = [(float(a), float(b), int(a * b > 12)) for a in range(12) for b in range(12)]
    train = spark.createDataFrame(rows, "a double, b double, churned int")
    edges = B.bin_edges(train, ["a", "b"])
    alone = B.boosted_trees(train, ["a", "b"], "churned", edges, 3, 3, 0.3, 1.1, 1.0, 1)
    monkeypatch.setattr(B, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(B, "ROUNDS_PER_STAGE", 2)
    together = B.boosted_trees(train, ["a", "b"], "churned", edges, 3, 3, 0.3, 1.1, 1.0, 1)
    for one, other in zip(alone, together, strict=True):
        assert all(np.allclose(x, y) for x, y in zip(one, other))


def test_tasks_exchange_only_what_the_next_splits_need():
    random = np.random.default_rng(3)
    data, slope = random.integers(0, 8, (500, 4)).astype(np.uint8), random.normal(size=500)
    allowed, sizes = np.array([False, True, True, False]), []

    def add_up(sums):
        sizes.append(len(sums))
        return sums

    tree = B.grow(data, slope, np.ones(500), np.ones(500, bool), allowed, 8, 1, add_up)
    # Two derivatives of 8 bins per node and feature, and a row count per node; leaves need one feature.
    assert sizes == [2 * 3 * 8 + 1, 2 * (2 * 8 + 1)]
    assert tree.feature[0] in (1, 2)
    left = data[:, tree.feature[0]] <= tree.bin[0]
    assert np.allclose(tree.value[1:], [-slope[side].sum() / (side.sum() + B.PENALTY) for side in (left, ~left)])


def test_spark_scores_as_the_trees_do(spark, tmp_path):
    rows = [(float(a), float(b), int(a + b > 9)) for a in range(10) for b in range(10)]
    train = spark.createDataFrame(rows, "a double, b double, churned int")
    model = M.boosted_model(train, ["a", "b"], M.ModelSettings(gbt_rounds=20, gbt_step=0.3))
    model.save(str(tmp_path / "model"))
    edges = B.bin_edges(train, ["a", "b"])
    trees = B.boosted_trees(train, ["a", "b"], "churned", edges, 20, 6, 0.3, 0.8, 0.8, M.SEED)
    data = np.array([[np.searchsorted(e, v) for e, v in zip(edges, row)] for row in rows], np.uint8)
    want = 1 / (1 + np.exp(-0.3 * sum(B.values(tree, data) for tree in trees)))
    found = M.score(M.PipelineModel.load(str(tmp_path / "model")), train, ["a", "b"]).orderBy("a", "b").toPandas()
    assert np.allclose(found["churn_probability"], want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_held_out_customers_are_told_apart(spark, folder):
    import os

    from tillwise.plans import churn_jobs

    scores = churn_jobs.gbt_train_score(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    assert roc_auc(scores).first()["roc_auc"] >= 0.95
    assert scores.where(~F.col("churn_probability").between(0, 1)).count() == 0
