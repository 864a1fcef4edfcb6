"""Churn preparation, models, metrics, attributions and scoring on the small
tables: shares, balance, exact laws of the attributions, metrics against SQL,
and batch against streaming scoring."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.churn import explain as X
from tillwise.churn import models as M
from tillwise.churn import smote as S
from tillwise.churn.shapley import expected_score, leaves
from tillwise.operators import metrics as MT
from tillwise.plans import churn_jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return churn_jobs.churn_run(spark, small_dir)


def test_split_keeps_class_shares(run):
    counts = {
        (r["split"], r["churned"]): r["n"]
        for r in run.split().groupBy("split", "churned").count().withColumnRenamed("count", "n").collect()
    }
    total = sum(counts.values())
    test_total = sum(v for (s, _), v in counts.items() if s == "test")
    assert test_total == math.ceil(0.2 * total)
    for c in (0, 1):
        whole = counts.get(("train", c), 0) + counts.get(("test", c), 0)
        share = test_total * whole / total
        assert math.floor(share) <= counts.get(("test", c), 0) <= math.ceil(share)


def test_smote_balances_with_rows_inside_the_minority_range(run):
    balanced = run.balanced()
    per_class = {r["churned"]: r["count"] for r in balanced.groupBy("churned").count().collect()}
    assert per_class[0] == per_class[1]
    train = run.train()
    minority = min(
        (r["churned"] for r in train.groupBy("churned").count().collect()),
        key=lambda c: train.filter(F.col("churned") == c).count(),
    )
    bounds = train.filter(F.col("churned") == minority).agg(
        *[F.min(f).alias(f"lo_{f}") for f in run.features], *[F.max(f).alias(f"hi_{f}") for f in run.features]
    ).first()
    synth = balanced.filter("is_synthetic")
    assert synth.filter(F.col("churned") != minority).count() == 0
    for f in run.features:
        out = synth.filter((F.col(f) < bounds[f"lo_{f}"] - 1e-9) | (F.col(f) > bounds[f"hi_{f}"] + 1e-9)).count()
        assert out == 0, f


def _neighbour_lists(df) -> dict:
    return {r["customer_id"]: [tuple(v) for v in r["neighbours"]] for r in df.collect()}


@pytest.mark.parametrize("leaf_rows, offset", [(7, 0.0), (13, 1e9), (1000, 0.0)])
def test_neighbour_search_equals_brute_force(spark, leaf_rows, offset):
    # Made-up points with repeated coordinates, so many distances tie and the
    # neighbour id must break the tie; also far from zero.
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 9, size=(80, 2)).astype(float) + offset
    ids = [f"c{i:03d}" for i in range(len(pts))]
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in zip(ids, pts)], "customer_id string, x double, y double")
    want = {}
    for i, q in enumerate(pts):
        order = sorted((float(((pts[j] - q) ** 2).sum()), ids[j], j) for j in range(len(pts)) if j != i)
        want[ids[i]] = [tuple(pts[j]) for _, _, j in order[:5]]
    assert _neighbour_lists(S.nearest_neighbours(rows, ["x", "y"], 5, leaf_rows)) == want


@pytest.mark.parametrize("classes", [(3, 3), (0, 8), (5, 40)])
def test_small_minorities_are_refused(spark, classes):
    rows = [(f"c{i}", float(i), label) for label, n in enumerate(classes) for i in range(n)]
    with pytest.raises(S.MinorityTooSmallError):
        S.smote_balance(spark.createDataFrame(rows, "customer_id string, x double, churned int"), ["x"])


def test_equal_rows_need_no_search(spark, monkeypatch):
    """Half of the rows are equal and all spend the same."""
    rng = np.random.default_rng(2)
    points = [(5.0, 1.0, 1.0)] * 300 + [(5.0, *map(float, p)) for p in rng.integers(0, 40, (300, 2))]
    searched = []
    monkeypatch.setattr(S, "split_space", lambda sample, rows, real=S.split_space: searched.append(len(sample)) or real(sample, rows))
    rows = spark.createDataFrame([(f"c{i:03d}", *p) for i, p in enumerate(points)], "customer_id string, monetary double, x double, y double")
    found = _neighbour_lists(S.nearest_neighbours(rows, ["monetary", "x", "y"], 5, 20))
    assert len(found) == 600 and searched[0] <= 306
    for i, p in enumerate(points):
        order = sorted((sum((a - b) ** 2 for a, b in zip(p, q)), j) for j, q in enumerate(points) if j != i)
        assert found[f"c{i:03d}"] == [points[j] for _, j in order[:5]]


def test_approximate_neighbours_are_mostly_the_nearest(run):
    """Blocks far smaller than the class, so that most rows are out of sight."""
    rows = run.train().where("churned = 0").select("customer_id", *run.features)
    exact = _neighbour_lists(S.nearest_neighbours(rows, run.features))
    found = _neighbour_lists(S.approx_neighbours(rows, run.features, block_rows=20))
    assert found.keys() == exact.keys() and len(exact) > 100
    hits = sum(len({*found[c]} & {*exact[c]}) for c in exact)
    assert hits >= 0.9 * sum(len({*near}) for near in exact.values())


def test_smote_does_not_depend_on_the_leaves(run):
    whole, sliced = (S.smote_balance(run.train(), run.features, leaf_rows=n) for n in (10**6, 20))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, sliced.collect()))


def test_metrics_match_sql(spark, run, small_dir):
    scored = run.predictions()
    con = duck(small_dir)
    con.register("scored", scored.select("actual_churn", "predicted_churn", "churn_probability").toPandas())
    assert_same(MT.binary_metrics(scored), con, MT.BINARY_METRICS_SQL)
    assert_same(MT.roc_auc(scored), con, MT.ROC_AUC_SQL)


def test_binned_auc_is_close_to_exact(run):
    scored = run.predictions()
    exact = MT.roc_auc(scored).first()["roc_auc"]
    binned = MT.roc_auc_binned(scored).first()["roc_auc"]
    assert abs(exact - binned) < 0.01


def test_roc_curve_ends_at_one(run):
    pts = MT.roc_curve(run.predictions()).collect()
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))


def _logit(p: float) -> float:
    p = min(max(p, 1e-15), 1 - 1e-15)
    return math.log(p / (1 - p))


def test_linear_attributions_add_up_to_the_log_odds(run):
    model = run.model(M.LOGISTIC)
    means = X.scaled_means(model, run.balanced(), run.features)
    base = X.linear_base(model, means)
    sums = {r["customer_id"]: r["s"] for r in run.linear_attributions().groupBy("customer_id").agg(F.sum("attribution").alias("s")).collect()}
    probs = {r["customer_id"]: r["churn_probability"] for r in run.scores(M.LOGISTIC).collect()}
    assert sums.keys() == probs.keys()
    for cid, p in probs.items():
        if 1e-12 < p < 1 - 1e-12:
            assert abs(base + sums[cid] - _logit(p)) < 1e-6


@pytest.mark.parametrize("name", [M.FOREST, M.BOOSTED])
def test_tree_attributions_add_up_to_the_score(spark, run, name):
    tables = X.tree_tables(spark, run.model(name), run.model_path(name))
    base = expected_score(leaves(tables))
    attr = run.tree_attributions(name)
    sums = {r["customer_id"]: r["s"] for r in attr.groupBy("customer_id").agg(F.sum("attribution").alias("s")).collect()}
    probs = {r["customer_id"]: r["churn_probability"] for r in run.scores(name).collect()}
    assert sums.keys() == probs.keys()
    for cid, p in probs.items():
        if name == M.FOREST:
            assert abs(base + sums[cid] - p) < 1e-9
        elif 1e-12 < p < 1 - 1e-12:
            assert abs(base + sums[cid] - _logit(p)) < 1e-6


def test_importance_and_reasons_follow_the_attributions(run):
    attr = run.chosen_attributions()
    imp = X.feature_importance(attr).collect()
    assert [r["rank"] for r in imp] == list(range(1, len(run.features) + 1))
    pdf = attr.toPandas()
    want = pdf.assign(a=pdf["attribution"].abs()).groupby("feature")["a"].mean()
    for r in imp:
        assert abs(r["mean_abs_attribution"] - want[r["feature"]]) < 1e-12
    spread = X.attribution_spread(attr).toPandas().set_index("feature")
    for f, g in pdf.groupby("feature"):
        q = np.quantile(g["attribution"].to_numpy(), [0, 0.25, 0.5, 0.75, 1.0])
        assert np.allclose(spread.loc[f, ["min_attr", "q25", "median", "q75", "max_attr"]].to_numpy(dtype=float), q)
    reasons = X.top_reasons(attr).toPandas()
    first = reasons[reasons["rank"] == 1].set_index("customer_id")["attribution"]
    assert np.allclose(first.sort_index().to_numpy(), pdf.groupby("customer_id")["attribution"].max().sort_index().to_numpy())
