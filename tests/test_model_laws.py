"""Typed answers and laws of the headline figures, the model inputs and the model
comparison.  All rows are made up for the tests, unless a run of the job is named."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillwise.churn import models as M
from tillwise.churn import prepare as P
from tillwise.churn.scaling import SCALED_SUFFIX, collect_parameters, scaler_stage, scaling_parameters
from tillwise.operators import metrics as MT
from tillwise.plans import churn_jobs


def test_states_are_numbered_by_code_point(spark):
    states = ["b", "B", None, "UNKNOWN", "Ä", "b", "🜁", "ﬀ"]
    customers = spark.createDataFrame([(str(i), s) for i, s in enumerate(states)], "customer_id string, state string")
    rows = P.encode_states(customers, P.state_codes(customers)).select("customer_id", "state_key", "state_enc").collect()
    names = sorted({s or "UNKNOWN" for s in states})
    assert {(r.state_key, r.state_enc) for r in rows} == {(name, i) for i, name in enumerate(names)} and len(rows) == len(states)


def test_classes_before_and_after_balancing(spark):
    customers = spark.createDataFrame([(i, int(i < 3)) for i in range(10)], "customer_id int, churned int")
    split = customers.withColumn("split", F.when(F.col("customer_id").isin(0, 9), "test").otherwise("train"))
    found = [tuple(row) for row in P.class_balance(customers, split).collect()]
    assert found == [("all", 0, 7), ("all", 1, 3), ("balanced_train", 0, 6), ("balanced_train", 1, 6)]


def test_scaled_rows_have_mean_zero_and_deviation_one(spark):
    rows = spark.createDataFrame([(1.0, 4.0), (3.0, 4.0), (8.0, 4.0)], "a double, b double")
    params = collect_parameters(scaling_parameters(rows, ["a", "b"]))
    assert params[0] == ("a", 4.0, pytest.approx((26 / 3) ** 0.5)) and params[1] == ("b", 4.0, 1.0)
    scaled = scaler_stage(params).transform(rows).agg(*[f(c + SCALED_SUFFIX) for c in "ab" for f in (F.avg, F.stddev_pop)]).first()
    assert tuple(scaled) == pytest.approx((0, 1, 0, 0))


def test_class_report(spark):
    pairs = [(0, 0)] * 5 + [(0, 1)] * 1 + [(1, 0)] * 2 + [(1, 1)] * 2
    found = {row.label: tuple(row)[1:] for row in MT.class_report(spark.createDataFrame(pairs, "actual_churn int, predicted_churn int")).collect()}
    active, churned = (5 / 7, 5 / 6, 10 / 13, 6), (2 / 3, 1 / 2, 4 / 7, 4)
    assert found["Active"] == pytest.approx(active) and found["Churned"] == pytest.approx(churned)
    by_support = [(6 * a + 4 * c) / 10 for a, c in zip(active[:3], churned[:3])]
    assert any(values[:3] == pytest.approx(by_support) for values in found.values())


def test_the_first_of_equal_models_is_best(spark):
    metrics = spark.createDataFrame([(M.BOOSTED, 0.97), (M.FOREST, 0.97), (M.LOGISTIC, 0.9)], "model string, roc_auc double")
    assert tuple(M.pick_best(metrics).first()) == (M.FOREST, 0.97)
    assert M.pick_best(metrics.where(F.col("model") != M.FOREST)).first().model == M.BOOSTED


def test_the_comparison_holds_the_metrics_of_each_models_scores(spark, small_dir):
    run = churn_jobs.churn_run(spark, small_dir)
    found = {row.model: row.asDict() for row in churn_jobs.model_metrics(spark, small_dir).collect()}
    assert [*found] == M.MODEL_ORDER
    for name, row in found.items():
        scores = run.scores(name)
        want = MT.binary_metrics(scores).first().asDict() | {"roc_auc": MT.roc_auc(scores).first().roc_auc}
        assert all(abs(row[metric] - want[metric]) <= 0.00005 + 1e-12 for metric in ("accuracy", "precision", "recall", "f1", "roc_auc"))
        assert row["roc_auc"] >= 0.95


def test_models_without_the_defining_features_still_tell_something(spark, small_dir):
    found = churn_jobs.churn_model_no_leak(spark, small_dir).collect()
    assert {row.features_used for row in found} == {9} and all(0.5 < row.roc_auc < 1 for row in found)


def test_large_parts_are_spread_before_the_forest_holds_them(spark):
    rows = spark.range(1000).coalesce(1)
    spread = M.spread(rows, most=100)
    assert spread.rdd.getNumPartitions() == 10
    assert sorted(row.id for row in spread.collect()) == list(range(1000))
    assert M.spread(rows, most=1000).rdd.getNumPartitions() == 1
