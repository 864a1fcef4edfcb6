"""Scores, repeat buyers and revenue with typed answers, ROC-AUC against a pair
count, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import metrics, rfm
from tillwise.operators.cleaning import line_revenue
from tillwise.plans import churn_jobs


def test_quintile_scores_of_seven_customers(spark):
    # Made-up customers.  The recency edges are 22, 34, 46 and 58 days; of seven
    # ranks the edges are 2.2, 3.4, 4.6 and 5.8.  Ties rank by customer id.
    rows = [
        ("a", 10, 1, 50.0), ("b", 20, 1, 10.0), ("c", 30, 3, 20.0), ("d", 40, 2, 20.0),
        ("e", 50, 1, 70.0), ("f", 60, 2, 60.0), ("g", 70, 3, 30.0),
    ]
    features = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, monetary double")
    found = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_score) for r in rfm.rfm_scores(features).collect()}
    assert found == {
        "a": (5, 1, 4, 10), "b": (5, 1, 1, 7), "c": (4, 5, 1, 10), "d": (3, 3, 2, 8),
        "e": (2, 2, 5, 9), "f": (1, 4, 5, 10), "g": (1, 5, 3, 9),
    }


def test_equal_recencies_have_no_quintiles(spark):
    rows = [(f"c{i}", 10, i, float(i)) for i in range(6)]
    features = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, monetary double")
    with pytest.raises(rfm.RepeatedEdgesError):
        rfm.rfm_scores(features).collect()


def test_revenue_is_rounded_once(spark):
    rows = [("0.01", 0.49999999), ("9999999999999999", 1e17), ("2.50", 3.0), ("1.01", -0.5), ("19.99", 1.5)]
    lines = spark.createDataFrame(rows, "amount string, qty double").select(F.col("amount").cast("decimal(18,2)").alias("amount"), "qty")
    found = [str(r[0]) for r in lines.select(line_revenue(F.col("amount"), F.col("qty"))).collect()]
    assert found == ["0.00", "0.00", "7.50", "-0.51", "29.99"]


def test_auc_equals_the_pair_count(spark):
    rng = np.random.default_rng(3)
    n = 200
    # Made-up labels and scores rounded to one place, so scores tie often.
    actual = rng.integers(0, 2, size=n)
    score = np.round(rng.random(n), 1)
    pos, neg = score[actual == 1], score[actual == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    want = wins / (len(pos) * len(neg))
    rows = spark.createDataFrame(
        [(int(a), float(s)) for a, s in zip(actual, score)], f"{metrics.ACTUAL} int, {metrics.SCORE} double"
    )
    got = metrics.roc_auc(rows).first()
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert abs(got["roc_auc"] - want) < 1e-12


def test_split_and_balance_do_not_depend_on_shuffle_partitions(spark, small_dir):
    def split_and_balanced():
        run = churn_jobs.churn_run(spark, small_dir)
        from tillwise.churn.smote import smote_balance
        from tillwise.churn.prepare import stratified_split

        split = sorted(map(tuple, stratified_split(run.customers()).collect()))
        balanced = sorted(
            map(tuple, smote_balance(run.train(), run.features).collect())
        )
        return split, balanced

    before = split_and_balanced()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = split_and_balanced()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
