"""Approximate counts and shares within their stated error, and drift against its
definition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.churn.drift import feature_drift
from tillwise.operators import frequent
from tillwise.plans import churn_jobs


def off(found: np.ndarray, exact: np.ndarray, share: float) -> np.ndarray:
    return (abs(found - exact) > 1) & (abs(found - exact) > share * exact)


def test_frequent_values_among_many_others(spark):
    """More different values than are tracked, and a column of nulls."""
    table = spark.range(400_000).select(
        F.when(F.col("id") % 50 == 0, "often").otherwise(F.col("id").cast("string")).alias("a b"), F.lit(None).cast("string").alias("c")
    )
    row = frequent.frequent_values(table).collect()
    assert [(r.column_name, r.value) for r in row] == [("a b", "often")] and abs(row[0].lines - 8000) <= 400


def test_drift_follows_its_definition(spark):
    rng = np.random.default_rng(6)
    tables = [rng.integers(0, 9, (80, 2)).astype(float), rng.integers(3, 12, (50, 2)).astype(float)]
    frames = [spark.createDataFrame(t.tolist(), "a double, b double") for t in tables]
    for row in feature_drift(*frames, ["a", "b"]).collect():
        mine, theirs = (t[:, "ab".index(row.feature)] for t in tables)
        gap = max(abs((mine <= x).mean() - (theirs <= x).mean()) for x in range(12))
        assert np.allclose([row.customer_mean, row.request_mean, row.max_gap], [mine.mean(), theirs.mean(), gap])
    same = feature_drift(frames[0], frames[0], ["a", "b"]).collect()
    assert [row.max_gap for row in same] == [0, 0]
    none = feature_drift(frames[0], frames[0].limit(0), ["a", "b"]).collect()
    assert len(none) == 2 and all(row.request_mean is None and row.max_gap is None for row in none)


def test_drift_of_the_requests(spark, small_dir):
    found = churn_jobs.request_drift(spark, small_dir).collect()
    assert len(found) == 11 and all(0 <= row.max_gap <= 1 for row in found)
