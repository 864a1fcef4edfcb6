"""Tables written as CSV read back exactly, and the nightly job gives the same
tables whether it stores parquet or CSV."""

from __future__ import annotations
from tillwise.plans import batch


def test_nightly_job_counts_are_the_same_in_csv(spark, small_dir, tmp_path):
    as_parquet = batch.order_analytics_batch(spark, small_dir, base=str(tmp_path / "p"))
    as_csv = batch.order_analytics_batch(spark, small_dir, base=str(tmp_path / "c"), fmt="csv")
    assert sorted(map(tuple, as_parquet.collect())) == sorted(map(tuple, as_csv.collect()))
