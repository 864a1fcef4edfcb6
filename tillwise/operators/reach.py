"""Different orders and customers over any period, from daily summaries.

A summary is a sketch of a few kilobytes that stands for a set of ids.  Sketches of
several days merge into that of all their ids, in which one that occurs on several
days counts once, so no period needs the order lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^13 registers: a standard error of about 1.1 %.
SKETCH_SIZE = 13
WINDOWS = (7, 30)
COUNTS = {"num_orders": "orders", "num_customers": "customers"}


def daily_summaries(sold: DataFrame) -> DataFrame:
    """One row per state and day with sold lines: sketches of orders and customers."""
    return sold.where(F.col("ship_state").isNotNull()).groupBy("ship_state", F.col("date").alias("day")).agg(
        F.hll_sketch_agg("order_id", F.lit(SKETCH_SIZE)).alias("orders"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"),
    )


def _counted(groups) -> DataFrame:
    return groups.agg(*[F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(name) for name, kind in COUNTS.items()])


def period_reach(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Different orders and customers per state from ``first`` to ``last`` (dates,
    both included)."""
    return _counted(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("ship_state"))


def state_reach(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """The same for the last days before each day from a state's first to its last
    sold date, per length of the window."""
    last = summaries.groupBy("ship_state").agg(F.max("day").alias("last"))
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    counted = summaries.join(last, "ship_state").select("*", lengths)
    days = F.sequence("day", F.least("last", F.date_add("day", F.col("window_days") - 1)))
    return _counted(counted.withColumn("day", F.explode(days)).groupBy("ship_state", "window_days", "day"))
