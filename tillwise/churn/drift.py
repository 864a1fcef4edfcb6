"""How far the customers sent for scoring differ from those the model knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import running_sum
from tillwise.operators.scalars import with_scalars

SIDES = ("customer", "request")


def feature_drift(customers: DataFrame, requests: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, the means of both tables and the largest gap between their
    cumulative shares (0: same distribution, 1: no overlap); request figures are null
    without requests.  Neither table has nulls in the features.

    Equal values are counted together first.  The counts of all features are then
    summed up in one distributed sort, so a feature with a value of its own for every
    customer is no task of its own."""
    def counted(table: DataFrame, side: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(i).alias("at"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
        return table.select(F.inline(values)).groupBy("at", "value").agg(
            *[F.count("*" if other == side else F.lit(None)).alias(other) for other in SIDES]
        )

    both = counted(customers, SIDES[0]).unionByName(counted(requests, SIDES[1]))
    both = both.groupBy("at", "value").agg(*[F.sum(side).alias(side) for side in SIDES])
    summed = running_sum(both, [F.col("at"), F.col("value")], [*SIDES])
    sizes = [table.agg(F.count("*").alias(f"n_{side}")) for table, side in zip((customers, requests), SIDES)]
    # Each feature before this one has added all rows once.
    shares = [F.try_divide(F.col(f"cum_{side}") - F.col("at") * F.col(f"n_{side}"), f"n_{side}") for side in SIDES]
    means = [F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean") for side in SIDES]
    found = with_scalars(summed, *sizes).groupBy("at").agg(*means, F.max(F.abs(shares[0] - shares[1])).alias("max_gap"))
    return found.select(F.get(F.array(*map(F.lit, features)), F.col("at")).alias("feature"), "customer_mean", "request_mean", "max_gap")
