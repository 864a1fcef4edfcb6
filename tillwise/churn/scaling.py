"""Centring and scaling fitted on the balanced training rows.

Parameters are the mean and the population standard deviation (1 when a
feature is constant) of each feature: one aggregate, eleven pairs of numbers.
The scaler is a ``SQLTransformer`` stage, so it is saved and loaded with the
model and applied inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALED_SUFFIX = "_z"


def scaling_parameters(balanced: DataFrame, features: list[str]) -> DataFrame:
    """(feature, position, mean, std) per feature."""
    stats = balanced.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).alias("position"),
                F.col(f"m{i}").cast("double").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).cast("double").alias("std"),
            )
            for i, f in enumerate(features)
        ]
    )
    return stats.select(F.inline(rows))


def scaler_stage(params: list[tuple[str, float, float]]) -> SQLTransformer:
    """A stage adding ``<feature>_z = (feature - mean) / std`` columns."""
    exprs = ", ".join(f"(`{f}` - ({m!r})) / ({s!r}) AS `{f}{SCALED_SUFFIX}`" for f, m, s in params)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def collect_parameters(params: DataFrame) -> list[tuple[str, float, float]]:
    """The fitted parameters (one small row per feature) in feature order."""
    rows = params.orderBy("position").collect()
    return [(r["feature"], float(r["mean"]), float(r["std"])) for r in rows]
