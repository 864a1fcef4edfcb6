"""Per-customer feature attributions of the churn models and their summaries.

Linear model: the attribution of a feature is ``w * (z - m)``, its weight times
the distance of the scaled value from the mean of the scaled training rows, so
``intercept + sum(w * m) + sum(attributions)`` is the log-odds of the score.

Tree models: Shapley values, see ``shapley``.

Attribution rows are long: one row per customer and feature
(customer_id, feature, value, attribution).  The summaries (importance, spread,
top reasons) are grouped aggregations and windows over those rows.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.churn.scaling import SCALED_SUFFIX
from tillwise.operators.ranking import exact_quantiles

DIRECTIONS = ("raises churn", "lowers churn", "none")


def _long(rows: DataFrame, features: list[str], value, attribution) -> DataFrame:
    """Explode per-feature (value, attribution) pairs into long rows."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).alias("position"),
                value(f).cast("double").alias("value"),
                attribution(f, i).cast("double").alias("attribution"),
            )
            for i, f in enumerate(features)
        ]
    )
    return rows.select("customer_id", F.inline(pairs))


# linear model ------------------------------------------------------------------

def linear_weights(model: PipelineModel) -> tuple[list[float], float]:
    lr = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    return [float(w) for w in lr.coefficients.toArray()], float(lr.intercept)


def scaled_means(model: PipelineModel, balanced: DataFrame, features: list[str]) -> list[float]:
    """Mean of every scaled feature over the balanced training rows (one
    aggregate row of eleven numbers)."""
    scaled = model.stages[0].transform(balanced)
    row = scaled.agg(*[F.avg(f"{f}{SCALED_SUFFIX}").alias(f) for f in features]).first()
    return [float(row[f] or 0.0) for f in features]


def linear_attribution(model: PipelineModel, means: list[float], features: list[str], test: DataFrame) -> DataFrame:
    """customer_id, feature, value (scaled), attribution (log-odds), position."""
    weights, _ = linear_weights(model)
    scaled = model.stages[0].transform(test)
    return _long(
        scaled,
        features,
        lambda f: F.col(f"{f}{SCALED_SUFFIX}"),
        lambda f, i: F.lit(weights[i]) * (F.col(f"{f}{SCALED_SUFFIX}") - F.lit(means[i])),
    )


def linear_base(model: PipelineModel, means: list[float]) -> float:
    """intercept + sum(w * m): the log-odds of a customer at the training mean."""
    weights, intercept = linear_weights(model)
    return intercept + float(np.dot(weights, means))


# tree models -------------------------------------------------------------------

TREE_MODELS = (RandomForestClassificationModel, GBTClassificationModel)


def _tree_stage_dir(model: PipelineModel, model_path: str) -> str:
    """Folder of the tree stage inside a saved pipeline (``stages/<i>_<uid>``)."""
    for i, stage in enumerate(model.stages):
        if isinstance(stage, TREE_MODELS):
            return os.path.join(model_path, "stages", f"{i}_{stage.uid}")
    raise ValueError(f"{model_path}: no tree classifier stage")


def is_boosted(model: PipelineModel) -> bool:
    return any(isinstance(s, GBTClassificationModel) for s in model.stages)


def tree_tables(spark, model: PipelineModel, model_path: str) -> dict[str, np.ndarray]:
    """The node arrays of a saved tree ensemble.

    Reads the node table Spark ML writes with the model.  Its size is bounded
    by the model (trees x 2^(depth+1) nodes), not by the data, so it is
    collected once and shipped to the tasks as plain arrays.
    """
    boosted = is_boosted(model)
    stage = _tree_stage_dir(model, model_path)
    nodes = spark.read.parquet(os.path.join(stage, "data")).select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.rawCount").alias("rows"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    ).toPandas()
    weights = spark.read.parquet(os.path.join(stage, "treesMetadata")).select(
        F.col("_1").alias("treeID"), F.col("_3").alias("weight")
    ).toPandas()
    n_trees = int(weights["treeID"].max()) + 1
    width = int(nodes["id"].max()) + 1
    value = np.zeros((n_trees, width))
    left = np.full((n_trees, width), -1, dtype=np.int64)
    right = np.full((n_trees, width), -1, dtype=np.int64)
    feature = np.full((n_trees, width), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, width))
    rows = np.zeros((n_trees, width))
    t, i = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
    if boosted:
        value[t, i] = nodes["prediction"].to_numpy()
    else:
        stats = np.stack(nodes["stats"].map(lambda s: np.asarray(s, dtype=float)).to_numpy())
        value[t, i] = stats[:, 1] / np.maximum(stats.sum(axis=1), 1e-300)
    left[t, i] = nodes["left"].to_numpy()
    right[t, i] = nodes["right"].to_numpy()
    feature[t, i] = nodes["feature"].to_numpy()
    threshold[t, i] = nodes["threshold"].fillna(0.0).to_numpy()
    rows[t, i] = nodes["rows"].to_numpy()
    w = np.zeros(n_trees)
    w[weights["treeID"].to_numpy()] = weights["weight"].to_numpy()
    if boosted:
        # Spark's logistic boosting predicts a margin F with P = 1 / (1 + exp(-2F)).
        scale = 2.0 * w
    else:
        scale = np.full(n_trees, 1.0 / n_trees)
    return {
        "value": value, "left": left, "right": right, "feature": feature,
        "threshold": threshold, "rows": rows, "scale": scale,
    }


# summaries ---------------------------------------------------------------------

def feature_importance(attributions: DataFrame) -> DataFrame:
    """feature, mean_abs_attribution, rank: highest first, ties by feature position.

    One group per feature (eleven), so the ranking window runs over eleven rows.
    """
    per_feature = attributions.groupBy("feature", "position").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_attribution")
    )
    order = Window.orderBy(F.desc("mean_abs_attribution"), F.col("position"))
    return per_feature.select(
        "feature", "mean_abs_attribution", F.row_number().over(order).cast("int").alias("rank")
    ).orderBy("rank")


def attribution_spread(attributions: DataFrame) -> DataFrame:
    """Per feature: count, quantiles 0/.25/.5/.75/1 interpolated between sorted
    values at p(n-1), and the correlation of value with attribution.

    The quantiles come from a distributed ranking, so no task ever holds all
    attributions of one feature.
    """
    stats = attributions.groupBy("feature", "position").agg(
        F.count(F.lit(1)).alias("customers"),
        F.corr("value", "attribution").alias("corr_value"),
        F.stddev_pop("value").alias("_sv"),
        F.stddev_pop("attribution").alias("_sa"),
    )
    quantiles = exact_quantiles(
        attributions, "feature", "attribution", [0.0, 0.25, 0.5, 0.75, 1.0],
        ["min_attr", "q25", "median", "q75", "max_attr"],
    )
    constant = (F.col("_sv") == 0) | (F.col("_sa") == 0) | F.isnan("corr_value")
    return stats.join(quantiles, "feature").select(
        "feature",
        F.col("customers").cast("bigint").alias("customers"),
        "min_attr", "q25", "median", "q75", "max_attr",
        F.when(constant, F.lit(None).cast("double")).otherwise(F.col("corr_value")).alias("corr_value"),
        "position",
    ).orderBy("position").drop("position")


def top_reasons(attributions: DataFrame, k: int = 11) -> DataFrame:
    """Per customer, features by attribution (highest first, ties by position), ranks 1..k."""
    order = Window.partitionBy("customer_id").orderBy(F.desc("attribution"), F.col("position"))
    ranked = attributions.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    direction = (
        F.when(F.col("attribution") > 0, DIRECTIONS[0])
        .when(F.col("attribution") < 0, DIRECTIONS[1])
        .otherwise(DIRECTIONS[2])
    )
    return ranked.select("customer_id", "rank", "feature", "attribution", direction.alias("direction"))

