"""The three churn models, their scores on the test customers and their comparison.

* logistic regression on scaled features, L2 penalty of strength 1 on the
  summed log loss: Spark's loss is a mean, so ``regParam = 1 / n_train``;
  internal standardisation is off because the features are already scaled.
* random forest, 200 trees of depth 8, sqrt(features) per split, seed 42.
* gradient-boosted trees, 200 rounds of depth 6, step 0.05, 80 % of rows and
  80 % of features per round, seed 42 (see ``boosting``).

State codes are plain numbers (no categorical metadata), so trees split on
them like any other feature.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.boosting import as_spark_model, bin_edges, boosted_trees
from tillwise.churn.scaling import SCALED_SUFFIX, scaler_stage
from tillwise.session import work_path

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"
MODEL_ORDER = [LOGISTIC, FOREST, BOOSTED]
LABEL = "churned"
THRESHOLD = 0.5
SEED = 42
FOREST_ROWS = 100_000  # some 140 MB in a task


@dataclass
class ModelSettings:
    lr_max_iter: int = 1000
    rf_trees: int = 200
    rf_depth: int = 8
    gbt_rounds: int = 200
    gbt_depth: int = 6
    gbt_step: float = 0.05
    gbt_rows: float = 0.8
    gbt_features: float = 0.8
    seed: int = SEED


def logistic_pipeline(features: list[str], params: list[tuple[str, float, float]], n_train: int, s: ModelSettings) -> Pipeline:
    scaled = [f"{f}{SCALED_SUFFIX}" for f in features]
    return Pipeline(
        stages=[
            scaler_stage(params),
            VectorAssembler(inputCols=scaled, outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol=LABEL,
                maxIter=s.lr_max_iter,
                regParam=1.0 / max(1, n_train),
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                tol=1e-9,
            ),
        ]
    )


def forest_pipeline(features: list[str], s: ModelSettings) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestClassifier(
                featuresCol="features",
                labelCol=LABEL,
                numTrees=s.rf_trees,
                maxDepth=s.rf_depth,
                featureSubsetStrategy="sqrt",
                seed=s.seed,
            ),
        ]
    )


def spread(balanced: DataFrame, most: int = FOREST_ROWS) -> DataFrame:
    """``balanced`` in parts of about ``most`` rows where its own are larger.  The forest holds
    each row with a count per tree, a hundred times its size in the table."""
    parts = ceil(balanced.count() / most)
    return balanced.repartition(parts) if parts > balanced.rdd.getNumPartitions() else balanced


def boosted_model(balanced: DataFrame, features: list[str], s: ModelSettings) -> PipelineModel:
    spark = balanced.sparkSession
    edges = bin_edges(balanced, features)
    trees = boosted_trees(
        balanced, features, LABEL, edges, s.gbt_rounds, s.gbt_depth, s.gbt_step, s.gbt_rows, s.gbt_features, s.seed
    )
    path = work_path(spark, "boosted", str(uuid.uuid4()))
    model = as_spark_model(spark, trees, features, edges, s.gbt_step, path)
    return PipelineModel([VectorAssembler(inputCols=features, outputCol="features"), model])


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Churn probability and predicted label for every row."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    out = scored.select(*(keep or []), prob.cast("double").alias("churn_probability"))
    return out.withColumn("predicted_churn", (F.col("churn_probability") >= THRESHOLD).cast("int"))


def test_scores(model: PipelineModel, test: DataFrame) -> DataFrame:
    """customer_id, actual_churn, predicted_churn, churn_probability per test customer."""
    scored = score(model, test, ["customer_id", F.col(LABEL).alias("actual_churn")])
    return scored.select("customer_id", "actual_churn", "predicted_churn", "churn_probability")


@dataclass
class ChurnBundle:
    """A trained churn model with what scoring and explaining need: features,
    scaler, the highest state code and, for the linear model, the scaled features'
    means.  The state codes are saved with it."""

    name: str
    model: PipelineModel
    features: list[str]
    scaler: list[tuple[str, float, float]]
    highest_state: int
    metrics: dict = field(default_factory=dict)
    means: list[float] = field(default_factory=list)

    def save(self, path: str, state_codes: DataFrame) -> None:
        spark = state_codes.sparkSession
        self.model.write().overwrite().save(f"{path}/model")
        state_codes.write.mode("overwrite").parquet(f"{path}/state_codes")
        meta = {
            "name": self.name,
            "features": self.features,
            "scaler": [list(p) for p in self.scaler],
            "highest_state": self.highest_state,
            "metrics": self.metrics,
            "means": self.means,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/metadata"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ChurnBundle":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        return ChurnBundle(
            name=meta["name"],
            model=PipelineModel.load(f"{path}/model"),
            features=meta["features"],
            scaler=[tuple(p) for p in meta["scaler"]],
            highest_state=meta["highest_state"],
            metrics=meta["metrics"],
            means=meta["means"],
        )


def pick_best(metrics: DataFrame) -> DataFrame:
    """The model with the highest 4-decimal ROC-AUC; ties go to the earlier model."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return metrics.orderBy(F.desc("roc_auc"), order).limit(1).select("model", "roc_auc")
