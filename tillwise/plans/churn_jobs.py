"""The churn training job and the runners of its intermediate results.

One ``ChurnRun`` per (session, data folder, feature set) holds the stages of
the job; each stage is built once, stored below the shared checkpoint folder
and read back, so runners that need the same stage (split, balanced set,
models, scores) share it, and a restarted job resumes from stored stages
instead of rebuilding the customer table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn import models as M
from tillwise.churn import explain as X
from tillwise.churn import forecast as FC
from tillwise.churn import prepare as P
from tillwise.churn import scoring as S
from tillwise.churn.drift import feature_drift
from tillwise.churn.scaling import collect_parameters, scaling_parameters
from tillwise.churn.shapley import leaves, request_reasons, tree_attributions
from tillwise.churn.smote import smote_balance
from tillwise.operators import metrics as MT
from tillwise.operators.ranking import global_position
from tillwise.operators.scalars import with_scalars
from tillwise.plans.reports import customer_order_lines, customer_segments
from tillwise.session import ship_package
from tillwise.plans.store import export_state, materialise, stored, table_location, write_table
from tillwise.sources import read_score_requests, table_path
from tillwise.streaming.scoring_stream import run_scoring_stream, scored_output

_RUNS: dict[tuple[str, str, str, str], "ChurnRun"] = {}


class ChurnRun:
    def __init__(self, spark: SparkSession, data_dir: str, drop_leaky: bool = False, settings: M.ModelSettings | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.drop_leaky = drop_leaky
        self.features = P.feature_list(drop_leaky)
        self.settings = settings or M.ModelSettings()
        self.tag = "no_leak" if drop_leaky else "all"
        self._models: dict[str, PipelineModel] = {}
        self._scaler: list[tuple[str, float, float]] | None = None

    # stored stages ---------------------------------------------------------
    def _stage(self, name: str, build) -> DataFrame:
        return materialise(self.spark, self.data_dir, name, build)

    def location(self, name: str) -> str:
        return table_location(self.spark, self.data_dir, name)

    def customers(self) -> DataFrame:
        return customer_segments(self.spark, self.data_dir)

    def state_codes(self) -> DataFrame:
        return self._stage("state_codes", lambda: P.state_codes(self.customers()))

    def encoded(self) -> DataFrame:
        return P.encode_states(self.customers(), self.state_codes())

    def split(self) -> DataFrame:
        return self._stage(
            "split", lambda: P.stratified_split(self.customers().select("customer_id", P.LABEL)).select("customer_id", P.LABEL, "split")
        )

    def rows(self) -> DataFrame:
        """customer_id, features (DOUBLE), label, split."""
        frame = P.model_frame(self.encoded(), self.features)
        return frame.join(self.split().select("customer_id", "split"), "customer_id")

    def train(self) -> DataFrame:
        return self.rows().filter(F.col("split") == "train").drop("split")

    def test(self) -> DataFrame:
        return self.rows().filter(F.col("split") == "test").drop("split")

    def balanced(self) -> DataFrame:
        return self._stage(
            f"balanced_{self.tag}",
            lambda: smote_balance(self.train(), self.features),
        )

    def scaling(self) -> DataFrame:
        return self._stage(f"scaler_{self.tag}", lambda: scaling_parameters(self.balanced(), self.features))

    def scaler(self) -> list[tuple[str, float, float]]:
        if self._scaler is None:
            self._scaler = collect_parameters(self.scaling())
        return self._scaler

    # models ------------------------------------------------------------------
    def _fit(self, name: str) -> PipelineModel:
        balanced = self.balanced()
        if name == M.BOOSTED:
            return M.boosted_model(balanced, self.features, self.settings)
        if name == M.LOGISTIC:
            pipe = M.logistic_pipeline(self.features, self.scaler(), balanced.count(), self.settings)
        else:
            pipe, balanced = M.forest_pipeline(self.features, self.settings), M.spread(balanced)
        return pipe.fit(balanced)

    def model_path(self, name: str) -> str:
        """Where the model is saved; it is fitted first when no session has yet."""
        key = f"model_{self.tag}_{name.replace(' ', '_').lower()}"
        return stored(self.spark, self.data_dir, key, lambda path: self._fit(name).save(path))

    def model(self, name: str) -> PipelineModel:
        if name not in self._models:
            self._models[name] = PipelineModel.load(self.model_path(name))
        return self._models[name]

    def scores(self, name: str) -> DataFrame:
        key = f"scores_{self.tag}_{name.replace(' ', '_').lower()}"
        return self._stage(key, lambda: M.test_scores(self.model(name), self.test()))

    def metrics(self) -> DataFrame:
        def build() -> DataFrame:
            parts = []
            self.scaler()  # stores all that the models share
            # Fitted side by side, the small jobs of one model fill the cores
            # that another leaves idle.
            with ThreadPool(len(M.MODEL_ORDER)) as fitting:
                scores = fitting.map(self.scores, M.MODEL_ORDER)
            for name, s in zip(M.MODEL_ORDER, scores):
                m = with_scalars(MT.binary_metrics(s), MT.roc_auc(s).select("roc_auc"))
                parts.append(
                    m.select(
                        F.lit(name).alias("model"),
                        *[F.round(F.col(c), 4).alias(c) for c in ["accuracy", "precision", "recall", "f1", "roc_auc"]],
                    )
                )
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out

        return self._stage(f"model_metrics_{self.tag}", build)

    def best(self) -> DataFrame:
        return M.pick_best(self.metrics())

    def best_name(self) -> str:
        return self.best().first()["model"]

    def predictions(self) -> DataFrame:
        def build() -> DataFrame:
            name = self.best_name()
            unscaled = self.encoded().select(
                "customer_id",
                "recency", "frequency", F.col("monetary").cast("double").alias("monetary"), "avg_order_value",
                "avg_qty", "total_qty", "num_categories", "r_score", "f_score", "m_score", "state_enc",
            )
            return unscaled.join(self.scores(name), "customer_id").select(
                "customer_id", "recency", "frequency", "monetary", "avg_order_value", "avg_qty", "total_qty",
                "num_categories", "r_score", "f_score", "m_score", "state_enc",
                "actual_churn", "predicted_churn", "churn_probability",
            )

        return self._stage(f"churn_predictions_{self.tag}", build)

    # attributions ----------------------------------------------------------------
    def linear_attributions(self) -> DataFrame:
        """Long attribution rows of the linear model over the test customers."""
        def build() -> DataFrame:
            model = self.model(M.LOGISTIC)
            means = X.scaled_means(model, self.balanced(), self.features)
            return X.linear_attribution(model, means, self.features, self.test())

        return self._stage(f"linear_attribution_{self.tag}", build)

    def best_tree_name(self) -> str:
        trees = self.metrics().filter(F.col("model") != M.LOGISTIC)
        return M.pick_best(trees).first()["model"]

    def tree_attributions(self, name: str | None = None) -> DataFrame:
        """Long attribution rows of a tree model (the better tree model by default)."""
        name = name or self.best_tree_name()
        key = f"tree_attribution_{self.tag}_{name.replace(' ', '_').lower()}"

        def build() -> DataFrame:
            tables = X.tree_tables(self.spark, self.model(name), self.model_path(name))
            return tree_attributions(self.test(), self.features, leaves(tables))

        return self._stage(key, build)

    def chosen_attributions(self) -> DataFrame:
        """Attributions of the best model: linear when it wins, else its trees."""
        name = self.best_name()
        if name == M.LOGISTIC:
            return self.linear_attributions()
        return self.tree_attributions(name)

    def highest_state(self) -> int:
        return self.state_codes().agg(F.max("state_enc")).first()[0]

    def _save_best(self, path: str) -> None:
        name = self.best_name()
        row = self.metrics().filter(F.col("model") == name).first().asDict()
        model = self.model(name)
        means = X.scaled_means(model, self.balanced(), self.features) if name == M.LOGISTIC else []
        M.ChurnBundle(name, model, self.features, self.scaler(), self.highest_state(), row, means).save(path, self.state_codes())

    def bundle_path(self) -> str:
        """Where the best model is saved, with what scoring needs; the models are
        trained first when no session has yet."""
        return stored(self.spark, self.data_dir, f"churn_model_{self.tag}", self._save_best)

    def summary(self) -> DataFrame:
        """One row: the best model, its metrics and the row counts of the job."""
        self.bundle_path()
        self.predictions()
        counts = self.split().agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        )
        balanced = self.balanced().agg(F.count(F.lit(1)).alias("balanced_rows"))
        best = self.best().select(F.col("model").alias("best_model"))
        chosen = self.metrics().join(best, F.col("model") == F.col("best_model")).drop("model")
        return with_scalars(chosen, counts, balanced).select(
            "best_model", "accuracy", "precision", "recall", "f1", "roc_auc", "train_rows", "test_rows", "balanced_rows"
        )


class ForecastRun(ChurnRun):
    """The same job on what was known of each customer 60 days before the end of
    the data, with what it did since as the label."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.features = FC.FORECAST_FEATURES
        self.tag = "forecast"

    def known_at(self, horizon: int) -> DataFrame:
        return FC.forecast_features(customer_order_lines(self.spark, self.data_dir), super().encoded(), horizon)

    def described(self) -> DataFrame:
        return self._stage("forecast_features", lambda: self.known_at(FC.HORIZON_DAYS))

    def encoded(self) -> DataFrame:
        return self.described().withColumnRenamed(FC.FORECAST_LABEL, P.LABEL)

    def split(self) -> DataFrame:
        return self._stage("forecast_split", lambda: P.stratified_split(self.encoded().select("customer_id", P.LABEL)))


def _run(spark: SparkSession, data_dir: str, kind: str, make: Callable[[], ChurnRun]) -> ChurnRun:
    ship_package(spark)
    key = (spark.sparkContext.applicationId, data_dir, kind, export_state(spark, data_dir))
    if key not in _RUNS:
        _RUNS[key] = make()
    return _RUNS[key]


def churn_run(spark: SparkSession, data_dir: str, drop_leaky: bool = False) -> ChurnRun:
    kind = "no_leak" if drop_leaky else "all"
    return _run(spark, data_dir, kind, lambda: ChurnRun(spark, data_dir, drop_leaky))


def forecast_run(spark: SparkSession, data_dir: str) -> ForecastRun:
    return _run(spark, data_dir, "forecast", lambda: ForecastRun(spark, data_dir))


def saved_bundle(spark: SparkSession, data_dir: str, run: ChurnRun | None = None) -> M.ChurnBundle:
    """The model saved by a training job (the churn model's by default), training
    it first when absent."""
    return M.ChurnBundle.load(spark, (run or churn_run(spark, data_dir)).bundle_path())


# runners ------------------------------------------------------------------------

def state_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).encoded().select("customer_id", "state_key", "state_enc")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).split()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = churn_run(spark, data_dir)
    return P.class_balance(run.customers(), run.split())


def smote_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).balanced()


def smote_balanced_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    run = churn_run(spark, data_dir)
    return smote_balance(run.train(), run.features, approximate=True)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).scaling()


def lr_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).scores(M.LOGISTIC)


def rf_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).scores(M.FOREST)


def gbt_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).scores(M.BOOSTED)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).metrics()


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).best()


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).predictions()


def churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).summary()


def churn_model_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    run = churn_run(spark, data_dir, drop_leaky=True)
    return run.metrics().select(
        "model", F.lit(len(run.features)).alias("features_used"), "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.binary_metrics(churn_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_auc(churn_predictions(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_auc_binned(churn_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.roc_curve(churn_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.class_report(churn_predictions(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).linear_attributions().select("customer_id", "feature", "value", "attribution")


def tree_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_run(spark, data_dir).tree_attributions().select("customer_id", "feature", "value", "attribution")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.feature_importance(churn_run(spark, data_dir).chosen_attributions())


def attribution_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.attribution_spread(churn_run(spark, data_dir).chosen_attributions())


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_reasons(churn_run(spark, data_dir).chosen_attributions())


# scoring ------------------------------------------------------------------------

def score_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_requests(spark, table_path(data_dir, "score_requests"))


def score_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rejected_requests(score_requests_table(spark, data_dir), churn_run(spark, data_dir).highest_state())


def churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table with the saved model; the quarantine and the
    scores are written as tables and the scores read back."""
    bundle = saved_bundle(spark, data_dir)
    requests = score_requests_table(spark, data_dir)
    write_table(S.rejected_requests(requests, bundle.highest_state), table_location(spark, data_dir, "score_quarantine"))
    scored = table_location(spark, data_dir, "churn_scores")
    write_table(S.score_requests(bundle, requests), scored)
    return spark.read.parquet(scored)


def churn_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream over the request files until all have been read
    and return everything it has scored.  Progress is kept below the shared
    checkpoint folder, so a second call resumes instead of repeating."""
    bundle = saved_bundle(spark, data_dir)
    out = table_location(spark, data_dir, "churn_score_stream")
    query = run_scoring_stream(
        spark,
        # A file stream reads a folder or a glob; the glob also matches one file.
        table_path(data_dir, "score_requests*"),
        bundle,
        out,
        table_location(spark, data_dir, "churn_score_stream_progress"),
    )
    query.awaitTermination()
    return scored_output(spark, out)


def _per_model(run: ChurnRun, view: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A view of each model's test scores, with the model's name."""
    parts = [view(run.scores(name)).select(F.lit(name).alias("model"), "*") for name in M.MODEL_ORDER]
    return reduce(DataFrame.unionByName, parts)


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_model(churn_run(spark, data_dir), MT.roc_curve)


def model_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_model(churn_run(spark, data_dir), MT.class_report)


def churn_request_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each valid request got its score, by the saved model."""
    bundle = saved_bundle(spark, data_dir)
    requests = S.checked(S.distinct_requests(score_requests_table(spark, data_dir)), bundle.highest_state)
    return request_reasons(bundle, churn_run(spark, data_dir).bundle_path(), requests.where("reason is null"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the valid requests differ from the customers, feature by feature."""
    run = churn_run(spark, data_dir)
    requests = S.checked(S.distinct_requests(score_requests_table(spark, data_dir)), run.highest_state())
    return feature_drift(run.encoded(), requests.where("reason is null"), P.FEATURES)


# foreseeing who stops buying ------------------------------------------------------

def churn_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir).described()


def churn_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, compare and save the forecast models."""
    run = forecast_run(spark, data_dir)
    run.bundle_path()
    tests = run.split().where("split = 'test'").agg(F.count(F.lit(1)).alias("test_rows"))
    return with_scalars(run.metrics(), tests).withColumn("chosen", F.col("model") == run.best_name())


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought in the last 30 days with the chance that they stop
    now; those likely to are ranked by spend.  Written as a table and read back."""
    run = forecast_run(spark, data_dir)
    bundle = saved_bundle(spark, data_dir, run)
    known = run.known_at(0).select("customer_id", *[F.col(f).cast("double").alias(f) for f in bundle.features])
    spend = run.customers().select("customer_id", "segment", "monetary")
    scored = M.score(bundle.model, known, ["customer_id"]).join(spend, "customer_id")
    # Those who stay come last, so they take no rank from the others.
    order = [F.desc("predicted_churn"), F.desc("monetary"), F.col("customer_id")]
    ranked = global_position(scored, order, "position").select(
        "customer_id", "segment", "monetary", "churn_probability", "predicted_churn",
        F.when(F.col("predicted_churn") == 1, F.col("position")).alias("target_rank"),
    )
    write_table(ranked, path := table_location(spark, data_dir, "retention_targets"))
    return spark.read.parquet(path)
