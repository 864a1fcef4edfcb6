"""Classification metrics of scored rows (actual label, predicted label, score).

Confusion counts are one aggregate.  The exact ROC-AUC and the ROC curve need
cumulative counts over the distinct scores in order; those come from
``running_sum`` so no step gathers the scored rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import running_sum
from tillwise.operators.scalars import with_scalars

ACTUAL = "actual_churn"
PREDICTED = "predicted_churn"
SCORE = "churn_probability"
AUC_BINS = 1000


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den as DOUBLE, 0 when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return scored.agg(
        F.count_if((p == 1) & (a == 1)).alias("tp"),
        F.count_if((p == 1) & (a == 0)).alias("fp"),
        F.count_if((p == 0) & (a == 0)).alias("tn"),
        F.count_if((p == 0) & (a == 1)).alias("fn"),
    )


def binary_metrics(scored: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall, F1 of class 1; 0 when undefined."""
    c = F.col
    counts = confusion_counts(scored, actual, predicted)
    precision = _ratio(c("tp"), c("tp") + c("fp"))
    recall = _ratio(c("tp"), c("tp") + c("fn"))
    with_pr = counts.select(
        "tp", "fp", "tn", "fn",
        _ratio(c("tp") + c("tn"), c("tp") + c("fp") + c("tn") + c("fn")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(
        (c("precision") + c("recall")) > 0,
        2 * c("precision") * c("recall") / (c("precision") + c("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)


def _per_score(scored: DataFrame, actual: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"),
        F.count_if(F.col(actual) == 0).alias("neg"),
    )


def _auc_from_groups(groups: DataFrame) -> DataFrame:
    """AUC from (score, pos, neg) groups: each positive beats the negatives of
    lower groups and ties half of its own group's negatives."""
    cum = running_sum(groups, [F.col("score").asc()], ["neg"])
    pos = F.col("pos").cast("double")  # the product can exceed a BIGINT
    pairs = cum.agg(
        F.sum(pos * (F.col("cum_neg") - F.col("neg")) + pos * F.col("neg") * 0.5).alias("wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return pairs.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        auc.cast("double").alias("roc_auc"),
    )


def roc_auc(scored: DataFrame, actual: str = ACTUAL, score: str = SCORE) -> DataFrame:
    """Exact ROC-AUC (ties count one half), with class counts; null if a class is absent."""
    return _auc_from_groups(_per_score(scored, actual, score))


def roc_auc_binned(scored: DataFrame, actual: str = ACTUAL, score: str = SCORE, bins: int = AUC_BINS) -> DataFrame:
    """ROC-AUC after grouping scores into ``bins`` equal bins (at most ``bins`` groups)."""
    binned = scored.select(
        F.col(actual), F.least(F.lit(bins - 1), F.floor(F.col(score) * bins)).alias("_bin")
    )
    return _auc_from_groups(_per_score(binned, actual, "_bin"))


def roc_curve(scored: DataFrame, actual: str = ACTUAL, score: str = SCORE) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, highest first, after a
    first point (null, 0, 0)."""
    groups = _per_score(scored, actual, score)
    cum = running_sum(groups, [F.col("score").desc()], ["pos", "neg"])
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    points = with_scalars(cum, totals).select(
        F.col("score").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).cast("double").alias("fpr"),
        (F.col("cum_pos") / F.col("P")).cast("double").alias("tpr"),
    )
    origin = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points).orderBy(F.col("threshold").desc_nulls_first())


def class_report(scored: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Per-class precision, recall, F1 and support for Active (0) and Churned
    (1), then accuracy, macro and weighted averages."""
    c = F.col
    counts = confusion_counts(scored, actual, predicted)

    def f1(p: F.Column, r: F.Column) -> F.Column:
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    base = counts.select(
        _ratio(c("tn"), c("tn") + c("fn")).alias("p0"),
        _ratio(c("tn"), c("tn") + c("fp")).alias("r0"),
        (c("tn") + c("fp")).alias("s0"),
        _ratio(c("tp"), c("tp") + c("fp")).alias("p1"),
        _ratio(c("tp"), c("tp") + c("fn")).alias("r1"),
        (c("tp") + c("fn")).alias("s1"),
        _ratio(c("tp") + c("tn"), c("tp") + c("fp") + c("tn") + c("fn")).alias("acc"),
    ).select("*", f1(c("p0"), c("r0")).alias("f0"), f1(c("p1"), c("r1")).alias("f1"))
    n = c("s0") + c("s1")

    def weighted(a: str, b: str) -> F.Column:
        return F.when(n > 0, (c(a) * c("s0") + c(b) * c("s1")) / n).otherwise(F.lit(0.0))

    def row(label: str, p: F.Column, r: F.Column, f: F.Column, s: F.Column) -> F.Column:
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("Active", c("p0"), c("r0"), c("f0"), c("s0")),
        row("Churned", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", none, none, c("acc"), n),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, n),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    return base.select(F.inline(rows))


# --- Reference SQL (DuckDB dialect) over a view ``scored`` of
#     (actual_churn, predicted_churn, churn_probability) ---------------------

BINARY_METRICS_SQL = """
WITH c AS (SELECT COUNT(*) FILTER (WHERE predicted_churn = 1 AND actual_churn = 1) AS tp,
                  COUNT(*) FILTER (WHERE predicted_churn = 1 AND actual_churn = 0) AS fp,
                  COUNT(*) FILTER (WHERE predicted_churn = 0 AND actual_churn = 0) AS tn,
                  COUNT(*) FILTER (WHERE predicted_churn = 0 AND actual_churn = 1) AS fn FROM scored),
m AS (SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT tp, fp, tn, fn, CAST(accuracy AS DOUBLE) AS accuracy, CAST(precision AS DOUBLE) AS precision,
       CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS DOUBLE) AS f1
FROM m"""

ROC_AUC_SQL = """
SELECT COUNT(*) FILTER (WHERE p.actual_churn = 1) AS positives,
       COUNT(*) FILTER (WHERE p.actual_churn = 0) AS negatives,
       (SELECT CAST(SUM(CASE WHEN a.churn_probability > b.churn_probability THEN 1.0
                            WHEN a.churn_probability = b.churn_probability THEN 0.5 ELSE 0 END) AS DOUBLE)
               / NULLIF(COUNT(*), 0)
        FROM scored a, scored b WHERE a.actual_churn = 1 AND b.actual_churn = 0) AS roc_auc
FROM scored p"""
