"""Customer features: recency, frequency, monetary value, quintile scores, segments.

A customer is a (ship city, ship state) pair, the source's stand-in for a
buyer identity.  The customer table is aggregated once from the order lines
and checkpointed, then scored with distributed ranks (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.cleaning import ORDER_LINES_SQL
from tillwise.operators.ranking import global_position, quintile_of_rank
from tillwise.operators.scalars import with_scalars

CHURN_DAYS = 60
# Segment names by summed score: at least 13, 10, 7, 4, else (3).
SEGMENT_BANDS = [
    (13, "Champions"),
    (10, "Loyal Customers"),
    (7, "At Risk"),
    (4, "Needs Attention"),
]
LOWEST_SEGMENT = "Lost"

# Columns of the order lines that the features are made of.
DESCRIBING_COLUMNS = ["customer_id", "order_id", "date", "category", "qty", "revenue", "ship_state", "is_cancelled"]
RFM_FEATURE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "avg_order_value", "avg_qty",
    "total_qty", "num_categories", "state", "churned",
]
RFM_SCORE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
]
RFM_SEGMENT_COLUMNS = [
    "customer_id", "frequency", "monetary", "avg_order_value", "avg_qty", "total_qty",
    "num_categories", "state", "recency", "churned", "r_score", "f_score", "m_score",
    "rfm_score", "segment",
]


class RepeatedEdgesError(ValueError):
    """Quintile edges of recency repeat, so the bins are not well defined."""


def churn_flag(recency: F.Column, threshold: int = CHURN_DAYS) -> F.Column:
    return (recency > F.lit(threshold)).cast("int")


def customer_lines(lines: DataFrame) -> DataFrame:
    """The lines that count for customers: not cancelled, with a customer key."""
    return lines.filter((F.col("is_cancelled") == 0) & F.col("customer_id").isNotNull())


def customer_totals(bought: DataFrame) -> DataFrame:
    """Latest date, orders, spend, quantities and categories per customer.

    All aggregates have buffers of fixed size, so Spark hashes and never sorts
    the lines.
    """
    return bought.groupBy("customer_id").agg(
        F.max("date").alias("last_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").cast("decimal(22,2)").alias("monetary"),
        (F.sum("revenue") / F.count(F.lit(1))).cast("double").alias("avg_order_value"),
        F.avg("qty").alias("avg_qty"),
        F.sum("qty").alias("total_qty"),
        F.count_distinct("category").alias("num_categories"),
    )


def customer_states(bought: DataFrame) -> DataFrame:
    """The state of each customer; the first by name where keys of two states
    are spelled alike."""
    first = Window.partitionBy("customer_id").orderBy("ship_state")
    states = bought.select("customer_id", "ship_state").distinct().withColumn("place", F.row_number().over(first))
    return states.where("place = 1").select("customer_id", F.col("ship_state").alias("state"))


def customer_features(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """One row per customer of the non-cancelled lines with a customer key.

    The reference date is the day after the latest date over all lines
    (cancelled included); it is a one-row aggregate broadcast to every customer.
    """
    ref = lines.agg(F.date_add(F.max("date"), 1).alias("ref_date"))
    bought = customer_lines(lines)
    per_customer = customer_totals(bought).join(customer_states(bought), "customer_id")
    recency = F.datediff(F.col("ref_date"), F.col("last_date"))
    return with_scalars(per_customer, ref).select(
        "customer_id",
        recency.alias("recency"),
        "frequency",
        "monetary",
        "avg_order_value",
        "avg_qty",
        "total_qty",
        "num_categories",
        "state",
        churn_flag(recency, churn_days).alias("churned"),
    )


def churn_labels(features: DataFrame, threshold: int = CHURN_DAYS) -> DataFrame:
    return features.select("customer_id", "recency", churn_flag(F.col("recency"), threshold).alias("churned"))


def recency_edges(features: DataFrame) -> list[float]:
    """Quantiles 0, .2, .4, .6, .8, 1 of recency, linear between sorted values.

    Recency is whole days, so values are first counted per day (a table of a
    few hundred rows at any data size) and the exact percentile is taken over
    those weighted values.
    """
    per_day = features.groupBy("recency").agg(F.count(F.lit(1)).alias("customers"))
    row = per_day.agg(
        F.percentile(F.col("recency"), F.array(*[F.lit(k / 5) for k in range(6)]), F.col("customers")).alias("e")
    ).first()
    return [float(v) for v in (row["e"] or [])]


def recency_score(recency: F.Column, edges: list[float]) -> F.Column:
    """6 - bin, bin j holding (e_(j-1), e_j] and bin 1 also e_0: recent is 5."""
    score = F.lit(1)
    for j in range(4, 0, -1):
        score = F.when(recency <= F.lit(edges[j]), F.lit(6 - j)).otherwise(score)
    return score.cast("int")


def rfm_scores(features: DataFrame) -> DataFrame:
    """Quintile scores r, f, m (1-5) and their sum for every customer.

    Raises ``RepeatedEdgesError`` when two recency edges are equal.
    """
    edges = recency_edges(features)
    if len(edges) != 6 or len(set(edges)) < 6:
        raise RepeatedEdgesError(f"recency quintile edges repeat: {edges}")
    by_f = global_position(features, [F.col("frequency"), F.col("customer_id")], "f_rank", total="n")
    by_m = global_position(by_f, [F.col("monetary"), F.col("customer_id")], "m_rank")
    n = F.col("n")
    scored = by_m.select(
        *features.columns,
        recency_score(F.col("recency"), edges).alias("r_score"),
        quintile_of_rank(F.col("f_rank"), n).alias("f_score"),
        quintile_of_rank(F.col("m_rank"), n).alias("m_score"),
    )
    return scored.withColumn("rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score"))


def segment_of(score: F.Column) -> F.Column:
    expr = F.lit(LOWEST_SEGMENT)
    for floor, name in reversed(SEGMENT_BANDS):
        expr = F.when(score >= F.lit(floor), F.lit(name)).otherwise(expr)
    return expr


def rfm_segments(features: DataFrame) -> DataFrame:
    """Features, scores and named segment of every customer."""
    scored = rfm_scores(features)
    return scored.withColumn("segment", segment_of(F.col("rfm_score"))).select(*RFM_SEGMENT_COLUMNS)


def score_view(segments: DataFrame) -> DataFrame:
    return segments.select(*RFM_SCORE_COLUMNS)


# --- Reference SQL (DuckDB dialect), over the raw export view order_report ---

CUSTOMER_FEATURES_CTE = f"""WITH order_lines AS ({ORDER_LINES_SQL}),
ref AS (SELECT MAX(date) + 1 AS ref_date FROM order_lines),
features AS (
  SELECT customer_id,
         CAST(date_diff('day', MAX(date), (SELECT ref_date FROM ref)) AS INTEGER) AS recency,
         COUNT(DISTINCT order_id) AS frequency,
         CAST(SUM(revenue) AS DECIMAL(22,2)) AS monetary,
         CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_order_value,
         AVG(qty) AS avg_qty, SUM(qty) AS total_qty,
         COUNT(DISTINCT category) AS num_categories,
         MIN(ship_state) AS state,
         CASE WHEN date_diff('day', MAX(date), (SELECT ref_date FROM ref)) > 60 THEN 1 ELSE 0 END AS churned
  FROM order_lines WHERE is_cancelled = 0 AND customer_id IS NOT NULL
  GROUP BY customer_id)"""

RFM_SEGMENTS_CTE = f"""{CUSTOMER_FEATURES_CTE},
edges AS (SELECT quantile_cont(recency, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e FROM features),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS f_rank,
            ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS m_rank,
            COUNT(*) OVER () AS n
  FROM features),
scored AS (
  SELECT ranked.*,
         CASE WHEN recency <= e[2] THEN 5 WHEN recency <= e[3] THEN 4 WHEN recency <= e[4] THEN 3
              WHEN recency <= e[5] THEN 2 ELSE 1 END AS r_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS f_score,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END AS m_score
  FROM ranked, edges),
segments AS (
  SELECT customer_id, frequency, monetary, avg_order_value, avg_qty, total_qty, num_categories, state,
         recency, churned, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
         CAST(m_score AS INTEGER) AS m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
         CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
              WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
              WHEN r_score + f_score + m_score >= 7 THEN 'At Risk'
              WHEN r_score + f_score + m_score >= 4 THEN 'Needs Attention'
              ELSE 'Lost' END AS segment
  FROM scored)"""

CUSTOMER_FEATURES_SQL = f"""{CUSTOMER_FEATURES_CTE}
SELECT customer_id, recency, frequency, monetary, avg_order_value, avg_qty, total_qty, num_categories, state, churned
FROM features"""

CHURN_LABELS_SQL = f"""{CUSTOMER_FEATURES_CTE}
SELECT customer_id, recency, churned FROM features"""

RFM_SCORES_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM segments"""

RFM_SEGMENTS_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT * FROM segments"""
