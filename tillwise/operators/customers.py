"""Customer reports over the scored customer table (one row per customer).

All of them aggregate to at most a handful of rows (segments, bins) or cut a
top-k; none gathers customers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.exact import half_up_percent, mean_cents
from tillwise.operators.cleaning import sql_cents, sql_half_up, sql_half_up_cents
from tillwise.operators.rfm import RFM_SEGMENTS_CTE
from tillwise.operators.scalars import with_scalars

HISTOGRAM_BINS = 10
FREQUENCY_CAP = 10


def segment_counts(segments: DataFrame) -> DataFrame:
    counted = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return counted.orderBy(F.desc("customers"), F.asc("segment"))


def customer_kpis(segments: DataFrame) -> DataFrame:
    kpis = segments.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("frequency") > 1).alias("repeat_buyers"),
        F.count_if(F.col("segment") == "Champions").alias("champions"),
        F.count_if(F.col("segment") == "At Risk").alias("at_risk"),
    )
    return kpis.select(
        "total_customers",
        "repeat_buyers",
        (F.col("repeat_buyers").cast("double") * 100.0 / F.col("total_customers")).alias("repeat_pct"),
        "champions",
        "at_risk",
    )


def spend_by_segment(segments: DataFrame) -> DataFrame:
    grouped = segments.groupBy("segment").agg((F.sum("monetary") / F.count(F.lit(1))).alias("_mean"))
    return grouped.orderBy(F.desc("_mean"), F.asc("segment")).select(
        "segment", F.col("_mean").cast("double").alias("avg_monetary")
    )


def churn_by_segment(segments: DataFrame) -> DataFrame:
    grouped = segments.groupBy("segment").agg(
        (F.sum("churned").cast("double") * 100.0 / F.count(F.lit(1))).alias("churn_rate_pct")
    )
    return grouped.orderBy("segment")


def frequency_histogram(segments: DataFrame, bins: int = HISTOGRAM_BINS, cap: int = FREQUENCY_CAP) -> DataFrame:
    """Equal-width histogram of least(frequency, cap) over [min, max], the
    last bin closed; a single value v is spread over [v - 0.5, v + 0.5]."""
    x = segments.select(F.least(F.col("frequency"), F.lit(cap)).cast("double").alias("x"))
    bounds = x.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins

    def start(b: F.Column) -> F.Column:
        return F.col("lo") + (b - 1) * width

    raw_bin = F.least(F.lit(bins), F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1)
    # One correction step keeps the bin consistent with the printed edges.
    fixed = (
        F.when(F.col("x") < start(raw_bin), raw_bin - 1)
        .when((raw_bin < bins) & (F.col("x") >= start(raw_bin + 1)), raw_bin + 1)
        .otherwise(raw_bin)
    )
    binned = with_scalars(x, bounds).select(F.greatest(F.lit(1), fixed).alias("bin"))
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    all_bins = segments.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = with_scalars(all_bins, bounds)
    return (
        frame.join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            start(F.col("bin")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        )
        .orderBy("bin")
    )


def recency_spend_points(segments: DataFrame) -> DataFrame:
    return segments.select("customer_id", "recency", "monetary", "segment")


def top_customers(segments: DataFrame, k: int = 200) -> DataFrame:
    top = segments.orderBy(F.desc("monetary"), F.asc("customer_id")).limit(k)
    return top.select("customer_id", "segment", "recency", "frequency", "monetary", "rfm_score", "churned")


def top_at_risk(segments: DataFrame, k: int = 10) -> DataFrame:
    churned = segments.filter(F.col("churned") == 1)
    top = churned.orderBy(F.desc("monetary"), F.asc("customer_id")).limit(k)
    return top.select("customer_id", "segment", "recency", "frequency", "monetary")


def churn_segments(segments: DataFrame) -> DataFrame:
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("churned").cast("bigint").alias("churned_customers"),
        F.sum("monetary").alias("_spend"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("churned_customers")))
    return grouped.select(
        "segment",
        "num_customers",
        "churned_customers",
        half_up_percent(F.col("churned_customers"), F.col("num_customers"), 1).alias("churn_rate_pct"),
        mean_cents(F.col("_spend"), F.col("num_customers")).cast("decimal(22,2)").alias("avg_monetary"),
        rank.cast("int").alias("churn_rank"),
    ).orderBy(F.desc("churn_rate_pct"), F.asc("segment"))


# --- Reference SQL (DuckDB dialect), over the raw export view order_report ---

SEGMENT_COUNTS_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT segment, COUNT(*) AS customers FROM segments GROUP BY segment ORDER BY customers DESC, segment"""

CUSTOMER_KPIS_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE frequency > 1) AS repeat_buyers,
       100.0 * COUNT(*) FILTER (WHERE frequency > 1) / COUNT(*) AS repeat_pct,
       COUNT(*) FILTER (WHERE segment = 'Champions') AS champions,
       COUNT(*) FILTER (WHERE segment = 'At Risk') AS at_risk
FROM segments"""

SPEND_BY_SEGMENT_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT segment, CAST(SUM(monetary) AS DOUBLE) / COUNT(*) AS avg_monetary
FROM segments GROUP BY segment ORDER BY avg_monetary DESC, segment"""

CHURN_BY_SEGMENT_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT segment, 100.0 * SUM(churned) / COUNT(*) AS churn_rate_pct FROM segments GROUP BY segment ORDER BY segment"""

FREQUENCY_HISTOGRAM_SQL = f"""{RFM_SEGMENTS_CTE},
x AS (SELECT CAST(least(frequency, 10) AS DOUBLE) AS x FROM segments),
b0 AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0 FROM x),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS bin_start, lo + i * (hi - lo) / 10 AS bin_end
         FROM range(1, 11) t(i), b)
SELECT bin, bin_start, bin_end,
       (SELECT COUNT(*) FROM x WHERE x.x >= bin_start AND (x.x < bin_end OR (bins.bin = 10 AND x.x <= bin_end))) AS customers
FROM bins ORDER BY bin"""

RECENCY_SPEND_POINTS_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT customer_id, recency, monetary, segment FROM segments"""

TOP_CUSTOMERS_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT customer_id, segment, recency, frequency, monetary, rfm_score, churned FROM segments
ORDER BY monetary DESC, customer_id LIMIT 200"""

TOP_AT_RISK_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT customer_id, segment, recency, frequency, monetary FROM segments WHERE churned = 1
ORDER BY monetary DESC, customer_id LIMIT 10"""

CHURN_SEGMENTS_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT segment, COUNT(*) AS num_customers, CAST(SUM(churned) AS BIGINT) AS churned_customers,
       {sql_half_up('100 * SUM(churned)', 'COUNT(*)', 1)} AS churn_rate_pct,
       CAST({sql_half_up_cents(sql_cents('SUM(monetary)'), 'COUNT(*)')} AS DECIMAL(22,2)) AS avg_monetary,
       CAST(RANK() OVER (ORDER BY SUM(churned) DESC) AS INTEGER) AS churn_rank
FROM segments GROUP BY segment ORDER BY churn_rate_pct DESC, segment"""
