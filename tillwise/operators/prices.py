"""Order lines against the wholesale price of their product at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.cleaning import line_revenue, sql_amount, sql_date, sql_sold_rows


def latest_before(wanted: DataFrame, known: DataFrame, key: str, date: str) -> DataFrame:
    """For each ``key`` and ``date`` of ``wanted``, the row of ``known`` with the same
    key and the latest date on or before it, as struct ``latest`` (null if none).

    Keys and dates are looked up once each, so a group has at most a row per day,
    however often its product is sold.  ``known`` has one row per key and date.
    """
    rows = F.struct(*known.columns)
    both = known.select(key, date, rows.alias("row"), F.lit(False).alias("asked")).unionByName(
        wanted.select(key, date).distinct().select(key, date, F.lit(None).cast(known.select(rows).schema[0].dataType).alias("row"), F.lit(True).alias("asked"))
    )
    # Rows of one day are peers, so a price of the same day counts.
    until = Window.partitionBy(key).orderBy(date).rangeBetween(Window.unboundedPreceding, 0)
    return both.withColumn("latest", F.max("row").over(until)).where("asked").select(key, date, "latest")


def wholesale_premium(sold: DataFrame, wholesale: DataFrame) -> DataFrame:
    """What each sold order line earns over the latest earlier wholesale price.

    ``sold`` has ``index``, ``sku``, ``date``, ``revenue`` and ``qty``; rows with equal
    ``index`` are copies and count once.  Of several wholesale prices of a day the
    highest counts.  Lines without an earlier price have nulls."""
    lines = sold.select("index", "sku", "date", "revenue", "qty").distinct()
    priced = wholesale.where(F.col("date").isNotNull() & F.col("sku").isNotNull() & (F.col("rate") > 0))
    rates = priced.groupBy("sku", "date").agg(F.max("rate").alias("rate")).select("date", "rate", "sku")
    latest = latest_before(lines.where(F.col("sku").isNotNull()), rates, "sku", "date")
    rate = F.col("latest.rate")
    return lines.join(latest, ["sku", "date"], "left").select(
        "index", "sku", "date", "revenue", F.col("latest.date").alias("wholesale_date"), rate.alias("wholesale_rate"),
        F.when(rate.isNotNull(), F.col("revenue") - line_revenue(rate, F.col("qty"))).cast("decimal(18,2)").alias("premium"),
    )


# --- Reference SQL (DuckDB dialect), over order_report and intl_report ---

WHOLESALE_PREMIUM_SQL = f"""
WITH lines AS {sql_sold_rows('sku, date, revenue, units')},
rates AS (
  SELECT sku, date, MAX(rate) AS rate FROM (
    SELECT sku, {sql_date('date')} AS date, {sql_amount('rate')} AS rate FROM intl_report
    WHERE (date = 'DATE' AND pcs = 'PCS') IS NOT TRUE) w
  WHERE date IS NOT NULL AND sku IS NOT NULL AND rate > 0 GROUP BY ALL)
SELECT l.index, l.sku, l.date, l.revenue, r.date AS wholesale_date, r.rate AS wholesale_rate,
       CAST(l.revenue - CAST(ROUND(r.rate * CAST(l.units AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS premium
FROM lines l ASOF LEFT JOIN rates r ON l.sku = r.sku AND l.date >= r.date"""
