"""The cleaned orders and the customers as SQL tables, and reports that read them.

``orders`` and ``rfm`` are stored by customer (in buckets), ``orders`` by month too.  A
query for some months reads only these, and grouping by customer or joining both
tables moves no rows.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.rfm import RFM_SEGMENTS_CTE
from tillwise.plans.reports import customer_segments, order_lines
from tillwise.session import work_path

ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 4
#: Property of the tables published here; others are never replaced.
MARK = "tillwise.published"

SEGMENT_REVENUE_QUERY = """
WITH sold AS (
  SELECT rfm.segment, orders.month, customer_id, order_id, revenue
  FROM {orders} AS orders JOIN {rfm} AS rfm USING (customer_id)
  WHERE is_cancelled = 0 AND revenue > 0),
monthly AS (
  SELECT segment, month, COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT order_id) AS num_orders,
         CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
  FROM sold GROUP BY segment, month)
SELECT *, 100 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) AS revenue_pct
FROM monthly"""


def _publish(table: DataFrame, name: str, buckets: int, by: list[str]) -> None:
    """Make ``table`` readable as ``name``, replacing what was published so before.
    Every version has files of its own, so queries on the earlier one go on."""
    spark = table.sparkSession
    if spark.catalog.tableExists(name) and MARK not in {row["key"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
        raise FileExistsError(f"table {name} was not published by this library; not replacing it")
    # Dealt by customer and month, the orders of a large customer are written side by side.
    writer = table.repartition("customer_id", *by).write.mode("overwrite").option("path", work_path(spark, "published", str(uuid.uuid4())))
    if by:
        writer = writer.partitionBy(*by)
    writer.bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{MARK}' = 'true')")


def publish_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> dict[str, str]:
    """Publish ``orders`` and ``rfm`` in ``database`` (the current one by default) and
    return their full names."""
    database = database or spark.catalog.currentDatabase()
    names = {table: f"`{database}`.`{table}`" for table in ("orders", "rfm")}
    lines = order_lines(spark, data_dir)
    buckets = max(LEAST_BUCKETS, math.ceil(lines.count() / ROWS_PER_BUCKET))
    _publish(lines, names["orders"], buckets, ["month"])
    _publish(customer_segments(spark, data_dir), names["rfm"], buckets, [])
    return names


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both tables and report what each segment earns per month."""
    return spark.sql(SEGMENT_REVENUE_QUERY.format(**publish_tables(spark, data_dir)))


# --- Reference SQL (DuckDB dialect), over order_report ---

SEGMENT_REVENUE_SQL = f"""{RFM_SEGMENTS_CTE}
SELECT segment, month, COUNT(DISTINCT l.customer_id) AS customers, COUNT(DISTINCT order_id) AS num_orders,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue,
       100 * CAST(SUM(revenue) AS DOUBLE) / CAST(SUM(SUM(revenue)) OVER (PARTITION BY month) AS DOUBLE) AS revenue_pct
FROM order_lines l JOIN segments s ON l.customer_id = s.customer_id
WHERE is_cancelled = 0 AND revenue > 0 GROUP BY segment, month"""
