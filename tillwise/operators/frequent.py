"""Values that dominate a column.

Each task keeps, per column, a summary of the values that may be frequent, whose size
does not grow with the table, and the summaries merge.  So one pass over the table
serves all columns, and no value is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LEAST_SHARE = 0.01
#: Values tracked per column.  A count is off by at most about 3.5 / TRACKED of the rows,
#: a tenth of ``MARGIN``.
TRACKED = 75_000
MARGIN = 0.0005


def frequent_values(table: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Column, value, number of rows and percentage of every value that stands in at
    least ``least_share`` of the rows.  Nulls are not listed but count as rows; values
    up to ``MARGIN`` below the share may be listed too."""
    most = int(1 / (least_share - MARGIN)) + 2  # with room for nulls
    found = table.agg(F.count(F.lit(1)).alias("n"), *[
        F.expr(f"approx_top_k(`{c}`, {most}, {TRACKED})").alias(c) for c in table.columns
    ])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values")) for c in table.columns])
    listed = found.select("n", F.inline(columns)).select("n", "column_name", F.inline("values"))
    frequent = listed.where(F.col("item").isNotNull() & (F.col("count") >= (least_share - MARGIN) * F.col("n")))
    return frequent.select(
        "column_name", F.col("item").alias("value"), F.col("count").alias("lines"), (100 * F.col("count") / F.col("n")).alias("share_pct")
    )
