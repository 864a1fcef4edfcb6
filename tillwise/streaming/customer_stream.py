"""The customer table, kept current while order lines arrive.

Each micro-batch adds one small table: what its lines change per customer.  All
of a customer's figures are sums, maxima or minima of such changes, so a current
customer table is one aggregation of the changes since the last full table and of
that table.  Orders and categories are to be counted once per customer however
often they come; the state store remembers the pairs seen, one key each, so that
the largest customer is spread over all tasks like the rest.

How long ago a customer bought last depends on the latest date of all lines.  The
table holds dates and that latest date, hence a new day makes every customer a day
older, and those that lapsed churned, without touching their rows.

Changes are written to folders named after their batch, which a repeated batch
replaces, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.cleaning import clean_order_lines
from tillwise.operators.rfm import CHURN_DAYS, RFM_FEATURE_COLUMNS, churn_flag
from tillwise.operators.scalars import with_scalars
from tillwise.plans.store import finished_parts
from tillwise.sources import ORDER_REPORT_COLUMNS, select_declared
from tillwise.streaming.arrivals import arriving_files

CHANGES, TABLES = "changes", "tables"
#: Batches after which all changes so far are merged into a full table.
MERGE_EVERY = 20
#: How the changes of one customer add up.
MEASURES = {
    "last_date": ("date", F.max), "state": ("string", F.min), "lines": ("bigint", F.sum), "revenue": ("decimal(28,2)", F.sum),
    "qty": ("double", F.sum), "orders": ("bigint", F.sum), "categories": ("bigint", F.sum),
}


def _changes(lines: DataFrame) -> DataFrame:
    """What cleaned lines change: their measures, and one more order or category
    for each that is new to the customer.  Lines that are no purchase of a customer
    have no ``customer_id``; only their date matters."""
    counts = (F.col("is_cancelled") == 0) & F.col("customer_id").isNotNull()
    bought = lines.where(counts)

    def rows(source: DataFrame, **given: F.Column) -> DataFrame:
        values = [given.get(name, F.lit(None)).cast(kind).alias(name) for name, (kind, _) in MEASURES.items()]
        return source.select(given.get("customer_id", F.col("customer_id")).alias("customer_id"), *values)

    purchases = {name: F.when(counts, value) for name, value in {
        "customer_id": F.col("customer_id"), "state": F.col("ship_state"), "lines": F.lit(1), "revenue": F.col("revenue"),
        "qty": F.col("qty"),
    }.items()}
    new = [
        rows(bought.where(F.col(column).isNotNull()).select("customer_id", column).dropDuplicates(), **{count: F.lit(1)})
        for column, count in (("order_id", "orders"), ("category", "categories"))
    ]
    return reduce(DataFrame.union, new, rows(lines, last_date=F.col("date"), **purchases))


def _merged(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id").agg(*[add(name).cast(kind).alias(name) for name, (kind, add) in MEASURES.items()])


def _so_far(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """All changes of the batches ``before`` the given one, or of all."""
    known = {
        kind: {n: path for n, path in finished_parts(spark, f"{output}/{kind}").items() if before is None or n < before}
        for kind in (CHANGES, TABLES)
    }
    full = max(known[TABLES], default=-1)
    paths = [known[TABLES][full]] if known[TABLES] else []
    paths += [path for n, path in known[CHANGES].items() if n > full]
    return spark.read.parquet(*paths) if paths else None


def run_customer_stream(
    spark: SparkSession, source: str, output: str, progress: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Read all parquet files of the order export that have arrived at ``source`` (a
    folder or a pattern) since the last run, bring the customer table at ``output``
    up to date after each batch, then stop.  ``progress`` keeps what has been read."""

    def store(batch: DataFrame, batch_id: int) -> None:
        _merged(batch).write.mode("overwrite").parquet(f"{output}/{CHANGES}/batch_id={batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = _merged(_so_far(spark, output, batch_id + 1))
            merged.write.mode("overwrite").parquet(f"{output}/{TABLES}/batch_id={batch_id}")

    arriving = arriving_files(spark, source, spark.read.parquet(source).schema, files_per_batch)
    lines = clean_order_lines(select_declared(arriving, source, ORDER_REPORT_COLUMNS))
    writer = _changes(lines).writeStream.foreachBatch(store).option("checkpointLocation", progress)
    return writer.queryName("customers").trigger(availableNow=True).start()


def current_customers(spark: SparkSession, output: str, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The customer table as of the lines read so far, with the columns of
    ``rfm_features``."""
    changes = _so_far(spark, output)
    if changes is None:
        raise FileNotFoundError(f"{output}: no order lines have been read yet")
    customers = with_scalars(_merged(changes), changes.agg(F.date_add(F.max("last_date"), 1).alias("today")))
    recency = F.datediff("today", "last_date")
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", recency.alias("recency"), F.col("orders").alias("frequency"), F.col("revenue").cast("decimal(22,2)").alias("monetary"),
        (F.col("revenue") / F.col("lines")).cast("double").alias("avg_order_value"), (F.col("qty") / F.col("lines")).alias("avg_qty"),
        F.col("qty").alias("total_qty"), F.coalesce("categories", F.lit(0)).cast("bigint").alias("num_categories"), "state",
        churn_flag(recency, churn_days).alias("churned"),
    ).select(*RFM_FEATURE_COLUMNS)
