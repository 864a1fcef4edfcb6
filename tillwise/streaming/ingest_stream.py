"""Continuous intake of the order export.

Export files are read as they arrive.  The state store keeps the ``index`` of
every line seen, so a line that is sent again in any later file is dropped, and
no line is too late.  Each micro-batch writes its cleaned lines and the lines that
cleaning drops to folders named after the batch, which a repeated batch
replaces, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.cleaning import ORDER_LINE_COLUMNS, clean_order_lines, dropped_lines
from tillwise.sources import ORDER_REPORT_COLUMNS, select_declared
from tillwise.streaming.arrivals import arriving_files

LINES, QUARANTINE = "lines", "quarantine"


def run_order_ingest(
    spark: SparkSession, source: str, output: str, progress: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Take in all parquet files that have arrived at ``source`` (a folder or a
    pattern) since the last run, then stop.  ``progress`` keeps what has been read."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, rows in ((LINES, clean_order_lines(batch, keep=["index"])), (QUARANTINE, dropped_lines(batch))):
                rows.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    arriving = arriving_files(spark, source, spark.read.parquet(source).schema, files_per_batch)
    lines = select_declared(arriving, source, ORDER_REPORT_COLUMNS).dropDuplicates(["index"])
    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", progress)
    return writer.queryName("order_ingest").trigger(availableNow=True).start()


def ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    """Every cleaned line taken in so far."""
    return spark.read.parquet(f"{output}/{LINES}").select("index", *ORDER_LINE_COLUMNS)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Every dropped line so far, as it was sent, with the reason."""
    return spark.read.parquet(f"{output}/{QUARANTINE}").select(*ORDER_REPORT_COLUMNS, F.col("reason"))
