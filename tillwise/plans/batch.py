"""The nightly analytics job and the storage round trip of its main tables.

The job writes the cleaned lines as table ``order_lines`` (cleaning the export
unless another report has done so), builds the customer table ``rfm`` from the
stored lines and computes the chart tables side by side from stored data.  Each
table is written with overwrite, so a rerun replaces the earlier tables instead
of adding to them (only in a folder the library has marked as its own: an
unmarked folder that already holds one of the tables is left alone), and every
later step reads the stored table, so a lost executor costs a re-read of one
table, not a rebuild of the lineage.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import customers, rfm, sales
from tillwise.plans.reports import order_lines
from tillwise.plans.store import exists, read_table, table_location, write_table
from tillwise.session import ensure_checkpoint_dir
from tillwise.sources import table_path
from tillwise.streaming.customer_stream import current_customers, run_customer_stream
from tillwise.streaming.ingest_stream import ingested_lines, run_order_ingest

# Chart tables of the nightly job: name and builder from the stored tables.
CHART_TABLES = [
    ("rev_by_category", lambda lines, cust: sales.revenue_by_category(lines)),
    ("orders_by_state", lambda lines, cust: sales.orders_by_state(lines)),
    ("monthly_revenue", lambda lines, cust: sales.monthly_revenue(lines)),
    ("status_breakdown", lambda lines, cust: sales.status_breakdown(lines)),
    ("aov_by_category", lambda lines, cust: sales.aov_by_category(lines)),
    ("rev_by_fulfilment", lambda lines, cust: sales.revenue_by_fulfilment(lines)),
    ("rev_b2b", lambda lines, cust: sales.revenue_by_buyer_type(lines)),
    ("orders_by_dow", lambda lines, cust: sales.orders_by_weekday(lines)),
    ("segment_counts", lambda lines, cust: customers.segment_counts(cust)),
    ("units_by_size", lambda lines, cust: sales.units_by_size(lines)),
]


# Folder written in an output folder once the job has taken it over; readers
# skip folders whose names start with an underscore, so it is never read as
# a table.
OWNER_MARK = "_tillwise_tables"


def _claim(spark: SparkSession, base: str, names: list[str]) -> None:
    """Take ``base`` over for this library's tables before anything is written.

    A folder already marked by an earlier run is the library's own, and its
    tables are replaced.  An unmarked folder is taken over only when none of
    the tables about to be written is there yet; otherwise the job stops
    before writing, so data the library did not write is never replaced.
    """
    mark = f"{base}/{OWNER_MARK}"
    if exists(spark, mark):
        return
    taken = [name for name in names if exists(spark, f"{base}/{name}")]
    if taken:
        raise FileExistsError(f"{base} holds {taken}, not written by this library; not replacing them")
    spark.createDataFrame([("tables written by tillwise jobs",)], "note string").coalesce(1).write.mode(
        "overwrite"
    ).text(mark)


def _store(df: DataFrame, path: str, fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Write ``df`` (replacing an earlier copy) and read it back; fails unless
    all rows written are there.  They are counted while they are written."""
    written = Observation()
    write_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path, fmt)
    stored = read_table(df.sparkSession, path, df.schema, fmt)
    if (found := stored.count()) != written.get["rows"]:
        raise RuntimeError(f"{path}: wrote {written.get['rows']} rows, read back {found}")
    return stored, found


def write_cleaned_and_customers(
    spark: SparkSession, cleaned: DataFrame, base: str, fmt: str = "parquet"
) -> dict[str, tuple[DataFrame, int]]:
    """Write ``order_lines`` and ``rfm`` below ``base``; return the stored tables
    with their row counts.

    The recency quintile edges are checked before the customer table is
    written, so a failed check leaves no customer table of this run behind.
    """
    lines, n_lines = _store(cleaned, f"{base}/order_lines", fmt)
    ensure_checkpoint_dir(spark)
    features = rfm.customer_features(lines).checkpoint()  # scoring reads them several times
    segments = rfm.rfm_segments(features)  # raises when the recency edges repeat
    cust, n_cust = _store(segments, f"{base}/rfm", fmt)
    return {"order_lines": (lines, n_lines), "rfm": (cust, n_cust)}


def order_analytics_batch(
    spark: SparkSession, data_dir: str, base: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Run the nightly job and return (table_name, rows) per table written.

    ``fmt="csv"`` writes every table as CSV (with a header line) for tools
    that take CSV files; each later step reads the stored CSV back with the
    schema it was written with.
    """
    base = base or table_location(spark, data_dir, "analytics")
    _claim(spark, base, ["order_lines", "rfm", *[name for name, _ in CHART_TABLES]])
    stored = write_cleaned_and_customers(spark, order_lines(spark, data_dir), base, fmt)
    lines, cust = stored["order_lines"][0], stored["rfm"][0]
    counts = [("order_lines", stored["order_lines"][1]), ("rfm", stored["rfm"][1])]

    def chart(table: tuple) -> tuple[str, int]:
        name, build = table
        return name, _store(build(lines, cust), f"{base}/{name}", fmt)[1]

    with ThreadPool(len(CHART_TABLES)) as charts:  # small tables, whose jobs leave cores idle
        counts += charts.map(chart, CHART_TABLES)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def roundtrip_sink(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Write the cleaned lines and the customer table and return the lines as
    read back."""
    base = base or table_location(spark, data_dir, "roundtrip")
    _claim(spark, base, ["order_lines", "rfm"])
    return write_cleaned_and_customers(spark, order_lines(spark, data_dir), base)["order_lines"][0]


def _arriving(data_dir: str) -> str:
    """The (parquet) order export as a pattern that fits nothing else, since a
    stream reads only folders and patterns."""
    path = table_path(data_dir, "order_report")
    return f"{path[:-1]}[{path[-1]}]"


def order_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in what has arrived of the order export since the last call and return
    all lines taken in so far."""
    output = table_location(spark, data_dir, "order_ingest")
    run_order_ingest(spark, _arriving(data_dir), output, f"{output}_progress").awaitTermination()
    return ingested_lines(spark, output)


def customer_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the customer table up to date with what has arrived of the order export
    since the last call."""
    output = table_location(spark, data_dir, "customer_stream")
    run_customer_stream(spark, _arriving(data_dir), output, f"{output}_progress").awaitTermination()
    return current_customers(spark, output)
