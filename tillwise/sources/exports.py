"""Raw export tables, read with declared all-text schemas.

Parquet exports carry their column names in the file footer, so only the
footer is read to learn them; names are normalised and the declared columns
selected as STRING, which lets the scan read just the columns a query uses.
CSV exports are read as text (no inference pass), their header names are
normalised the same way and the declared columns are picked by name, so the
column order of the file does not matter.  The texts that the common CSV
tools read as a missing value (``NA``, ``null``, ``None``, empty, ...) become
nulls, so a CSV export means the same as the table it was exported from with
those values missing.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names of the marketplace order export after normalisation, in file order.
ORDER_REPORT_COLUMNS = [
    "index", "order_id", "date", "status", "fulfilment", "sales_channel",
    "ship_service_level", "style", "sku", "category", "size", "asin",
    "courier_status", "qty", "currency", "amount", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "promotion_ids", "b2b", "fulfilled_by",
    "unnamed_22",
]
# Wholesale (export) sales lines.
INTL_REPORT_COLUMNS = [
    "index", "date", "months", "customer", "style", "sku", "size", "pcs", "rate", "gross_amt",
]
# Stock snapshot per SKU.
STOCK_REPORT_COLUMNS = ["index", "sku_code", "design_no", "stock", "category", "size", "color"]
# Price list of two fulfilment providers: fee head, provider one, provider two.
WAREHOUSE_RATES_COLUMNS = ["index", "shipnest", "unnamed_1", "storeline"]
# Petty cash sheet.
EXPENSE_LEDGER_COLUMNS = ["index", "recived_amount", "unnamed_1", "expance", "unnamed_3"]

# Churn-scoring requests arrive typed.
SCORE_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("customer_id", StringType()),
        StructField("recency", IntegerType()),
        StructField("frequency", IntegerType()),
        StructField("monetary", DoubleType()),
        StructField("avg_order_value", DoubleType()),
        StructField("avg_qty", DoubleType()),
        StructField("total_qty", LongType()),
        StructField("num_categories", IntegerType()),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("state_enc", IntegerType()),
    ]
)


# Texts read as a missing value from CSV exports: the default missing-value
# list of pandas.read_csv, with which these exports are usually read.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def normalise_column_name(name: str) -> str:
    """Export header to column name: trim, lower-case, every run of other
    characters becomes one ``_`` (``Sales Channel `` -> ``sales_channel``,
    ``Unnamed: 22`` -> ``unnamed_22``)."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table called ``name`` in a folder of exports
    (``<name>.parquet`` or ``<name>.csv``, a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def select_declared(raw: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """``columns`` of an export as text, found by their normalised names."""
    renamed = {normalise_column_name(c): c for c in raw.columns}
    missing = [c for c in columns if c not in renamed]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select([F.col(f"`{renamed[c]}`").cast("string").alias(c) for c in columns])


def read_export(
    spark: SparkSession,
    path: str,
    columns: list[str],
    fmt: str = "parquet",
    missing_tokens: tuple[str, ...] = MISSING_VALUE_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read an export as text with normalised column names.

    Returns exactly ``columns``, all STRING, values unchanged (no trimming, nulls
    kept).  A declared column that is missing from the export is an error.

    For ``fmt="csv"`` the header names the columns; a value that equals one of
    ``missing_tokens`` exactly becomes null.  ``multi_line`` allows line breaks
    inside quoted values, which makes each file one task; exports known to be
    single-line can pass ``False`` so that large files are split.  Files of one
    folder whose headers differ are an error, so values never change columns.
    """
    if fmt != "csv":
        return select_declared(spark.read.format(fmt).load(path), path, columns)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    picked = select_declared(raw, path, columns)
    if not missing_tokens:
        return picked
    tokens = list(missing_tokens)
    return picked.select(
        [F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in columns]
    )


# Session setting naming the format of the export tables in a data folder.
EXPORT_FORMAT_SETTING = "spark.tillwise.exportFormat"
# Session setting; ``false`` says that no quoted value of the CSV exports holds a
# line break, so that Spark splits large files.
MULTI_LINE_SETTING = "spark.tillwise.csvMultiLine"


def export_format(spark: SparkSession) -> str:
    """``parquet`` (the default) or ``csv``, from the session setting."""
    fmt = (spark.conf.get(EXPORT_FORMAT_SETTING, None) or "parquet").lower()
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"{EXPORT_FORMAT_SETTING} must be parquet or csv, not {fmt}")
    return fmt


def load_export(
    spark: SparkSession, data_dir: str, name: str, columns: list[str], fmt: str | None = None
) -> DataFrame:
    """The export table ``name`` of a data folder, as text with the declared
    columns.  The format is ``fmt``, or else the session's export format."""
    fmt = fmt or export_format(spark)
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
    return read_export(spark, table_path(data_dir, name, fmt), columns, fmt, multi_line=multi_line)


def read_score_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Churn-scoring requests with their declared types."""
    raw = spark.read.format(fmt).load(path)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORE_REQUEST_SCHEMA])
