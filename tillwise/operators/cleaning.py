"""Cleaning of the raw order export into typed order lines.

One cleaned row per raw row whose date parses and whose order id is present.
Repeated export rows are kept (every report counts them again, as the source
does); the per-field views below key on ``index`` and so show each export row
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import (
    dow_name,
    month_key,
    parse_amount,
    parse_mdy_date,
    parse_number,
    title_case,
    trim_upper,
    week_key,
)
from tillwise.operators.scalars import with_scalars

# Export columns that carry no analytic value and are dropped.
DROPPED_COLUMNS = ("index", "unnamed_22", "promotion_ids", "asin")
# Status texts, compared exactly (case and spaces matter, as in the source).
DELIVERED_STATUS = "Shipped - Delivered to Buyer"
CANCELLED_STATUS = "Cancelled"

ORDER_LINE_COLUMNS = [
    "order_id", "date", "status", "fulfilment", "sales_channel", "ship_service_level",
    "style", "sku", "category", "size", "courier_status", "qty", "currency", "amount",
    "ship_city", "ship_state", "ship_postal_code", "ship_country", "b2b", "fulfilled_by",
    "revenue", "is_delivered", "is_cancelled", "month", "week", "dow", "customer_id",
]


def line_revenue(amount: F.Column, qty: F.Column) -> F.Column:
    """amount x qty computed in exact decimals, rounded half up to cents; 0 where
    it is too large for DECIMAL(18,2).

    Whole units and the fraction are multiplied apart, so that no product has
    more digits than a decimal holds and rounding happens once.  Small whole
    quantities, nearly all there are, need neither.
    """
    small = qty.try_cast("int")
    units = F.when(F.abs(qty) < 1e18, F.when(qty < 0, F.ceil(qty)).otherwise(F.floor(qty))).cast("decimal(19,0)")
    fraction = (qty.try_cast("decimal(38,18)") - units).cast("decimal(19,18)")
    exact = F.try_add(F.try_multiply(amount, units), F.round(amount * fraction, 2))
    product = F.when(small == qty, (amount * small).try_cast("decimal(18,2)")).otherwise(exact.try_cast("decimal(18,2)"))
    return F.coalesce(product, F.lit(0).cast("decimal(18,2)"))


def customer_key(city: F.Column, state: F.Column) -> F.Column:
    """``CITY_STATE`` from trimmed upper-cased parts; null when either is null."""
    return F.concat(trim_upper(city), F.lit("_"), trim_upper(state))


def delivered_flag(status: F.Column) -> F.Column:
    return F.coalesce(status == F.lit(DELIVERED_STATUS), F.lit(False)).cast("int")


def cancelled_flag(status: F.Column) -> F.Column:
    return status.eqNullSafe(F.lit(CANCELLED_STATUS)).cast("int")


def clean_order_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw all-text export -> typed order lines (27 columns), after the raw
    columns in ``keep``."""
    c = F.col
    date = parse_mdy_date(c("date"))
    amount = parse_amount(c("amount"))
    qty = parse_number(c("qty"))
    typed = raw.select(
        *keep,
        c("order_id"),
        date.alias("date"),
        c("status"),
        c("fulfilment"),
        c("sales_channel"),
        c("ship_service_level"),
        c("style"),
        c("sku"),
        title_case(c("category")).alias("category"),
        c("size"),
        c("courier_status"),
        qty.alias("qty"),
        c("currency"),
        amount.alias("amount"),
        c("ship_city"),
        trim_upper(c("ship_state")).alias("ship_state"),
        c("ship_postal_code"),
        c("ship_country"),
        F.coalesce(c("b2b") == F.lit("True"), F.lit(False)).alias("b2b"),
        c("fulfilled_by"),
        delivered_flag(c("status")).alias("is_delivered"),
        cancelled_flag(c("status")).alias("is_cancelled"),
        customer_key(c("ship_city"), c("ship_state")).alias("customer_id"),
    ).filter(c("date").isNotNull() & c("order_id").isNotNull())
    return typed.select(
        *keep,
        *[
            line_revenue(c("amount"), c("qty")).alias("revenue")
            if name == "revenue"
            else month_key(c("date")).alias("month")
            if name == "month"
            else week_key(c("date")).alias("week")
            if name == "week"
            else dow_name(c("date")).alias("dow")
            if name == "dow"
            else c(name)
            for name in ORDER_LINE_COLUMNS
        ]
    )


def dropped_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that ``clean_order_lines`` leaves out, with the ``reason``."""
    undated = F.when(parse_mdy_date("date").isNull(), "no_valid_date")
    reason = F.coalesce(undated, F.when(F.col("order_id").isNull(), "no_order_id"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def distinct_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per export ``index`` (repeated rows of the export are exact copies).

    Planned as a two-phase aggregate, so copies are merged before the shuffle.
    """
    return raw.select("index", *columns).distinct()


def parsed_dates(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "date")
    return rows.select("index", F.col("date").alias("date_text"), parse_mdy_date("date").alias("date"))


def parsed_numbers(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "qty", "amount")
    return rows.select(
        "index",
        F.col("qty").alias("qty_text"),
        F.col("amount").alias("amount_text"),
        parse_number("qty").alias("qty"),
        parse_amount("amount").alias("amount"),
    )


def cleaned_states(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "ship_state")
    return rows.select("index", F.col("ship_state").alias("state_raw"), trim_upper("ship_state").alias("ship_state"))


def cleaned_categories(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "category")
    return rows.select("index", F.col("category").alias("category_raw"), title_case("category").alias("category"))


def delivered_flags(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "status")
    return rows.select("index", "status", delivered_flag(F.col("status")).alias("is_delivered"))


def cancelled_flags(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "status")
    return rows.select("index", "status", cancelled_flag(F.col("status")).alias("is_cancelled"))


def line_revenues(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "amount", "qty")
    priced = rows.select("index", parse_amount("amount").alias("amount"), parse_number("qty").alias("qty"))
    return priced.select("index", "amount", "qty", line_revenue(F.col("amount"), F.col("qty")).alias("revenue"))


def customer_keys(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "ship_city", "ship_state")
    return rows.select("index", customer_key(F.col("ship_city"), F.col("ship_state")).alias("customer_id"))


def _dated(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, "date")
    return rows.select("index", parse_mdy_date("date").alias("date")).filter(F.col("date").isNotNull())


def calendar_months(raw: DataFrame) -> DataFrame:
    return _dated(raw).select("index", "date", month_key("date").alias("month"))


def calendar_weeks(raw: DataFrame) -> DataFrame:
    return _dated(raw).select("index", "date", week_key("date").alias("week"))


def calendar_weekdays(raw: DataFrame) -> DataFrame:
    return _dated(raw).select("index", "date", dow_name("date").alias("dow"))


def null_profile(lines: DataFrame) -> DataFrame:
    """Null count per column, only columns that hold a null.  One pass: all
    counts are computed in a single aggregate, then unpivoted."""
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in lines.columns])
    long = counts.unpivot([], lines.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def dataset_profile(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """One-row summary of the cleaned lines and of what cleaning dropped."""
    kept = lines.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("category").alias("num_categories"),
    )
    inputs = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    return with_scalars(kept, inputs).select(
        "row_count",
        F.lit(len(lines.columns)).cast("int").alias("column_count"),
        "min_date",
        "max_date",
        "num_categories",
        "input_rows",
        (F.col("input_rows") - F.col("row_count")).alias("dropped_rows"),
    )


# --- Reference SQL (DuckDB dialect) for the cleaning rules -------------------

# Unicode White_Space characters, as a regular-expression class.
WHITE_SPACE_CLASS = r"[\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def sql_title(expr: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all(lower("
        + sql_trim(expr)
        + r"), '(\pL+|\PL+)', 1), lambda x: upper(left(x, 1)) || substr(x, 2)), '')"
    )


def sql_date(expr: str) -> str:
    def part(i: int) -> str:
        return f"CAST(split_part({expr}, '-', {i}) AS INTEGER)"

    year = f"CASE WHEN {part(3)} >= 69 THEN 1900 + {part(3)} ELSE 2000 + {part(3)} END"
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') "
        f"THEN try(make_date({year}, {part(1)}, {part(2)})) END"
    )


def _sql_plain(expr: str) -> str:
    t = sql_trim(expr)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN {t} END"


def sql_number(expr: str) -> str:
    v = f"TRY_CAST({_sql_plain(expr)} AS DOUBLE)"
    return f"COALESCE(CASE WHEN isfinite({v}) THEN {v} END, 0.0)"


def sql_amount(expr: str) -> str:
    return f"COALESCE(TRY_CAST(ROUND(TRY_CAST({_sql_plain(expr)} AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2))"


ORDER_LINES_SQL = f"""
SELECT order_id, date, status, fulfilment, sales_channel, ship_service_level, style, sku,
       category, size, courier_status, qty, currency, amount, ship_city, ship_state,
       ship_postal_code, ship_country, b2b, fulfilled_by,
       COALESCE(CAST(ROUND(amount * CAST(qty AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)), 0) AS revenue,
       is_delivered, is_cancelled,
       strftime(date, '%Y-%m') AS month,
       strftime(date - CAST(isodow(date) - 1 AS INTEGER), '%Y-%m-%d') || '/' ||
         strftime(date - CAST(isodow(date) - 1 AS INTEGER) + 6, '%Y-%m-%d') AS week,
       dayname(date) AS dow,
       customer_id
FROM (
  SELECT order_id, {sql_date('date')} AS date, status, fulfilment, sales_channel,
         ship_service_level, style, sku, {sql_title('category')} AS category, size,
         courier_status, {sql_number('qty')} AS qty, currency, {sql_amount('amount')} AS amount,
         ship_city, upper({sql_trim('ship_state')}) AS ship_state, ship_postal_code,
         ship_country, COALESCE(b2b = 'True', false) AS b2b, fulfilled_by,
         CASE WHEN status = 'Shipped - Delivered to Buyer' THEN 1 ELSE 0 END AS is_delivered,
         CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
         upper({sql_trim('ship_city')}) || '_' || upper({sql_trim('ship_state')}) AS customer_id
  FROM order_report
) t
WHERE date IS NOT NULL AND order_id IS NOT NULL
"""

SQL_CUSTOMER = f"upper({sql_trim('ship_city')}) || '_' || upper({sql_trim('ship_state')})"


def sql_sold_rows(columns: str) -> str:
    """Each sold row of the export once, with its index and ``columns``; date,
    revenue and units are parsed."""
    return f"""(SELECT DISTINCT index, {columns} FROM (
      SELECT *, COALESCE(CAST(ROUND(price * CAST(units AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)), 0) AS revenue FROM (
        SELECT * EXCLUDE (date), {sql_date('date')} AS date, {sql_amount('amount')} AS price, {sql_number('qty')} AS units
        FROM order_report WHERE order_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled') p) r
      WHERE date IS NOT NULL AND revenue > 0)"""


DISTINCT_EXPORT_ROWS_SQL = "(SELECT DISTINCT * FROM order_report)"

PARSED_DATES_SQL = f"SELECT index, date AS date_text, {sql_date('date')} AS date FROM {DISTINCT_EXPORT_ROWS_SQL} r"
PARSED_NUMBERS_SQL = (
    f"SELECT index, qty AS qty_text, amount AS amount_text, {sql_number('qty')} AS qty, "
    f"{sql_amount('amount')} AS amount FROM {DISTINCT_EXPORT_ROWS_SQL} r"
)
CLEANED_STATES_SQL = f"SELECT index, ship_state AS state_raw, upper({sql_trim('ship_state')}) AS ship_state FROM {DISTINCT_EXPORT_ROWS_SQL} r"
CLEANED_CATEGORIES_SQL = f"SELECT index, category AS category_raw, {sql_title('category')} AS category FROM {DISTINCT_EXPORT_ROWS_SQL} r"
DELIVERED_FLAGS_SQL = (
    "SELECT index, status, CASE WHEN status = 'Shipped - Delivered to Buyer' THEN 1 ELSE 0 END AS is_delivered "
    f"FROM {DISTINCT_EXPORT_ROWS_SQL} r"
)
CANCELLED_FLAGS_SQL = (
    f"SELECT index, status, CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled FROM {DISTINCT_EXPORT_ROWS_SQL} r"
)
LINE_REVENUES_SQL = (
    "SELECT index, amount, qty, COALESCE(CAST(ROUND(amount * CAST(qty AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)), 0) AS revenue "
    f"FROM (SELECT index, {sql_amount('amount')} AS amount, {sql_number('qty')} AS qty FROM {DISTINCT_EXPORT_ROWS_SQL} r) p"
)
CUSTOMER_KEYS_SQL = (
    f"SELECT index, upper({sql_trim('ship_city')}) || '_' || upper({sql_trim('ship_state')}) AS customer_id "
    f"FROM {DISTINCT_EXPORT_ROWS_SQL} r"
)
_DATED_SQL = f"(SELECT index, {sql_date('date')} AS date FROM {DISTINCT_EXPORT_ROWS_SQL} r) d WHERE date IS NOT NULL"
CALENDAR_MONTHS_SQL = f"SELECT index, date, strftime(date, '%Y-%m') AS month FROM {_DATED_SQL}"
CALENDAR_WEEKS_SQL = (
    "SELECT index, date, strftime(date - CAST(isodow(date) - 1 AS INTEGER), '%Y-%m-%d') || '/' || "
    f"strftime(date - CAST(isodow(date) - 1 AS INTEGER) + 6, '%Y-%m-%d') AS week FROM {_DATED_SQL}"
)
CALENDAR_WEEKDAYS_SQL = f"SELECT index, date, dayname(date) AS dow FROM {_DATED_SQL}"

SCANNED_EXPORT_SQL = "SELECT * FROM order_report"
CLEANED_LINES_SQL = ORDER_LINES_SQL
NULL_PROFILE_SQL = f"""
WITH order_lines AS ({ORDER_LINES_SQL})
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT {', '.join(f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS {c}" for c in ORDER_LINE_COLUMNS)} FROM order_lines)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
) WHERE null_count > 0
"""
DATASET_PROFILE_SQL = f"""
WITH order_lines AS ({ORDER_LINES_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, 27 AS column_count, MIN(date) AS min_date, MAX(date) AS max_date,
       CAST(COUNT(DISTINCT category) AS BIGINT) AS num_categories,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM order_report) AS input_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM order_report) - CAST(COUNT(*) AS BIGINT) AS dropped_rows
FROM order_lines
"""


def sql_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Exact half-up rounding of numerator/denominator (both whole numbers,
    denominator > 0) to ``scale`` decimals, as a DOUBLE, in integer arithmetic."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    p = 10 ** scale
    return f"(sign({n}) * ((2 * {p} * abs({n}) + {d}) // (2 * {d})) / {float(p)})"


def sql_half_up_cents(cents: str, count: str) -> str:
    """Exact half-up mean of an integer number of cents over a count, as DECIMAL(18,2)."""
    n = f"CAST({cents} AS HUGEINT)"
    d = f"CAST({count} AS HUGEINT)"
    return f"CAST(CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


def sql_cents(decimal_sum: str) -> str:
    return f"CAST(({decimal_sum}) * 100 AS HUGEINT)"
