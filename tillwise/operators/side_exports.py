"""Typed views of the smaller exports: wholesale sales, stock, warehouse price
list and petty-cash ledger.

The same parsing rules as the order lines apply (``M-D-YY`` dates, plain
numbers or zero, title-cased categories), so a SKU or a category means the
same thing in every table.  The wholesale table grows with the order tables
and is processed as a plain narrow scan; the price list and the ledger are
small fixed sheets but go through the same DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import parse_decimal, parse_mdy_date, parse_number, title_case, trim_space
from tillwise.functions.calendar import month_key
from tillwise.functions.exact import cents, half_up_percent
from tillwise.operators.cleaning import (
    ORDER_LINES_SQL,
    sql_amount,
    sql_cents,
    sql_date,
    sql_half_up,
    sql_number,
    sql_title,
    sql_trim,
)
from tillwise.operators.sales import sold_lines
from tillwise.operators.scalars import with_scalars

# Header texts that mark a header line repeated inside the wholesale data.
INTL_HEADER_DATE = "DATE"
INTL_HEADER_PCS = "PCS"
# Fee head text of the second header row of the warehouse price list.
RATE_CARD_HEADER = "Fee head"
# Texts of the second header row and of the closing total row of the ledger.
LEDGER_HEADER_TEXTS = ["Detail", "Rupees"]
LEDGER_TOTAL = "Total"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(22,2)"


def _is_repeated_header(intl: DataFrame) -> F.Column:
    return (F.col("date") == INTL_HEADER_DATE) & (F.col("pcs") == INTL_HEADER_PCS)


def repeated_header_count(intl: DataFrame) -> DataFrame:
    """One row: how many header lines are repeated inside the wholesale data."""
    return intl.agg(F.count_if(F.coalesce(_is_repeated_header(intl), F.lit(False))).alias("repeated_headers"))


def intl_sales(intl: DataFrame) -> DataFrame:
    """Typed wholesale sale lines, repeated header lines removed."""
    kept = intl.filter(~F.coalesce(_is_repeated_header(intl), F.lit(False)))
    return kept.select(
        "index",
        parse_mdy_date("date").alias("date"),
        "customer",
        "style",
        "sku",
        "size",
        parse_number("pcs").alias("pcs"),
        parse_decimal("rate").cast(MONEY).alias("rate"),
        parse_decimal("gross_amt").cast(MONEY).alias("gross_amount"),
    )


def stock_snapshot(stock: DataFrame) -> DataFrame:
    """Typed stock rows; duplicated SKUs keep both rows."""
    return stock.select(
        "index",
        F.col("sku_code").alias("sku"),
        "design_no",
        parse_number("stock").alias("stock"),
        title_case("category").alias("category"),
        "size",
        "color",
    )


def buyer_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Wholesale revenue, pieces and lines per buyer firm and month, with the
    buyer's percentage of that month's wholesale revenue, pieces and lines.

    ``sales`` are the typed wholesale lines (``intl_sales``); lines without a
    date or a buyer are left out.  The per-buyer aggregation is two-phase, so
    the buyer holding a tenth of all lines is combined on the map side before
    the shuffle.  The month totals are summed from the per-buyer rows over all
    three measures, so both sides of the join read the same aggregated
    exchange (one scan, one shuffle); the totals hold one row per month and
    adaptive execution broadcasts them when they are small.
    """
    dated = sales.filter(F.col("date").isNotNull() & F.col("customer").isNotNull()).select(
        month_key("date").alias("month"), "customer", "pcs", "gross_amount"
    )
    per_buyer = dated.groupBy("month", "customer").agg(
        F.sum("gross_amount").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("pcs").alias("pieces"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_month = per_buyer.groupBy("month").agg(
        F.sum("revenue").alias("_month_revenue"),
        F.sum("pieces").alias("_month_pieces"),
        F.sum("lines").alias("_month_lines"),
    )
    joined = per_buyer.join(per_month, "month")
    revenue_share = F.when(
        F.col("_month_revenue") > 0, half_up_percent(cents(F.col("revenue")), cents(F.col("_month_revenue")), 2)
    )
    piece_share = F.when(F.col("_month_pieces") > 0, F.col("pieces") * 100.0 / F.col("_month_pieces"))
    line_share = half_up_percent(F.col("lines"), F.col("_month_lines"), 2)
    return joined.select(
        "month",
        "customer",
        "revenue",
        "pieces",
        "lines",
        revenue_share.alias("revenue_share_pct"),
        piece_share.alias("pieces_share_pct"),
        line_share.alias("lines_share_pct"),
    )


def latest_stock(stock: DataFrame) -> DataFrame:
    """Units in stock per SKU.  A SKU listed twice keeps its later row (the
    higher row number, compared as a number), the last count written to the
    sheet; rows without a SKU are left out.  One two-phase hash aggregation,
    no window."""
    row_number = F.col("index").try_cast("bigint")
    return (
        stock.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max_by("stock", row_number).alias("stock"))
    )


def stock_cover(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Units in stock per SKU against units sold per SKU over the order span.

    ``stock`` is the typed snapshot (``stock_snapshot``), ``lines`` the cleaned
    order lines.  Units sold count sales lines only (not cancelled, positive
    revenue).  The order span is the number of days from the first to the last
    dated order line, both ends included; it is one whole-table scalar attached
    as a literal.  ``daily_units`` is units sold per day of the span and
    ``days_cover`` the days the stock lasts at that rate (null for SKUs with no
    sales).  Every SKU of the snapshot is kept, sold or not; both sides are
    aggregated to one row per SKU before they are joined.
    """
    on_hand = latest_stock(stock)
    sold = (
        sold_lines(lines)
        .filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("qty").cast("bigint").alias("units_sold"))
    )
    span = lines.filter(F.col("date").isNotNull()).agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("_span_days")
    )
    joined = with_scalars(on_hand.join(sold, "sku", "left"), span)
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint"))
    daily = units.cast("double") / F.col("_span_days").cast("double")
    cover = F.when(units > 0, F.col("stock") * F.col("_span_days").cast("double") / units.cast("double"))
    return joined.select(
        "sku",
        "stock",
        units.alias("units_sold"),
        F.col("_span_days").cast("int").alias("span_days"),
        daily.alias("daily_units"),
        cover.alias("days_cover"),
    )


def rate_card(rates: DataFrame, head: str, prices: list[str], providers: list[str]) -> DataFrame:
    """One row per fee head and provider with a price.

    ``head`` is the fee-head column, ``prices`` the price columns and
    ``providers`` the provider names in the same order (the export names
    provider one in the header of the fee-head column).  The second header row
    and rows without a fee head are skipped, and so are empty prices.
    """
    fee_head = trim_space(head)
    rows = rates.filter(
        fee_head.isNotNull() & (fee_head != "") & (fee_head != RATE_CARD_HEADER)
    ).select(
        "index",
        fee_head.alias("fee_head"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("provider"), trim_space(price).alias("price_text"))
                    for price, name in zip(prices, providers)
                ]
            )
        ).alias("offer"),
    )
    return rows.select("index", "fee_head", "offer.provider", "offer.price_text").filter(
        F.col("price_text").isNotNull() & (F.col("price_text") != "")
    )


def expense_summary(
    ledger: DataFrame,
    item: str = "expance",
    received: str = "unnamed_1",
    spent: str = "unnamed_3",
) -> DataFrame:
    """One row: entries, totals received and spent, the totals the sheet states,
    and the balance.  The second header row and the total row are not entries."""
    texts = [F.coalesce(trim_space(c), F.lit("")) for c in (item, received, spent)]
    is_header = F.lit(False)
    for t in texts:
        is_header = is_header | t.isin(*LEDGER_HEADER_TEXTS)
    is_total = F.coalesce(F.col(item) == LEDGER_TOTAL, F.lit(False))
    got = parse_decimal(received).cast(MONEY)
    paid = parse_decimal(spent).cast(MONEY)
    entry = ~is_header & ~is_total
    summed = ledger.agg(
        F.count_if(entry).cast("bigint").alias("entries"),
        F.sum(F.when(entry, got).otherwise(F.lit(0).cast(MONEY))).alias("total_received"),
        F.sum(F.when(entry, paid).otherwise(F.lit(0).cast(MONEY))).alias("total_spent"),
        F.max(F.when(is_total, got)).alias("stated_received"),
        F.max(F.when(is_total, paid)).alias("stated_spent"),
    )
    return summed.select(
        "entries",
        F.coalesce("total_received", F.lit(0)).cast(MONEY).alias("total_received"),
        F.coalesce("total_spent", F.lit(0)).cast(MONEY).alias("total_spent"),
        F.col("stated_received").cast(MONEY).alias("stated_received"),
        F.col("stated_spent").cast(MONEY).alias("stated_spent"),
        (F.coalesce("total_received", F.lit(0)) - F.coalesce("total_spent", F.lit(0))).cast(MONEY).alias("balance"),
    )


# --- Reference SQL (DuckDB dialect), over the raw export views ---

_amount, _date, _number, _title, _trim = sql_amount, sql_date, sql_number, sql_title, sql_trim

INTL_SALES_SQL = f"""
SELECT index, {_date('date')} AS date, customer, style, sku, size, {_number('pcs')} AS pcs,
       {_amount('rate')} AS rate, {_amount('gross_amt')} AS gross_amount
FROM intl_report WHERE NOT COALESCE(date = 'DATE' AND pcs = 'PCS', false)"""

STOCK_SNAPSHOT_SQL = f"""
SELECT index, sku_code AS sku, design_no, {_number('stock')} AS stock,
       CASE WHEN category IS NULL THEN NULL ELSE {_title('category')} END AS category, size, color
FROM stock_report"""

RATE_CARD_SQL = f"""
WITH r AS (SELECT index, {_trim('shipnest')} AS fee_head, {_trim('unnamed_1')} AS p1, {_trim('storeline')} AS p2
           FROM warehouse_rates),
k AS (SELECT * FROM r WHERE fee_head IS NOT NULL AND fee_head <> '' AND fee_head <> 'Fee head')
SELECT index, fee_head, 'shipnest' AS provider, p1 AS price_text FROM k WHERE p1 IS NOT NULL AND p1 <> ''
UNION ALL
SELECT index, fee_head, 'storeline' AS provider, p2 AS price_text FROM k WHERE p2 IS NOT NULL AND p2 <> ''"""

EXPENSE_SUMMARY_SQL = f"""
WITH t AS (SELECT *, COALESCE(expance = 'Total', false) AS is_total,
                  (COALESCE({_trim('expance')}, '') IN ('Detail', 'Rupees')
                   OR COALESCE({_trim('unnamed_1')}, '') IN ('Detail', 'Rupees')
                   OR COALESCE({_trim('unnamed_3')}, '') IN ('Detail', 'Rupees')) AS is_header,
                  {_amount('unnamed_1')} AS got, {_amount('unnamed_3')} AS paid
           FROM expense_ledger)
SELECT CAST(COUNT(*) FILTER (WHERE NOT is_total AND NOT is_header) AS BIGINT) AS entries,
       CAST(COALESCE(SUM(got) FILTER (WHERE NOT is_total AND NOT is_header), 0) AS DECIMAL(18,2)) AS total_received,
       CAST(COALESCE(SUM(paid) FILTER (WHERE NOT is_total AND NOT is_header), 0) AS DECIMAL(18,2)) AS total_spent,
       CAST(MAX(got) FILTER (WHERE is_total) AS DECIMAL(18,2)) AS stated_received,
       CAST(MAX(paid) FILTER (WHERE is_total) AS DECIMAL(18,2)) AS stated_spent,
       CAST(COALESCE(SUM(got) FILTER (WHERE NOT is_total AND NOT is_header), 0)
            - COALESCE(SUM(paid) FILTER (WHERE NOT is_total AND NOT is_header), 0) AS DECIMAL(18,2)) AS balance
FROM t"""

BUYER_MONTHLY_REVENUE_SQL = f"""
WITH s AS ({INTL_SALES_SQL}),
b AS (SELECT strftime(date, '%Y-%m') AS month, customer,
             CAST(SUM(gross_amount) AS DECIMAL(22,2)) AS revenue, SUM(pcs) AS pieces, COUNT(*) AS lines
      FROM s WHERE date IS NOT NULL AND customer IS NOT NULL GROUP BY 1, 2),
m AS (SELECT month, SUM(revenue) AS month_revenue, SUM(pieces) AS month_pieces, SUM(lines) AS month_lines
      FROM b GROUP BY 1)
SELECT b.month, customer, revenue, pieces, lines,
       CASE WHEN month_revenue > 0 THEN {sql_half_up(sql_cents('revenue') + ' * 100', sql_cents('month_revenue'), 2)} END
         AS revenue_share_pct,
       CASE WHEN month_pieces > 0 THEN pieces * 100.0 / month_pieces END AS pieces_share_pct,
       {sql_half_up('lines * 100', 'month_lines', 2)} AS lines_share_pct
FROM b JOIN m ON b.month = m.month"""

STOCK_COVER_SQL = f"""
WITH st AS ({STOCK_SNAPSHOT_SQL}),
k AS (SELECT sku, arg_max(stock, TRY_CAST(index AS BIGINT)) AS stock FROM st WHERE sku IS NOT NULL GROUP BY 1),
l AS ({ORDER_LINES_SQL}),
u AS (SELECT sku, CAST(SUM(qty) AS BIGINT) AS units_sold FROM l
      WHERE is_cancelled = 0 AND revenue > 0 AND sku IS NOT NULL GROUP BY 1),
d AS (SELECT date_diff('day', MIN(date), MAX(date)) + 1 AS span_days FROM l WHERE date IS NOT NULL)
SELECT k.sku, k.stock, COALESCE(u.units_sold, 0) AS units_sold, CAST(d.span_days AS INTEGER) AS span_days,
       CAST(COALESCE(u.units_sold, 0) AS DOUBLE) / CAST(d.span_days AS DOUBLE) AS daily_units,
       CASE WHEN COALESCE(u.units_sold, 0) > 0
            THEN k.stock * CAST(d.span_days AS DOUBLE) / CAST(u.units_sold AS DOUBLE) END AS days_cover
FROM k LEFT JOIN u ON k.sku = u.sku CROSS JOIN d"""
