"""Runners of the smaller exports: wholesale sales, stock, warehouse price
list and petty-cash ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import side_exports
from tillwise.plans.reports import order_lines
from tillwise.sources import (
    EXPENSE_LEDGER_COLUMNS,
    INTL_REPORT_COLUMNS,
    STOCK_REPORT_COLUMNS,
    WAREHOUSE_RATES_COLUMNS,
    load_export,
)

log = logging.getLogger(__name__)


def intl_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale sale lines; the number of header lines left out is logged."""
    raw = load_export(spark, data_dir, "intl_report", INTL_REPORT_COLUMNS)
    log.info("wholesale sales: %d repeated header lines dropped", side_exports.repeated_header_count(raw).first()[0])
    return side_exports.intl_sales(raw)


def stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_export(spark, data_dir, "stock_report", STOCK_REPORT_COLUMNS)
    return side_exports.stock_snapshot(raw)


def warehouse_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_export(spark, data_dir, "warehouse_rates", WAREHOUSE_RATES_COLUMNS)
    # Columns after the row number: fee head (headed by provider one's name),
    # provider one's price, provider two's price (headed by its name).
    head, first_price, second = WAREHOUSE_RATES_COLUMNS[1:4]
    return side_exports.rate_card(raw, head, [first_price, second], [head, second])


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_export(spark, data_dir, "expense_ledger", EXPENSE_LEDGER_COLUMNS)
    return side_exports.expense_summary(raw)


def intl_buyer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale revenue per buyer firm and month with each buyer's share."""
    return side_exports.buyer_monthly_revenue(intl_sales_clean(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand per SKU against the pace it sells at in the order lines."""
    return side_exports.stock_cover(stock_snapshot(spark, data_dir), order_lines(spark, data_dir))
