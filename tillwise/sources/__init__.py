"""Readers for the raw exports.  Every reader declares an all-text schema: the
exports are read as the text they hold and parsed later by explicit rules."""

from tillwise.sources.exports import (
    EXPENSE_LEDGER_COLUMNS,
    EXPORT_FORMAT_SETTING,
    INTL_REPORT_COLUMNS,
    ORDER_REPORT_COLUMNS,
    SCORE_REQUEST_SCHEMA,
    STOCK_REPORT_COLUMNS,
    WAREHOUSE_RATES_COLUMNS,
    export_format,
    load_export,
    normalise_column_name,
    read_export,
    read_score_requests,
    select_declared,
    table_path,
)

__all__ = [
    "EXPENSE_LEDGER_COLUMNS",
    "EXPORT_FORMAT_SETTING",
    "INTL_REPORT_COLUMNS",
    "ORDER_REPORT_COLUMNS",
    "SCORE_REQUEST_SCHEMA",
    "STOCK_REPORT_COLUMNS",
    "WAREHOUSE_RATES_COLUMNS",
    "export_format",
    "load_export",
    "normalise_column_name",
    "read_export",
    "read_score_requests",
    "select_declared",
    "table_path",
]
