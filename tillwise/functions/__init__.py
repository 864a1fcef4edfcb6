"""Column expressions built only from Spark's native functions (no Python UDFs)."""

from tillwise.functions.calendar import dow_name, month_key, week_key
from tillwise.functions.parse import parse_amount, parse_decimal, parse_mdy_date, parse_number
from tillwise.functions.text import title_case, trim_space, trim_upper

__all__ = [
    "dow_name",
    "month_key",
    "week_key",
    "parse_amount",
    "parse_decimal",
    "parse_mdy_date",
    "parse_number",
    "title_case",
    "trim_space",
    "trim_upper",
]
