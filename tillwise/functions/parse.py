"""Tolerant parsing of exported text into dates and numbers.

Every parser returns null (dates) or zero (numbers) for text it does not accept
instead of raising, so one malformed cell never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import _col, trim_space

# Month, day and two-digit year separated by single hyphens, nothing else.
MDY_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$"
# Two-digit years from this value up belong to the 1900s (69 -> 1969, 68 -> 2068).
CENTURY_PIVOT = 69
# Optional sign, digits with optional point and digits (or point and digits),
# optional exponent.  No thousands separators, currency signs or words.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# What nearly all numbers look like: no white space around them and always finite.
# ``$`` would allow a line break at the end.
SHORT_NUMBER_PATTERN = r"^-?[0-9]{1,15}([.][0-9]{1,15})?\z"


def parse_mdy_date(c: Column | str) -> Column:
    """Parse ``M-D-YY`` text into a DATE, null unless the text is exactly that
    shape and names a real calendar day."""
    text = _col(c)
    # Text of the pattern ends in its two-digit year.  A date in ISO order is cast in a
    # fraction of the time that parsing by a pattern takes.
    year = F.substring(text, -2, 2)
    century = F.when(year >= F.lit(f"{CENTURY_PIVOT:02d}"), F.lit("19")).otherwise(F.lit("20"))
    iso = F.concat(century, year, F.lit("-"), F.substring_index(text, "-", 2))
    return F.when(text.rlike(MDY_PATTERN), iso.try_cast("date"))


def _plain_number_text(c: Column | str) -> Column:
    trimmed = trim_space(c)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed)


def is_number(c: Column | str) -> Column:
    """Whether a text is a plain finite number; false for null."""
    value = _plain_number_text(c).try_cast("double")
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Text to DOUBLE; 0 for null, empty, non-plain or non-finite text."""
    text = _col(c)
    finite = F.when(is_number(text), _plain_number_text(text).try_cast("double")).otherwise(F.lit(0.0))
    return F.when(text.rlike(SHORT_NUMBER_PATTERN), text.try_cast("double")).otherwise(finite)


def parse_decimal(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Text to DECIMAL(precision, scale), rounded half up from the exact decimal
    text (never through a binary double); 0 for anything that is not a plain
    finite number or does not fit."""
    text, kind = _col(c), f"decimal({precision},{scale})"
    short = text.rlike(SHORT_NUMBER_PATTERN)
    rounded = F.when(short, text.try_cast(kind)).otherwise(_plain_number_text(text).try_cast(kind))
    return F.coalesce(rounded, F.lit(0).cast(kind))


def parse_amount(c: Column | str) -> Column:
    """Per-unit price text to DECIMAL(18,2)."""
    return parse_decimal(c, 2, 18)
