"""Calendar keys of a DATE column, as sortable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import _col

# Weekday names in calendar order, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_key(c: Column | str) -> Column:
    """``YYYY-MM``; sorting the text sorts months in time order."""
    return F.date_format(_col(c), "yyyy-MM")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _col(c)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 0 days back.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def week_key(c: Column | str) -> Column:
    """``YYYY-MM-DD/YYYY-MM-DD``: Monday on or before the date, slash, the Sunday after."""
    monday = week_start(c)
    return F.concat(
        F.date_format(monday, "yyyy-MM-dd"),
        F.lit("/"),
        F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"),
    )


def dow_name(c: Column | str) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(_col(c), "EEEE")
