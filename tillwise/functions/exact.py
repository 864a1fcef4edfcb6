"""Exact decimal rounding of ratios.

Decimal division in Spark keeps a limited scale (6-12 places for the
operand sizes here) and rounds there; rounding that result again to 1 or 2
places can go wrong when the exact ratio sits just below a half-way point.
These helpers round p / q half up (away from zero) in whole-number arithmetic,
so the result is the correctly rounded exact ratio for any data size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _floor_div(n: Column, d: Column) -> Column:
    """floor(n / d) for whole numbers n >= 0, d > 0, without a rounded quotient."""
    return ((n - F.pmod(n, d)) / d).cast(_WHOLE)


def half_up_ratio(p: Column, q: Column, scale: int) -> Column:
    """p / q rounded half away from zero to ``scale`` places, as DECIMAL(38, scale).

    ``p`` and ``q`` must hold whole numbers (integers, or decimals with no
    fraction); ``q`` must be positive.  Null when either is null.
    """
    p = p.cast(_WHOLE)
    q = q.cast(_WHOLE)
    factor = F.lit(10**scale).cast(_WHOLE)
    magnitude = _floor_div(F.abs(p) * factor * 2 + q, q * 2)
    signed = F.when(p < 0, -magnitude).otherwise(magnitude)
    return (signed.cast(f"decimal(38,{scale})") / factor).cast(f"decimal(38,{scale})")


def cents(amount: Column) -> Column:
    """A DECIMAL(_, 2) money value as a whole number of cents."""
    return (amount * 100).cast(_WHOLE)


def half_up_percent(part: Column, whole: Column, scale: int) -> Column:
    """100 x part / whole rounded half up to ``scale`` places, as DOUBLE.

    ``part`` and ``whole`` are both counts or both money values with two
    decimals (scaled to cents first).
    """
    return half_up_ratio(part * 100, whole, scale).cast("double")


def mean_cents(total: Column, count: Column) -> Column:
    """Mean of a money total over a count, rounded half up to cents, DECIMAL(18,2)."""
    in_cents = half_up_ratio(cents(total), count, 0)
    return (in_cents / 100).cast("decimal(18,2)")
