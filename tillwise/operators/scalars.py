"""Whole-table scalars (a reference date, totals, bin bounds) attached to rows.

A one-row aggregate is computed as its own small job, its single row is read
on the driver (a handful of values, whatever the table size) and attached to
every row as typed literals, so the row-level plan needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_columns(one_row: DataFrame) -> list[Column]:
    """The values of a one-row DataFrame as typed literal columns."""
    rows = one_row.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one row of scalars, got {len(rows)}")
    row = rows[0]
    return [
        F.lit(row[field.name]).cast(field.dataType).alias(field.name) for field in one_row.schema.fields
    ]


def with_scalars(df: DataFrame, *one_rows: DataFrame) -> DataFrame:
    """``df`` with the columns of each one-row DataFrame added to every row."""
    extra: list[Column] = []
    for one_row in one_rows:
        extra.extend(scalar_columns(one_row))
    return df.select("*", *extra)
