"""The customer table kept by a stream against the one built from all lines."""

from __future__ import annotations

import datetime as dt

import pytest
from tillwise.operators.rfm import customer_features
from tillwise.sources import ORDER_REPORT_COLUMNS
from tillwise.streaming import customer_stream as C
from tests.oracle import rows_of


def as_rows(table):
    return rows_of(tuple(row) for row in table.collect())


def test_customers_lapse_and_return_without_touching_the_others(spark, tmp_path):
    """Made-up lines: a buys first, b only later; then a comes back."""
    source, output, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))

    def arrive(order: str, city: str, date: dt.date, status: str = "Shipped") -> dict[str, tuple]:
        line = {"order_id": order, "date": date.strftime("%m-%d-%y"), "status": status, "ship_city": city, "ship_state": "S", "qty": "1", "amount": "5"}
        row = [(*[line.get(c) for c in ORDER_REPORT_COLUMNS],)]
        spark.createDataFrame(row, ", ".join(f"{c} string" for c in ORDER_REPORT_COLUMNS)).write.mode("append").parquet(source)
        C.run_customer_stream(spark, source, output, progress).awaitTermination()
        return {r.customer_id: (r.recency, r.frequency, r.churned) for r in C.current_customers(spark, output).collect()}

    start = dt.date(2022, 4, 1)
    assert arrive("1", "a", start) == {"A_S": (1, 1, 0)}
    assert arrive("2", "b", start + dt.timedelta(59)) == {"A_S": (60, 1, 0), "B_S": (1, 1, 0)}
    # A cancelled line moves the date but is no purchase.
    assert arrive("3", "c", start + dt.timedelta(60), "Cancelled") == {"A_S": (61, 1, 1), "B_S": (2, 1, 0)}
    assert arrive("4", "a", start + dt.timedelta(50)) == {"A_S": (11, 2, 0), "B_S": (2, 1, 0)}  # late
    assert arrive("4", "a", start + dt.timedelta(50)) == {"A_S": (11, 2, 0), "B_S": (2, 1, 0)}
