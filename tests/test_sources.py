"""Reading exports: CSV columns picked by header name, missing-value texts,
quoted separators and line breaks, white space kept."""

from __future__ import annotations

import pytest
from tillwise.sources import read_export


def test_csv_export_is_read_by_header_name(spark, tmp_path):
    # Made-up rows: raw export headers in another order than declared, an
    # extra column, missing-value texts, a quoted comma and line break, and
    # values with edge spaces.
    text = (
        'Ship-State ,Order ID,Extra,Amount\n'
        ' Kerala ,A-1,x,"1,200.00"\n'
        'NA,A-2,y,NaN\n'
        ',A-3,z,"12\n34"\n'
        'None,"",w,null\n'
    )
    path = tmp_path / "orders.csv"
    path.write_text(text)
    got = read_export(spark, str(path), ["order_id", "ship_state", "amount"], fmt="csv")
    assert got.columns == ["order_id", "ship_state", "amount"]
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == sorted(
        [("A-1", " Kerala ", "1,200.00"), ("A-2", None, None), ("A-3", None, "12\n34"), (None, None, None)],
        key=repr,
    )


def test_csv_missing_texts_can_be_kept(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("order_id,ship_state\nA-1,NA\n")
    got = read_export(spark, str(path), ["order_id", "ship_state"], fmt="csv", missing_tokens=())
    assert [tuple(r) for r in got.collect()] == [("A-1", "NA")]


def test_csv_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order id,amount\n1,2\n")
    (tmp_path / "b.csv").write_text("amount,order id\n3,4\n")
    with pytest.raises(Exception, match="header"):
        read_export(spark, str(tmp_path), ["order_id", "amount"], "csv").collect()
