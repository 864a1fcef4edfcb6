"""The text rules of the cleaning step on hand-typed values, with the answers
typed by hand: dates, numbers, money, title case and Unicode trimming."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.functions import parse_decimal, parse_mdy_date, parse_number, title_case, trim_upper

D = dt.date

DATES = [
    ("4-30-22", D(2022, 4, 30)),
    ("04-01-22", D(2022, 4, 1)),
    ("12-31-21", D(2021, 12, 31)),
    ("2-29-24", D(2024, 2, 29)),
    ("2-29-22", None),  # not a leap year
    ("13-45-22", None),
    ("1-1-69", D(1969, 1, 1)),
    ("1-1-68", D(2068, 1, 1)),
    ("01-01-2022", None),  # four-digit year is not the export's shape
    (" 4-30-22", None),
    ("4/30/22", None),
    ("", None),
    (None, None),
]

NUMBERS = [
    ("3", 3.0),
    (" 3 ", 3.0),
    ("1e3", 1000.0),
    ("-2.5", -2.5),
    (".5", 0.5),
    ("1d", 0.0),
    ("1f", 0.0),
    ("NaN", 0.0),
    ("Infinity", 0.0),
    ("1e999", 0.0),
    ("9" * 400, 0.0),
    ("-12.", -12.0),
    ("+7", 7.0),
    ("3\n", 3.0),
    ("3\u0085", 3.0),
    ("1,200", 0.0),
    ("", 0.0),
    (None, 0.0),
]

MONEY = [
    ("1.005", Decimal("1.01")),
    ("2.675", Decimal("2.68")),
    ("-0.125", Decimal("-0.13")),
    ("399.00", Decimal("399.00")),
    ("399.00\u00a0", Decimal("399.00")),
    ("399.00\u2028", Decimal("399.00")),
    ("12345678901234567.00", Decimal("0.00")),
    ("1,200.00", Decimal("0.00")),
    ("₹12.00", Decimal("0.00")),
    ("NaN", Decimal("0.00")),
    (None, Decimal("0.00")),
]

TITLES = [
    ("t-shirt", "T-Shirt"),
    ("SET", "Set"),
    ("3xl", "3Xl"),
    ("crop  top", "Crop  Top"),
    ("KURTA\n", "Kurta"),
    ("éCRU top", "Écru Top"),
    ("o'neil", "O'Neil"),
    ("  ethnic dress  ", "Ethnic Dress"),
    ("western dress", "Western Dress"),
    ("", ""),
    (None, None),
]

STATES = [
    (" kerala ", "KERALA"),
    (" tamil nadu ", "TAMIL NADU"),
    ("Goa\t", "GOA"),
    ("\u00a0goa\u2003", "GOA"),  # no-break space and em space are white space too
    ("\u3000\u2028\x85\x0b new\u00a0delhi\u1680\u200a\u202f\u205f\r\n", "NEW\u00a0DELHI"),
    ("\u200bgoa\ufeff", "\u200bGOA\ufeff"),  # zero-width characters are no white space
    ("\t\u2003", ""),
    ("goa\u00a0", "GOA"),
    ("\x7fgoa", "\x7fGOA"),
    ("g", "G"),
    ("straße", "STRASSE"),
    (None, None),
]


def _apply(spark, rule, cases):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = dict((r["i"], r["out"]) for r in df.select("i", rule(F.col("v")).alias("out")).collect())
    return [got[i] for i in range(len(cases))]


@pytest.mark.parametrize(
    "rule,cases",
    [
        (parse_mdy_date, DATES),
        (parse_number, NUMBERS),
        (parse_decimal, MONEY),
        (title_case, TITLES),
        (trim_upper, STATES),
    ],
    ids=["date", "number", "money", "title", "state"],
)
def test_rule_gives_the_typed_answers(spark, rule, cases):
    assert _apply(spark, rule, cases) == [want for _, want in cases]
