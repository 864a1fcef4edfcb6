"""Spelling variants of customers against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from tillwise.operators.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        different = [i for i in range(len(a)) if a[i] != b[i]]
        i = different[0]
        return len(different) == 1 or different == [i, i + 1] and a[i] == b[i + 1] and a[i + 1] == b[i]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(customers: list[tuple], codes: dict[str, set]) -> set[tuple]:
    found = set()
    for own, state, n in customers:
        city = own[: -len(state) - 1]
        better = [
            (-m, other) for other, its, m in customers
            if its == state and (-m, other.encode()) < (-n, own.encode()) and one_edit(city, other[: -len(state) - 1])
        ]
        if better:
            m, other = min(better, key=lambda b: (b[0], b[1].encode()))
            found.add((own, other, n, -m, len(codes.get(own, set()) & codes.get(other, set()))))
    return found


def test_no_variant_is_missed(spark):
    """Made-up cities of few different letters, so that most have variants."""
    rng = random.Random(4)
    cities = {"".join(rng.choices("ABÄ😀_", k=rng.randint(0, 5))) for _ in range(400)} | {"X" * 300, "X" * 299 + "Y", "X" * 301}
    customers = [(f"{city}_{state}", state, rng.randint(1, 9)) for city in sorted(cities) for state in ("S", "NEW_S") if rng.random() < 0.7]
    lines = [(c, code) for c, _, _ in customers for code in rng.choices(["1", "1.0", "2", "3.0", None], k=3)]
    codes: dict[str, set] = {}
    for customer, code in lines:
        if code:
            codes.setdefault(customer, set()).add(code.removesuffix(".0"))
    found = spelling_variants(
        spark.createDataFrame(customers, "customer_id string, state string, frequency bigint"),
        spark.createDataFrame(lines, "customer_id string, ship_postal_code string"),
    )
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == all_pairs(customers, codes)


def test_names_are_filed_once_and_never_copied_to_all(spark):
    """The files of all names take far more room than the customers they come from."""
    customers = spark.createDataFrame([("AGRA_S", "S", 2), ("AGRAA_S", "S", 1)], "customer_id string, state string, frequency bigint")
    found = spelling_variants(customers, spark.createDataFrame([("AGRA_S", "1")], "customer_id string, ship_postal_code string"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Generate explode") == 1
    assert [tuple(row) for row in found.collect()] == [("AGRAA_S", "AGRA_S", 1, 2, 0)]
