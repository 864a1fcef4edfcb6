"""Feature attributions of scored requests against the definition."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest

from tillwise.churn import  shapley

# A made-up tree: x0 <= 1 ? (x1 <= 2 ? 1 : (x0 <= 0 ? 5 : 2)) : 3, and one leaf alone.
TREES = {
    "value": np.array([[0, 0, 3, 1, 0, 5, 2], [4, 0, 0, 0, 0, 0, 0]], float),
    "left": np.array([[1, 3, -1, -1, 5, -1, -1], [-1] * 7]), "right": np.array([[2, 4, -1, -1, 6, -1, -1], [-1] * 7]),
    "feature": np.array([[0, 1, -1, -1, 0, -1, -1], [-1] * 7]), "threshold": np.array([[1, 2, 0, 0, 0, 0, 0], [0] * 7], float),
    "rows": np.array([[20, 12, 8, 3, 9, 5, 4], [20, 0, 0, 0, 0, 0, 0]], float), "scale": np.array([0.5, 0.5]),
}


def expected(x: list[float], known: set[int], leaves: list[shapley.Leaf]) -> float:
    total = 0.0
    for leaf in leaves:
        share = 1.0
        for f, low, high, part in zip(leaf.features, leaf.low, leaf.high, leaf.share):
            share *= (low < x[f] <= high) if f in known else part
        total += leaf.value * share
    return total


def test_values_follow_the_definition():
    leaves = shapley.leaves(TREES)
    rows = np.array([[0.0, 3, 9], [1, 2, 9], [2, 0, 9], [0.5, 5, 9]])
    found = shapley.shapley_values(rows, leaves)
    for x, values in zip(rows, found):
        want = np.zeros(3)
        for order in permutations(range(3)):
            for i, f in enumerate(order):
                want[f] += (expected(x, {*order[: i + 1]}, leaves) - expected(x, {*order[:i]}, leaves)) / 6
        assert np.allclose(values, want) and values[2] == 0
        assert math.isclose(shapley.expected_score(leaves) + values.sum(), expected(x, {0, 1, 2}, leaves))
