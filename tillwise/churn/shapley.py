"""Shapley values of the churn models' features for single customers and requests.

The Shapley value of a feature is the mean change of the expected score when the
feature becomes known, over all orders in which the features can become known.

Linear model: unknown features take their mean over the balanced training rows,
so the value is the weight times the distance from that mean.

Tree models: where a feature is unknown, both sides of a split count by the
training rows on each.  For a leaf, let ``z`` be the share of rows that pass all
splits on a feature on the way to it, and ``o`` be 1 if the customer passes them
and else 0.  The leaf then gives a feature

    leaf value * (o - z) * integral over u of the product over the path's other
    features of (o * u + z * (1 - u)),  u from 0 to 1,

because the weight of a set of ``s`` known features among ``d - 1`` others is the
integral of ``u^s (1 - u)^(d - 1 - s)``.  The integrand is a polynomial, so a few
Gauss-Legendre points give it exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.churn.explain import linear_base, linear_weights, tree_tables
from tillwise.churn.models import LOGISTIC, ChurnBundle
from tillwise.churn.scaling import SCALED_SUFFIX


class Leaf(NamedTuple):
    """A leaf with the features on its path: their open lower and closed upper
    bounds, and the share of training rows within them."""

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def leaves(tables: dict[str, np.ndarray]) -> list[Leaf]:
    """All leaves of a tree ensemble; their number is bounded by the model."""
    found = []
    for tree in range(len(tables["value"])):
        value, left, right, feature, threshold, rows = (
            tables[name][tree] for name in ("value", "left", "right", "feature", "threshold", "rows")
        )
        waiting: list[tuple[int, dict[int, tuple[float, float, float]]]] = [(0, {})]
        while waiting:
            node, path = waiting.pop()
            if left[node] < 0:
                bounds = np.array([path[f] for f in path], float).reshape(-1, 3)
                found.append(Leaf(value[node] * tables["scale"][tree], np.array([*path], int), *bounds.T))
                continue
            f, at = int(feature[node]), float(threshold[node])
            low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
            for child, bounds in ((left[node], (low, min(high, at))), (right[node], (max(low, at), high))):
                waiting.append((child, path | {f: (*bounds, share * rows[child] / rows[node])}))
    return found


def expected_score(model: list[Leaf]) -> float:
    return float(sum(leaf.value * leaf.share.prod() for leaf in model))


def shapley_values(x: np.ndarray, model: list[Leaf]) -> np.ndarray:
    """Values of all features for each row of ``x``.

    Rows that pass the same features' splits on the way to a leaf get the same
    from it, so each such case is computed once.
    """
    out = np.zeros(x.shape)
    points, weights = np.polynomial.legendre.leggauss(x.shape[1] // 2 + 1)
    points, weights = (points + 1) / 2, weights / 2
    for leaf in model:
        own = x[:, leaf.features]
        # A value that is no number goes right at every split.
        passed = ~(own <= leaf.low) & ((own <= leaf.high) | np.isposinf(leaf.high))
        _, first, case = np.unique(passed @ (1 << np.arange(len(leaf.features))), return_index=True, return_inverse=True)
        known = passed[first].astype(float)
        factors = known[..., None] * points + leaf.share[:, None] * (1 - points)
        for i, f in enumerate(leaf.features):
            others = np.delete(factors, i, axis=1).prod(axis=1) @ weights
            out[:, f] += (leaf.value * (known[:, i] - leaf.share[i]) * others)[case]
    return out


def _tree_values(requests: DataFrame, features: list[str], model: list[Leaf]) -> Column:
    shared = requests.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def values(columns: pd.DataFrame) -> pd.Series:
        return pd.Series(list(shapley_values(columns.to_numpy(dtype=float), shared.value)))

    return values(F.struct(*features))


def tree_attributions(customers: DataFrame, features: list[str], model: list[Leaf]) -> DataFrame:
    """customer_id, feature, position, value and attribution by a tree model."""
    explained = customers.select("customer_id", *features, _tree_values(customers, features, model).alias("values"))
    pairs = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f).alias("value"),
            F.get("values", F.lit(i)).alias("attribution"),
        )
        for i, f in enumerate(features)
    ])
    return explained.select("customer_id", F.inline(pairs))


def request_reasons(bundle: ChurnBundle, path: str, valid: DataFrame) -> DataFrame:
    """How much every feature raised or lowered the score of each request, with
    the expected score ``base_score`` and the rank of the feature.

    The score is the churn log-odds of the linear and the boosted model and the
    churn probability of the forest; ``base_score`` and a request's attributions
    add up to it.  ``path`` is where ``bundle`` is saved.
    """
    features = bundle.features
    inputs = valid.select("request_id", *[F.col(f).cast("double").alias(f) for f in features])
    if bundle.name == LOGISTIC:
        weights, _ = linear_weights(bundle.model)
        base = linear_base(bundle.model, bundle.means)
        scaled = bundle.model.stages[0].transform(inputs)
        values = F.array(*[w * (F.col(f"{f}{SCALED_SUFFIX}") - m) for f, w, m in zip(features, weights, bundle.means)])
        explained = scaled.withColumn("values", values)
    else:
        model = leaves(tree_tables(valid.sparkSession, bundle.model, f"{path}/model"))
        base = expected_score(model)
        explained = inputs.withColumn("values", _tree_values(inputs, features, model))
    reasons = F.array(*[
        F.struct(
            (-F.get("values", F.lit(i))).alias("lowered"), F.lit(i).alias("position"),
            F.lit(f).alias("feature"), F.col(f).alias("value"),
        )
        for i, f in enumerate(features)
    ])
    ranked = explained.select("request_id", F.posexplode(F.array_sort(reasons)).alias("place", "reason"))
    return ranked.select(
        "request_id", "reason.feature", "reason.value", (-F.col("reason.lowered")).alias("attribution"),
        F.lit(base).alias("base_score"), (F.col("place") + 1).alias("rank"),
    )
