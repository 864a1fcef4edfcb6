"""Model inputs from the customer table: state codes, features, stratified split."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import global_position

# The eleven model features, in model order.
FEATURES = [
    "recency", "frequency", "monetary", "avg_order_value", "avg_qty", "total_qty",
    "num_categories", "r_score", "f_score", "m_score", "state_enc",
]
# Features that define the churn label (churned = recency > 60; r_score bins recency).
LEAKY_FEATURES = ["recency", "r_score"]
UNKNOWN_STATE = "UNKNOWN"
LABEL = "churned"
SEED = 42
TEST_FRACTION = 0.2


def feature_list(drop_leaky: bool = False) -> list[str]:
    return [f for f in FEATURES if not (drop_leaky and f in LEAKY_FEATURES)]


def state_codes(customers: DataFrame) -> DataFrame:
    """(state_key, state_enc): the 0-based position of each distinct state key
    in code-point order (Spark compares strings by their UTF-8 bytes, which is
    code-point order)."""
    keys = customers.select(F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)).alias("state_key")).distinct()
    ranked = global_position(keys, [F.col("state_key")], "_pos")
    return ranked.select("state_key", (F.col("_pos") - 1).cast("int").alias("state_enc"))


def encode_states(customers: DataFrame, codes: DataFrame) -> DataFrame:
    """Add state_key and state_enc to every customer.  The code table has one
    row per state; adaptive execution broadcasts it when it is small."""
    keyed = customers.withColumn("state_key", F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)))
    return keyed.join(codes, "state_key", "left")


def model_frame(encoded: DataFrame, features: list[str] | None = None) -> DataFrame:
    """customer_id, the features as DOUBLE, and the label."""
    feats = features or FEATURES
    return encoded.select(
        "customer_id", *[F.col(f).cast("double").alias(f) for f in feats], F.col(LABEL).cast("int").alias(LABEL)
    )


def split_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(f * n) in all, shared by largest remainder so
    each class gets the floor or ceil of its proportional share."""
    n = sum(class_counts.values())
    test_total = math.ceil(Fraction(str(test_fraction)) * n)
    exact = {c: Fraction(test_total * k, n) for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = test_total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(customers: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` ('train' / 'test') keeping each class's share in both parts.

    Within a class customers are ordered by a seeded hash of their id, so the
    split depends only on the data and the seed, not on partitioning.  The
    per-class counts are one tiny aggregate (two rows); positions come from
    a distributed rank.
    """
    counts = {int(r[LABEL]): int(r["n"]) for r in customers.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return customers.withColumn("split", F.lit(None).cast("string"))
    quotas = split_quotas(counts, test_fraction)
    order = [F.col(LABEL), F.xxhash64(F.lit(seed), F.col("customer_id")), F.col("customer_id")]
    ranked = global_position(customers, order, "_pos")
    # Position within the class = global position minus the rows of lower classes.
    offset = F.lit(0)
    quota = F.lit(0)
    for c in sorted(counts):
        below = sum(k for cc, k in counts.items() if cc < c)
        offset = F.when(F.col(LABEL) == c, F.lit(below)).otherwise(offset)
        quota = F.when(F.col(LABEL) == c, F.lit(quotas[c])).otherwise(quota)
    is_test = (F.col("_pos") - offset) <= quota
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_pos")


def class_balance(customers: DataFrame, split: DataFrame) -> DataFrame:
    """Customers per class over all customers, and per class of the balanced
    training set (every class at the size of the larger train class)."""
    overall = customers.groupBy(LABEL).agg(F.count(F.lit(1)).alias("customers")).select(
        F.lit("all").alias("stage"), F.col(LABEL).cast("int").alias(LABEL), "customers"
    )
    train = split.filter(F.col("split") == "train").groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    balanced = train.select(
        F.lit("balanced_train").alias("stage"),
        F.col(LABEL).cast("int").alias(LABEL),
        F.max("n").over(Window.partitionBy()).alias("customers"),
    )
    return overall.unionByName(balanced).orderBy("stage", LABEL)
