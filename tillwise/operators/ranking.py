"""Ranks over a whole table without gathering it into one task.

``row_number()`` over a window with no partition moves every row into a single
task.  Here the table is range-partitioned and sorted by the order keys (the
sort Spark runs for ``orderBy``), each row takes its position inside its
partition from ``monotonically_increasing_id`` (partition index in the upper
bits, row offset in the lower), partitions are counted, and a running sum of
those few counts gives each partition's starting offset.  The sorted table is
checkpointed first so that the counts and the positions come from the same
partitioning even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row offset in the low 33 bits


def global_position(
    df: DataFrame, order: list[Column], name: str = "position", total: str | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, and, when
    ``total`` is given, a column of that name holding the row count.

    ``order`` must be a total order (end with a unique key), so the result does
    not depend on how the input is partitioned.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    # One row per partition: small and bounded by the partition count.
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    positioned = ordered.join(F.broadcast(starts), "_part")
    offset = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    positioned = positioned.withColumn(name, (F.col("_start") + offset + 1).cast("bigint"))
    if total:
        positioned = positioned.withColumn(total, F.col("_total").cast("bigint"))
    return positioned.drop("_mid", "_part", "_start", "_total")


def quintile_of_rank(rank: Column, n: Column) -> Column:
    """Score 1..5 of a unique rank 1..n: max(1, ceil(5(rank-1)/(n-1))), 1 when n = 1.

    This is the quintile of a rank with edges interpolated at k(n-1)/5, not
    equal-count tiles (n = 7 gives 1,1,2,3,4,5,5).  Both operands are whole
    numbers, and for n below 2^40 the rounded quotient of two such numbers
    cannot land on the wrong side of a whole number, so ``ceil`` is exact.
    """
    score = F.greatest(F.lit(1), F.ceil((F.lit(5) * (rank - 1)) / (n - 1)).cast("int"))
    return F.when(n <= 1, F.lit(1)).otherwise(score).cast("int")


def running_sum(df: DataFrame, order: list[Column], values: list[str], prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including this
    one in ``order`` (a total order), computed without a single-task window.

    Rows are range-partitioned and sorted, each partition's totals (one row
    per partition) give its starting offsets, and the sum inside a partition is
    a window over that partition alone.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True).withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    totals = ordered.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_s_{v}") for v in values]
    )
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    joined = ordered.join(F.broadcast(starts), "_part")
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", F.col(f"_s_{v}") + F.sum(v).over(inside))
    return joined.drop("_mid", "_part", *[f"_s_{v}" for v in values])


def exact_quantiles(
    df: DataFrame, group: str, value: str, probs: list[float], names: list[str]
) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, linear between sorted values
    at position p(n-1), without gathering a group's values into one task.

    Rows are ranked by (group, value) with ``global_position``; the few
    positions each quantile needs are looked up with a broadcast join against a
    table of (group, position) pairs whose size is groups x quantiles x 2.
    """
    keyed = df.select(group, value).withColumn("_tie", F.monotonically_increasing_id())
    ranked = global_position(keyed, [F.col(group), F.col(value), F.col("_tie")], "_pos")
    counts = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    wanted = counts.select(
        group,
        "_n",
        "_first",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_q"),
                        (F.lit(p) * (F.col("_n") - 1)).alias("_at"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    ).select(
        group,
        "_q",
        "_at",
        (F.col("_first") + F.floor("_at")).alias("_lo"),
        (F.col("_first") + F.ceil("_at")).alias("_hi"),
    )
    needed = wanted.select(group, F.explode(F.array("_lo", "_hi")).alias("_pos")).distinct()
    picked = ranked.join(F.broadcast(needed), [group, "_pos"]).select(group, "_pos", F.col(value).alias("_v"))
    lo = picked.select(group, F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(group, F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    interp = (
        wanted.join(lo, [group, "_lo"])
        .join(hi, [group, "_hi"])
        .select(
            group,
            "_q",
            (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_at") - F.floor("_at"))).alias("_val"),
        )
    )
    return interp.groupBy(group).pivot("_q", list(range(len(probs)))).agg(F.first("_val")).select(
        group, *[F.col(str(i)).alias(n) for i, n in enumerate(names)]
    )
