"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable from it.
    Nodes that have no link are not returned.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at the smallest node it knows, then points its smaller
    neighbours and itself there.  The number of links never grows, and it takes
    about log(n) turns however long the chains are.  Each turn is checkpointed,
    so a lost executor costs one turn at most.  A node with very many links is
    only aggregated and joined, both of which Spark splits.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = None
    while (now := _fingerprint(links)) != state:
        state = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).distinct().checkpoint()
        )
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(found.select("component", "component")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Changes when any link does."""
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("a"), F.sum(digest)).first())
