"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import stored


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that has a smaller node in reach.

    The component is the least node reachable; nodes that are their own
    component are left out. Null ends, loops and repeated edges count for nothing.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's least neighbour, then so is every smaller one. The
    edges never outnumber the input's and a node's edges are only ever
    aggregated or joined, so a node with very many links is no task's burden.
    """
    real = edges.where("a is not null and b is not null and a <> b")
    pairs = real.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "links")
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(
            inner.where("a <> b").unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links"
        )
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
