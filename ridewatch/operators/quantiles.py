"""Exact order statistics and quantiles of large numeric columns, without one-task sorts.

Histogram refinement: each pass counts the values of the open brackets in
equal-width buckets (``width_bucket`` plus a partial/final aggregation, so only
bucket counts are shuffled) and keeps the buckets that hold a wanted rank. It
ends when those hold a single value each or few enough values to be counted one
by one. All ranks of all columns or groups share the passes, so ten quantiles
take no more of them than one; ties simply end the search early.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
FINAL_ROWS = 50_000
#: Bucket counts that one pass may bring together, over all brackets.
COUNTS = 1_000_000


def _open(values: DataFrame, brackets: list[tuple]) -> DataFrame:
    """The rows of ``values(c, v)`` in the brackets ``(c, lo, hi)``, with the bracket's place ``b`` in the list."""
    kind = values.schema["c"].dataType.simpleString()
    rows = [(c, float(lo), float(hi), b) for b, (c, lo, hi) in enumerate(brackets)]
    listed = values.sparkSession.createDataFrame(rows, f"c {kind}, lo double, hi double, b int")
    return values.join(F.broadcast(listed), "c").where("v between lo and hi")


def _select(values: DataFrame, sizes: dict, wanted: dict, buckets: int, final_rows: int) -> dict:
    """The values of 0-based ranks: ``{c: {rank: value}}`` for ``wanted`` ``{c: ranks}``.

    ``values`` has a key ``c`` and non-null values ``v``; ``sizes`` the count, least and greatest value by key.
    """
    found: dict = defaultdict(dict)
    # Brackets (key, least, greatest) with their row count and the ranks wanted: (rank inside, rank asked for).
    todo = {(c, *sizes[c][1:]): (sizes[c][0], [(k, k) for k in ranks]) for c, ranks in wanted.items()}
    while todo:
        for (c, lo, hi), (_, ranks) in todo.items():
            if lo == hi:
                found[c] |= {asked: float(lo) for _, asked in ranks}
        todo = {b: x for b, x in todo.items() if b[1] != b[2]}
        if not todo:
            break
        brackets = list(todo)
        rows = _open(values, brackets)
        last = sum(n for n, _ in todo.values()) <= final_rows
        width = max(2, min(buckets, COUNTS // len(todo)))
        # width_bucket puts lo..hi (exclusive) in 1..width and hi itself in width + 1.
        part = F.col("v") if last else F.width_bucket("v", "lo", "hi", F.lit(width))
        counts = rows.groupBy("b", part.alias("part")).agg(F.count("*"), F.min("v"), F.max("v")).collect()
        parts = defaultdict(list)
        for b, _, n, lo, hi in counts:
            parts[b].append((lo, hi, n))
        refined: dict = {}
        for b, bracket in enumerate(brackets):
            ranks, seen = sorted(todo[bracket][1]), 0
            for lo, hi, n in sorted(parts[b]):
                inside = [(k - seen, asked) for k, asked in ranks if seen <= k < seen + n]
                if inside:
                    refined[bracket[0], lo, hi] = (n, inside)
                seen += n
        todo = refined
    return found


def _sizes(values: DataFrame) -> dict:
    rows = values.groupBy("c").agg(F.count("*"), F.min("v"), F.max("v")).collect()
    return {c: (n, lo, hi) for c, n, lo, hi in rows}


def _columns(df: DataFrame, names: list[str]) -> DataFrame:
    """The non-null values ``v`` of several columns, each with its column's name ``c``."""
    pairs = [F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in names]
    return df.select(F.inline(F.array(*pairs))).where("v is not null")


def order_statistic(df: DataFrame, col: str, k: int, buckets: int = BUCKETS, final_rows: int = FINAL_ROWS) -> float:
    """The value of 0-based rank ``k`` among the non-null values of ``col``."""
    values = _columns(df, [col])
    sizes = _sizes(values)
    if not 0 <= k < sizes.get(col, (0,))[0]:
        raise ValueError(f"rank {k} is outside the column")
    return _select(values, sizes, {col: [k]}, buckets, final_rows)[col][k]


def _interpolated(values: DataFrame, shares: dict | float) -> dict:
    sizes = _sizes(values)
    places = {
        c: [q * (size[0] - 1) for q in (shares[c] if isinstance(shares, dict) else [shares])] for c, size in sizes.items()
    }
    wanted = {c: {f(p) for p in ps for f in (math.floor, math.ceil)} for c, ps in places.items()}
    found = _select(values, sizes, wanted, BUCKETS, FINAL_ROWS)
    out = {}
    for c, ps in places.items():
        ends = [(found[c][math.floor(p)], found[c][math.ceil(p)], p - math.floor(p)) for p in ps]
        out[c] = {"rows": sizes[c][0], "values": [low + part * (high - low) for low, high, part in ends]}
    return out


def interpolated_quantiles(df: DataFrame, shares: dict[str, list[float]]) -> dict[str, dict]:
    """Linearly interpolated quantiles of several columns: s[f] + (p - f)(s[c] - s[f]), p = q (n - 1).

    Returns ``{"rows": n, "values": quantiles}`` for each column; the values of an empty column are None.
    """
    found = _interpolated(_columns(df, list(shares)), shares)
    return {c: found.get(c, {"rows": 0, "values": [None] * len(qs)}) for c, qs in shares.items()}


def interpolated_quantile(df: DataFrame, col: str, q: float) -> dict:
    """One quantile of one column: ``{"rows": n, "value": quantile}``; the value is None for an empty column."""
    found = interpolated_quantiles(df, {col: [float(q)]})[col]
    return {"rows": found["rows"], "value": found["values"][0]}


def group_quantiles(df: DataFrame, by: str, col: str, q: float) -> dict:
    """The ``q`` quantile of ``col`` for each non-null value of ``by``: ``{group: {"rows": n, "value": quantile}}``.

    The groups are brought to the driver, so there should be thousands of them at most.
    """
    values = df.select(F.col(by).alias("c"), F.col(col).cast("double").alias("v")).where("c is not null and v is not null")
    return {c: {"rows": x["rows"], "value": x["values"][0]} for c, x in _interpolated(values, float(q)).items()}
