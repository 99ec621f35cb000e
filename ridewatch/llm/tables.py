"""Intermediate tables of a job: written once, read by several steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.session import run_dir

#: Rows of a table that may be sent whole to every executor (tens of MB at the widths used here).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return it as a table scan.

    Later steps read the files, so they neither repeat the work nor depend on
    the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The stored table ``df`` as the small side of a join.

    Up to ``limit`` rows are broadcast. A larger table is left as it is, and
    Spark joins it by a shuffle, splitting hot keys.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside the named columns, so that no names can clash."""
    return df.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))


def unpacked(df: DataFrame, names: list[str], **columns: Column) -> DataFrame:
    """The columns ``names`` of ``row`` again; ``columns`` replace those of the same name or follow them."""
    kept = [columns.get(n, F.col("row").getField(n)).alias(n) for n in names]
    return df.select(*kept, *(c.alias(n) for n, c in columns.items() if n not in names))
