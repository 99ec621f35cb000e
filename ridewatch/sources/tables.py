"""Reading the Parquet tables a deployment keeps under one base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder with a known schema, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        none = F.from_json(F.lit(None).cast("string"), schema)
        return spark.range(0).select(none.alias("row")).select("row.*")


def balanced(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer partitions than the cluster has cores.

    Large inputs already have many file splits and pass through untouched (no
    shuffle); a small single-file input is dealt round-robin so the JSON and
    scoring work uses every core.
    """
    if df.isStreaming:
        return df
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
