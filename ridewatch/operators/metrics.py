"""Batch and report aggregates over scored trips: one-pass, partially aggregated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_even_exact(c: Column, places: int) -> Column:
    """Round by the exact binary value of the double, ties to even (as ``format_number`` does)."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", c, F.lit(pattern)).try_cast("double") + F.lit(0.0)


def rate_percent(anomalies: Column, total: Column) -> Column:
    """100 x anomalies / max(total, 1), to one decimal place."""
    raw = F.lit(100.0) * anomalies.cast("double") / F.greatest(total, F.lit(1)).cast("double")
    return round_half_even_exact(raw, 1)


def class_counts(scored: DataFrame) -> DataFrame:
    """Anomalous and normal counts of scored rows (a null flag counts as neither)."""
    return scored.agg(
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(~F.col("is_anomaly")).alias("normals"),
    )


def counts_by(scored: DataFrame, key: str, mean_score: bool = False) -> DataFrame:
    """Trips, anomalies (and mean score) per exact value of ``key``, with the anomaly rate.

    A grouped aggregation with map-side partial aggregation, so a hot key
    (one vendor with a large share of trips) is combined before the shuffle.
    """
    aggs = [F.count("*").alias("trips"), F.count_if(F.col("is_anomaly")).alias("anomalies")]
    if mean_score:
        aggs.append(F.avg("anomaly_score").alias("mean_score"))
    out = scored.groupBy(key).agg(*aggs)
    return out.withColumn("rate", F.col("anomalies") / F.col("trips"))


def top_anomalies(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` lowest-scored rows, ties by partition then offset, ranked from 1.

    ``orderBy().limit()`` keeps a bounded top-k per task before one small merge.
    """
    order = [F.col("anomaly_score").asc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    top = scored.orderBy(*order).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "kafka_partition", "kafka_offset", "trip_id", "fare_amount", "trip_distance",
        "duration_seconds", "anomaly_score",
    )


def approximate_quantiles(scored: DataFrame, col: str, qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles from one mergeable sketch pass (rank error <= n / accuracy)."""
    arr = F.percentile_approx(col, F.array(*[F.lit(float(q)) for q in qs]), F.lit(accuracy))
    row = scored.agg(arr.alias("v"))
    return row.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("score")))
    ).select(F.col("col.q").alias("q"), F.col("col.score").alias("score"))


def confusion(scored: DataFrame, label_col: str = "label", normal: str = "normal") -> DataFrame:
    """Confusion counts of flags against labels (rows with null label are ignored).

    An outlier is any label other than ``normal``. Precision and recall are
    null when their divisor is 0.
    """
    outlier = F.col(label_col) != F.lit(normal)
    flagged = F.col("is_anomaly")
    labelled = scored.filter(F.col(label_col).isNotNull())
    agg = labelled.groupBy("model_id").agg(
        F.count_if(flagged & outlier).alias("tp"),
        F.count_if(flagged & ~outlier).alias("fp"),
        F.count_if(~flagged & outlier).alias("fn"),
        F.count_if(~flagged & ~outlier).alias("tn"),
    )
    return agg.select(
        "model_id", "tp", "fp", "fn", "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )
