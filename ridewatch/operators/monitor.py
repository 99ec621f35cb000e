"""Looking after a detector: why a trip was flagged, whether trips have changed, which settings separate best."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewatch.operators.forest import ForestModel
from ridewatch.operators.quantiles import interpolated_quantiles

#: Scores this close to the highest count as equal to it.
SCORE_TIE = 1e-9
#: Shares at which two distributions are compared; their gap is exact to about 1 / DRIFT_STEPS.
DRIFT_STEPS = 500
#: Scores lie in [-1, 0); scores in the same bin count as ties.
SCORE_BINS = 200_000


def usual_values(rows: DataFrame, features: list[str]) -> dict[str, float | None]:
    """The exact median of each feature; null for a table without rows."""
    values = rows.select(*[F.col(f).cast("double").alias(f) for f in features]).persist()
    try:
        found = interpolated_quantiles(values, {f: [0.5] for f in features})
        return {f: found[f]["values"][0] for f in features}
    finally:
        values.unpersist()


def name_reasons(spark: SparkSession, flagged: DataFrame, model: ForestModel, usual: dict[str, float | None]) -> DataFrame:
    """Add ``reason``, ``value``, ``usual`` and ``scores_if_usual`` to flagged trips with their features.

    Each trip is scored again once per feature, with only that feature set to
    its usual value. The feature whose change makes the trip look most ordinary
    is the reason. All four columns are null where a usual value is unknown.
    """
    names = model.features
    if any(usual[f] is None for f in names):
        empty = {"reason": "string", "value": "double", "usual": "double", "scores_if_usual": "array<double>"}
        return flagged.withColumns({c: F.lit(None).cast(t) for c, t in empty.items()})
    own = [F.col(f).cast("double") for f in names]
    changed = [
        model.score_column(spark, [*own[:i], F.lit(float(usual[f])), *own[i + 1 :]]) for i, f in enumerate(names)
    ]
    scored = flagged.withColumn("scores_if_usual", F.array(*changed))
    highest = F.array_max("scores_if_usual") - SCORE_TIE
    first = F.array_position(F.transform("scores_if_usual", lambda s: s >= highest), True).cast("int")
    return scored.withColumn("_first", first).withColumns(
        {
            "reason": F.element_at(F.array(*[F.lit(f) for f in names]), F.col("_first")),
            "value": F.element_at(F.array(*own), F.col("_first")),
            "usual": F.element_at(F.array(*[F.lit(float(usual[f])) for f in names]), F.col("_first")),
        }
    ).drop("_first")


def _profile(rows: DataFrame, features: list[str]):
    """Row count and evenly spaced quantiles of each feature, from one pass of mergeable sketches."""
    shares = F.array(*[F.lit(k / DRIFT_STEPS) for k in range(1, DRIFT_STEPS + 1)])
    sketches = [F.percentile_approx(F.col(f).cast("double"), shares, F.lit(10_000)).alias(f) for f in features]
    return rows.agg(F.count("*").alias("n"), *sketches).first()


def feature_gaps(spark: SparkSession, old: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, the largest difference between the shares of old and new rows up to any value.

    Each table is reduced to ``DRIFT_STEPS`` quantiles a feature; only these are
    compared. A table without rows gives null medians and gaps.
    """
    a, b = _profile(old, features), _profile(new, features)
    out = []
    for f in features:
        gap = None
        if a["n"] and b["n"]:
            x, y = np.array(a[f]), np.array(b[f])
            at = np.union1d(x, y)
            # The share of rows up to a value is the share of quantiles up to it.
            gap = float(np.abs(np.searchsorted(x, at, "right") - np.searchsorted(y, at, "right")).max() / DRIFT_STEPS)
        medians = [p[f][DRIFT_STEPS // 2 - 1] if p["n"] else None for p in (a, b)]
        out.append((f, a["n"], b["n"], gap, *medians))
    return spark.createDataFrame(
        out, "feature string, history_rows long, live_rows long, gap double, history_median double, live_median double"
    )


def best_cutoffs(scored: DataFrame, by: str) -> DataFrame:
    """The cut-off that agrees best with reviewers, per value of ``by``: ``(by, threshold, f1)``.

    ``scored`` has ``anomaly_score`` and ``is_outlier``; a cut-off flags the rows
    that score strictly below it. Every place between two scores is tried; of
    equals the one that flags fewest rows wins. The threshold lies halfway between
    the scores on both sides, or is 0 if all rows are flagged. Both are null
    without outliers. Running counts go over narrow bins of scores first and then
    over the scores of each bin, so no task holds all scores.
    """
    counts = F.count_if("is_outlier").alias("outliers"), F.count_if(~F.col("is_outlier")).alias("normals")
    values = scored.groupBy(by, F.floor(F.col("anomaly_score") * SCORE_BINS).alias("bin"), "anomaly_score").agg(*counts)
    bins = values.groupBy(by, "bin").agg(F.sum("outliers").alias("o"), F.sum("normals").alias("n"))
    lower = Window.partitionBy(by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(by)
    bins = bins.select(
        by,
        "bin",
        F.coalesce(F.sum("o").over(lower), F.lit(0)).alias("o"),
        F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("n"),
        F.sum("o").over(whole).alias("all"),
    )
    within = Window.partitionBy(by, "bin").orderBy("anomaly_score")
    caught = F.col("o") + F.sum("outliers").over(within)
    flagged = caught + F.col("n") + F.sum("normals").over(within)
    # 2 tp + fp + fn is the number of flagged rows plus that of all outliers.
    tried = values.join(bins, [by, "bin"]).select(
        by, "anomaly_score", flagged.alias("flagged"), F.when(F.col("all") > 0, 2 * caught / (flagged + F.col("all"))).alias("f1")
    )
    best = tried.groupBy(by).agg(F.max(F.struct("f1", -F.col("flagged"), "anomaly_score")).alias("best"))
    best = best.select(by, "best.f1", F.col("best.anomaly_score").alias("last"))
    above = F.min(F.when(F.col("anomaly_score") > F.col("last"), F.col("anomaly_score")))
    ends = values.join(F.broadcast(best), by).groupBy(by, "f1", "last").agg(above.alias("above"))
    threshold = F.when(F.col("f1").isNotNull(), F.coalesce((F.col("last") + F.col("above")) / 2, F.lit(0.0)))
    return ends.select(by, threshold.alias("threshold"), "f1")


def separation(scored: DataFrame, by: str) -> DataFrame:
    """How well scores separate outliers, per value of ``by``: the share of pairs in which the outlier scores lower.

    ``scored`` has ``anomaly_score`` and ``is_outlier``. Rows are counted in
    narrow score bins first, so neither pairs nor a sort of all scores is needed;
    pairs within a bin count half. ``auc`` is null without outliers or without normal rows.
    """
    bins = scored.groupBy(by, F.floor(F.col("anomaly_score") * SCORE_BINS).alias("bin")).agg(
        F.count_if("is_outlier").alias("outliers"), F.count_if(~F.col("is_outlier")).alias("normals")
    )
    lower = Window.partitionBy(by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("outliers").over(lower), F.lit(0))
    won = bins.withColumn("won", F.col("normals") * (below + F.col("outliers") / 2))
    return won.groupBy(by).agg(
        F.sum("outliers").alias("outliers"),
        F.sum("normals").alias("normals"),
        F.try_divide(F.sum("won"), F.sum("outliers").cast("double") * F.sum("normals")).alias("auc"),
    )
