"""Jobs that look after a detector, each a function of (spark, base_dir) -> DataFrame.

They explain its alerts, compare reviewed history with live trips, build training
sets from that history and try out forest settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES
from ridewatch.operators import forest as fo
from ridewatch.operators import generate as gen
from ridewatch.operators.groups import fit_group_forests, score_by_group
from ridewatch.operators.monitor import best_cutoffs, feature_gaps, name_reasons, separation, usual_values
from ridewatch.operators.quantiles import group_quantiles
from ridewatch.operators.routes import compare_fares, usual_fares
from ridewatch.operators.scoring import POSITION, add_scores, history_rows, valid_trips
from ridewatch.operators.store import ModelStore
from ridewatch.plans.queries import DEFAULT_MODEL, messages, model_store, reviewed_trips, saved_model, score_history
from ridewatch.session import run_dir, stored

TREE_COUNTS = (50, 100, 200)
SAMPLE_SIZES = (64, 256, 1024)
TEST_DAYS = 7


def anomaly_reasons(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """For each flagged trip, the feature that makes it anomalous, so that reviewers know where to look."""
    model = saved_model(spark, base, model_id)
    normal = history_rows(reviewed_trips(spark, base)).where(F.col("label") == gen.NORMAL)
    flagged = add_scores(spark, valid_trips(messages(spark, base)), model).where("is_anomaly")
    reasons = name_reasons(spark, flagged, model, usual_values(normal, model.features))
    return reasons.select(*POSITION, "anomaly_score", "reason", "value", "usual", "scores_if_usual")


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each model feature in reviewed history against live trips, to see when the detector needs retraining."""
    history = history_rows(reviewed_trips(spark, base))
    return feature_gaps(spark, history, valid_trips(messages(spark, base)), TRIP_FEATURES)


def history_training_mix(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A labelled training set from reviewed trips: all normal ones, plus one injected outlier for every twenty."""
    return gen.history_mix(history_rows(reviewed_trips(spark, base)), seed)


def retrain(spark: SparkSession, base: str, store: ModelStore, seed: int = 42) -> int:
    """Fit a detector on the training set made from reviewed trips and save it as the store's newest version."""
    mix = stored(spark, history_training_mix(spark, base, seed), "mix")
    model = fo.fit_forest(spark, mix, TRIP_FEATURES, seed=seed, key_cols=["shuffle_key"], vector="features")
    return store.publish(model)


def tune_detector(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Forest settings ranked by how well they separate outliers on the last week, after training on the time before."""
    columns = ["trip_id", "label", "pickup_datetime", *TRIP_FEATURES]
    rows = stored(spark, history_rows(reviewed_trips(spark, base)).select(*columns), "tuning")
    latest = rows.agg(F.max("pickup_datetime")).first()[0]
    start = gen.naive_utc((latest or dt.datetime(1970, 1, 1)) - dt.timedelta(days=TEST_DAYS))
    training = rows.where(F.col("pickup_datetime") < start)
    test = rows.where((F.col("pickup_datetime") >= start) & F.col("label").isNotNull())
    test = test.withColumn("is_outlier", F.col("label") != gen.NORMAL)
    n = training.count()
    counts = test.agg(F.count_if("is_outlier").alias("outliers"), F.count_if(~F.col("is_outlier")).alias("normals")).first()

    settings = [(i, trees, size) for i, (trees, size) in enumerate((t, s) for t in TREE_COUNTS for s in SAMPLE_SIZES)]
    out = spark.createDataFrame(settings, "setting int, n_trees int, sample_size int")
    if n:
        scores = []
        for i, trees, size in settings:
            model = fo.fit_forest(
                spark, training, TRIP_FEATURES, trees, size, seed, contamination=None, key_cols=["trip_id"]
            )
            scores.append(F.struct(F.lit(i).alias("setting"), model.score_column(spark).alias("anomaly_score")))
        scored = test.select("is_outlier", F.explode(F.array(*scores)).alias("s")).select("is_outlier", "s.*")
        out = out.join(separation(scored, "setting").select("setting", "auc"), "setting", "left")
    else:
        out = out.withColumn("auc", F.lit(None).cast("double"))
    best = Window.orderBy(F.desc_nulls_last("auc"), "n_trees", "sample_size")
    return out.select(
        "n_trees",
        "sample_size",
        F.lit(n).cast("long").alias("training_rows"),
        F.lit(counts["outliers"]).cast("long").alias("test_outliers"),
        F.lit(counts["normals"]).cast("long").alias("test_normals"),
        "auc",
        F.row_number().over(best).alias("place"),
    )


def promote_model(spark: SparkSession, base: str, store: ModelStore | None = None) -> DataFrame:
    """The saved model and cut-off that agree best with the reviewers, saved as the newest version; older ones stay."""
    store = store or model_store(spark, base)
    reviewed = score_history(spark, base).where("label is not null")
    scored = reviewed.withColumn("is_outlier", F.col("label") != gen.NORMAL).select(
        "model_id", "anomaly_score", "is_anomaly", "is_outlier"
    )
    scored = stored(spark, scored, "reviewed")
    flagged, outlier = F.col("is_anomaly"), F.col("is_outlier")
    outliers, sides = F.count_if(outlier), F.count_if(flagged) + F.count_if(outlier)
    old = scored.groupBy("model_id").agg(F.when(outliers > 0, 2 * F.count_if(flagged & outlier) / sides).alias("old_f1"))
    best = best_cutoffs(scored, "model_id").withColumnRenamed("threshold", "best")
    models = store.models().select("model_id", F.col("threshold").alias("old_threshold"))
    found = models.join(F.broadcast(old), "model_id", "left").join(F.broadcast(best), "model_id", "left")
    found = found.select(
        "model_id", "old_threshold", "old_f1", F.coalesce("best", "old_threshold").alias("threshold"), "f1"
    )
    found = stored(spark, found, "cutoffs")
    first = found.where("f1 is not null").orderBy(F.desc("f1"), "model_id").first()
    if first:
        store.publish(replace(store.load(first["model_id"]), threshold=first["threshold"]))
    return found.withColumn("chosen", F.col("model_id") == F.lit(first["model_id"]) if first else F.lit(False))


def route_fare_check(spark: SparkSession, base: str) -> DataFrame:
    """Each live trip's fare against what normal reviewed trips between the same two areas cost, to find overcharged rides."""
    reviewed = reviewed_trips(spark, base).where(F.col("label") == gen.NORMAL).dropDuplicates(["trip_id"])
    found = compare_fares(valid_trips(messages(spark, base)), usual_fares(reviewed))
    return found.select(*POSITION, "fare_amount", "reviewed_trips", "usual_fare", "ratio")


def vendor_detectors(spark: SparkSession, base: str, path: str | None = None, least_rows: int = 256) -> DataFrame:
    """Live trips that are unusual for their vendor, by a detector trained on the vendor's own reviewed trips.

    Vendors with fewer than ``least_rows`` reviewed trips share a common detector,
    trained on all trips. All detectors are saved at ``path``: their trees in
    ``nodes``, their thresholds in ``detectors``, the common one's under the name "".
    """
    path = path or run_dir(spark, "vendor-detectors")
    history = history_rows(reviewed_trips(spark, base)).select("trip_id", "vendor_id", *TRIP_FEATURES)
    history = stored(spark, history, "history")
    counts = history.groupBy("vendor_id").count().where(F.col("count") >= least_rows)
    own = stored(spark, counts.select("vendor_id", F.concat(F.lit("="), "vendor_id").alias("name")), "vendors")
    training = history.join(F.broadcast(own), "vendor_id").unionByName(history.withColumn("name", F.lit("")))
    if history.count() < least_rows:
        raise fo.ModelError(f"a detector needs {least_rows} reviewed trips")
    fit_group_forests(training, "name", ["trip_id"], TRIP_FEATURES).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    scores = stored(spark, score_by_group(training, nodes, "name", ["trip_id"], TRIP_FEATURES), "scores")
    cuts = group_quantiles(scores, "name", "anomaly_score", fo.DEFAULT_CONTAMINATION)
    rows = [(name, name[1:] or None, cut["rows"], cut["value"]) for name, cut in cuts.items()]
    detectors = spark.createDataFrame(rows, "name string, detector string, training_rows long, threshold double")
    detectors.coalesce(1).write.parquet(f"{path}/detectors")

    live = valid_trips(messages(spark, base)).join(F.broadcast(own), "vendor_id", "left")
    live = live.select(F.coalesce("name", F.lit("")).alias("name"), *POSITION, *TRIP_FEATURES)
    found = score_by_group(stored(spark, live, "live"), nodes, "name", POSITION, TRIP_FEATURES)
    found = found.join(F.broadcast(spark.read.parquet(f"{path}/detectors")), "name")
    flag = (F.col("anomaly_score") < F.col("threshold")).alias("is_anomaly")
    return found.select(*POSITION, "detector", "training_rows", "threshold", "anomaly_score", flag)
