"""Scoring pipeline: envelopes or typed trips in, scored trips out.

``scored_messages`` is the detector's per-message path: decode, fill ids,
type, validate, derive features, score and flag. Everything but the forest
walk is a JVM column expression; the forest walk is one Arrow-batched
pandas UDF fed with the seven feature columns only, and it runs after the
validity filter so rejected rows never reach Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES, add_trip_features, all_finite, feature_vector
from ridewatch.functions.records import TRIP_FIELDS, typed_trips
from ridewatch.operators.forest import ForestModel

POSITION = ["kafka_partition", "kafka_offset"]
SCORED_COLUMNS = POSITION + TRIP_FIELDS + ["duration_seconds", "anomaly_score", "is_anomaly"]
QUARANTINE_COLUMNS = POSITION + ["broker_ts", "msg_key", "msg_value", "violations"]


def add_scores(spark: SparkSession, trips: DataFrame, model: ForestModel, flag: bool = True) -> DataFrame:
    """Add ``anomaly_score`` (and ``is_anomaly`` when ``flag``) to rows holding the model's features.

    The UDF is marked non-deterministic so that a later filter on the score or
    flag cannot be rewritten into a second evaluation of the forest.
    """
    score = model.score_column(spark)
    scored = trips.withColumn("anomaly_score", score)
    if flag:
        scored = scored.withColumn("is_anomaly", model.flag_column(F.col("anomaly_score")))
    return scored


def valid_trips(envelopes: DataFrame) -> DataFrame:
    """Typed, validated trips of the valid messages, with their features."""
    typed = typed_trips(envelopes)
    return add_trip_features(typed.filter(F.col("is_valid")))


def scored_messages(spark: SparkSession, envelopes: DataFrame, model: ForestModel) -> DataFrame:
    """One row per valid message: position, typed fields, duration, score and flag."""
    scored = add_scores(spark, valid_trips(envelopes), model)
    return scored.select(*SCORED_COLUMNS)


def quarantined_messages(envelopes: DataFrame) -> DataFrame:
    """One row per rejected message: the raw envelope and the broken rules."""
    typed = typed_trips(envelopes)
    return typed.filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)


def history_rows(trips: DataFrame) -> DataFrame:
    """Reviewed trips as model input: one row per trip_id, seven finite features.

    Repeated rows of a trip are identical copies, so keeping one per id is a
    map-side-combined aggregation on trip_id.
    """
    deduped = trips.dropDuplicates(["trip_id"])
    with_features = add_trip_features(deduped)
    return with_features.filter(all_finite(TRIP_FEATURES))


def result_records(scored: DataFrame) -> DataFrame:
    """The result record per scored trip: id, flag, score, features, processing time (UTC)."""
    return scored.select(
        *[c for c in POSITION if c in scored.columns],
        "trip_id",
        "is_anomaly",
        "anomaly_score",
        feature_vector(TRIP_FEATURES).alias("features"),
        F.current_timestamp().alias("processed_at"),
    )
