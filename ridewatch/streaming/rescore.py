"""A newer model for trips already in the lake, and news of the alerts that it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.encode import encode_messages
from ridewatch.functions.features import TRIP_FEATURES, add_trip_features
from ridewatch.operators.forest import ForestModel
from ridewatch.operators.scoring import SCORED_COLUMNS
from ridewatch.sources import lake
from ridewatch.sources.topic import write_if_any
from ridewatch.streaming.detect import Sinks, versioned_schema

#: The flag that a trip had before it was scored again, kept in the rewritten files only.
BEFORE = "was_anomaly"


def rescore_lake(spark: SparkSession, sinks: Sinks, model: ForestModel) -> None:
    """Score every stored trip again from its stored values, and send those whose flag changed.

    A trip that is now flagged goes to the alert topic, one that no longer is to
    the normal topic. The new files take over only after that. An interrupted run
    leaves the lake as it was and is simply run again, which may repeat messages;
    running it twice with one model changes and sends nothing. As with a
    compaction, no batch may be written meanwhile.
    """
    score = model.score_column(spark, [F.col(f"_trip.{f}").cast("double") for f in TRIP_FEATURES])

    def change(rows: DataFrame) -> DataFrame:
        trip = add_trip_features(rows.select(F.struct(*rows.columns).alias("_row"), *rows.columns))
        found = trip.select("_row", F.struct(*TRIP_FEATURES).alias("_trip")).withColumn("_score", score)
        new = {
            "anomaly_score": F.col("_score"),
            "is_anomaly": model.flag_column(F.col("_score")),
            "model_id": F.lit(model.model_id).cast("int"),
            "threshold": F.lit(float(model.threshold)),
        }
        kept = [new.get(c, F.col("_row").getField(c)).alias(c) for c in rows.columns]
        return found.select(*kept, F.col("_row.is_anomaly").alias(BEFORE))

    def send(rows: DataFrame) -> None:
        changed = lake.with_exact_types(rows.where(F.col("is_anomaly") != F.col(BEFORE))).select(*SCORED_COLUMNS)
        write_if_any(sinks.topics, encode_messages(changed.where("is_anomaly")), sinks.anomaly_topic)
        write_if_any(sinks.topics, encode_messages(changed.where("not is_anomaly")), sinks.normal_topic)

    schema = versioned_schema()
    lake.rewrite(spark, sinks.lake_path, schema, change, ["anomaly_score", "is_anomaly", "model_id", "threshold"], send)


def read_rescored(spark: SparkSession, sinks: Sinks) -> DataFrame:
    """The lake with each trip's flag before it was last scored again, and the topic it was then sent to."""
    schema = T.StructType([*versioned_schema().fields, T.StructField(BEFORE, T.BooleanType())])
    rows = lake.read(spark, sinks.lake_path, schema)
    topic = F.when(F.col("is_anomaly"), sinks.anomaly_topic).otherwise(sinks.normal_topic)
    return rows.withColumn("sent_to", F.when(F.col("is_anomaly") != F.col(BEFORE), topic))
