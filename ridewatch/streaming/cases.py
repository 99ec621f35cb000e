"""One case per anomalous trip, from the alert topic, with the label a reviewer would most likely give it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.features import TRIP_FEATURES, add_trip_features
from ridewatch.functions.records import TRIP_SCHEMA
from ridewatch.sources.json_files import READ_OPTIONS
from ridewatch.sources.tables import read_if_present

#: Logarithms are summed as whole millionths, so that sums do not depend on the order of rows.
UNIT = 1_000_000
#: Least spread of a logarithm within a label, as values are rounded and some labels have few trips.
LEAST_SPREAD = 0.1
CASE_FIELDS = ["vendor_id", "fare_amount", "trip_distance", "duration_seconds", "anomaly_score"]
POSITION = ["kafka_partition", "kafka_offset"]
ALERTS_SCHEMA = (
    "kafka_partition int, kafka_offset long, trip_id string, vendor_id string, fare_amount double, "
    "trip_distance double, duration_seconds double, anomaly_score double, likely_label string, run_id string, batch_id long"
)


def _size(feature: str) -> Column:
    """A feature on a logarithmic scale that keeps its sign."""
    value = F.col(feature).cast("double")
    return F.signum(value) * F.log1p(F.abs(value) * 100)


def label_rule(history: DataFrame, features: list[str] = TRIP_FEATURES) -> Column:
    """An expression over ``features`` that names the most likely ``label``, learned from labelled rows.

    Gaussian naive Bayes on logarithms, with one aggregation: each label gets the
    log density of the row's features plus that of the label itself. Equal
    densities go to the label first in order. Null if no row has a label.
    """
    sizes = {f: F.round(_size(f) * UNIT).cast("decimal(38,0)") for f in features}
    sums = [F.sum(s).alias(f"s_{f}") for f, s in sizes.items()] + [F.sum(s * s).alias(f"q_{f}") for f, s in sizes.items()]
    labels = history.where("label is not null").groupBy("label").agg(F.count("*").alias("n"), *sums).orderBy("label").collect()
    densities = []
    for row in labels:
        density = F.lit(math.log(row["n"]))
        for f in features:
            mean = float(row[f"s_{f}"]) / row["n"] / UNIT
            spread = max(float(row[f"q_{f}"]) / row["n"] / UNIT**2 - mean**2, LEAST_SPREAD**2)
            density = density - (_size(f) - F.lit(mean)) ** 2 / F.lit(2 * spread) - F.lit(math.log(spread) / 2)
        densities.append(density)
    if not labels:
        return F.lit(None).cast("string")
    best = F.greatest(*densities) if len(labels) > 1 else densities[0]
    return F.coalesce(*(F.when(d == best, F.lit(r["label"])) for d, r in zip(densities, labels)))


def start_cases(messages: DataFrame, likely: Column, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add the alerts of each micro-batch, with their ``likely`` label, to the table at ``path``.

    A replayed micro-batch replaces its own alerts.
    """
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields)
    schema = f"{fields}, kafka_partition int, kafka_offset long, duration_seconds double, anomaly_score double"
    alerts = messages.select(F.from_json("msg_value", schema, READ_OPTIONS).alias("t")).select("t.*")
    alerts = add_trip_features(alerts).withColumn("likely_label", likely)
    alerts = alerts.select(*POSITION, "trip_id", *CASE_FIELDS, "likely_label")

    def add(batch: DataFrame, batch_id: int) -> None:
        run_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        once = batch.dropDuplicates(["trip_id", *POSITION])
        keyed = once.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(int(batch_id)).cast("long")})
        keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch_id").parquet(path)

    writer = alerts.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_cases(spark: SparkSession, path: str) -> DataFrame:
    """One row per trip with an alert, as of now: its first alert by position, and how many positions had one."""
    alerts = read_if_present(spark, path, ALERTS_SCHEMA).dropDuplicates(["trip_id", *POSITION])
    first = F.min(F.struct(*POSITION, *CASE_FIELDS, "likely_label")).alias("first")
    cases = alerts.groupBy("trip_id").agg(first, F.count("*").alias("alerts"))
    taken = [F.col(f"first.{c}").alias(c) for c in CASE_FIELDS]
    position = [F.col(f"first.{c}").alias(c) for c in POSITION]
    return cases.select(*position, "trip_id", *taken, "alerts", F.col("first.likely_label").alias("likely_label"))
