"""Hourly trip and alert counts per vendor, kept up to date from the detection job's output topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.records import ID_PREFIX, TRIP_FIELDS, TRIP_SCHEMA
from ridewatch.sources.json_files import READ_OPTIONS
from ridewatch.sources.tables import read_if_present

COUNTS_SCHEMA = (
    "hour timestamp_ntz, vendor_id string, trips long, alerts long, lowest_score double, run_id string, batch_id long"
)


def scored_trips_once(messages: DataFrame) -> DataFrame:
    """Each scored trip of the output topics once, however often it was delivered or sent.

    Copies agree in all trip fields. Ids that the detection job filled in are
    made from a message's position and do not count. On a stream, 16 bytes a trip
    are kept as state without an end, as trips may be late by any time.
    """
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TRIP_SCHEMA.fields)}, anomaly_score double, is_anomaly boolean"
    trip = F.from_json("msg_value", schema, READ_OPTIONS)
    trips = messages.select(trip.alias("t")).select("t.*")
    filled = F.col("trip_id").rlike(rf"\A{ID_PREFIX}[0-9A-F]{{32}}\z")
    fields = [F.when(~filled, F.col("trip_id")), *[F.col(c) for c in TRIP_FIELDS if c != "trip_id"]]
    # A null does not change a hash, so each field's presence is hashed too.
    present = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in fields])
    hashes = {f"_h{i}": F.xxhash64(F.lit(i), present, *fields) for i in (1, 2)}
    return trips.withColumns(hashes).dropDuplicates(list(hashes)).drop(*hashes)


def start_dashboard(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add the counts of each micro-batch of output messages to the table at ``path``.

    A replayed micro-batch replaces its own counts.
    """
    t = F.col("pickup_datetime")
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))

    def count(batch: DataFrame, batch_id: int) -> None:
        run_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        counts = batch.groupBy(hour.alias("hour"), "vendor_id").agg(
            F.count("*").alias("trips"),
            F.count_if("is_anomaly").alias("alerts"),
            F.min("anomaly_score").alias("lowest_score"),
        )
        keyed = counts.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(int(batch_id)).cast("long")})
        keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_id", "batch_id"
        ).parquet(path)

    writer = scored_trips_once(messages).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Trips, alerts, alert rate and lowest score per pickup hour (UTC) and vendor, as of now."""
    totals = read_if_present(spark, path, COUNTS_SCHEMA).groupBy("hour", "vendor_id").agg(
        F.sum("trips").alias("trips"), F.sum("alerts").alias("alerts"), F.min("lowest_score").alias("lowest_score")
    )
    return totals.select(
        "hour", "vendor_id", "trips", "alerts", (F.col("alerts") / F.col("trips")).alias("rate"), "lowest_score"
    )
