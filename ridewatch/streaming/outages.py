"""Vendors that stop sending trips: silences in the input topic, reported while they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.records import decode_trips
from ridewatch.sources.tables import read_if_present

SILENCE_MINUTES = 60
MINUTE = 60_000_000
SPANS_SCHEMA = "vendor string, slot long, first timestamp, last timestamp, run_id string, batch_id long"


def start_outage_watch(
    messages: DataFrame, path: str, checkpoint: str, minutes: int = SILENCE_MINUTES, available_now: bool = False
) -> StreamingQuery:
    """Keep, at ``path``, when each vendor's messages came: the first and last of every slot of ``minutes``.

    No silence of more than ``minutes`` fits inside a slot, so nothing else is needed,
    and messages may arrive in any order. A replayed micro-batch replaces its own
    slots. Messages without a vendor only tell how far the topic has come.
    """
    slot = F.floor(F.unix_micros("broker_ts") / F.lit(minutes * MINUTE))
    heard = decode_trips(messages.select("broker_ts", "msg_value")).select(
        F.upper(F.trim("vendor_id")).alias("vendor"), slot.alias("slot"), "broker_ts"
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        run_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        spans = batch.groupBy("vendor", "slot").agg(F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"))
        spans = spans.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(int(batch_id)).cast("long")})
        spans.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_id", "batch_id"
        ).parquet(path)

    writer = heard.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_outages(spark: SparkSession, path: str, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One row per silence of more than ``minutes`` between two messages of a vendor, as of now.

    ``silent_to`` is null while a silence lasts; it is then counted up to the
    latest message of any vendor.
    """
    spans = read_if_present(spark, path, SPANS_SCHEMA)
    slots = spans.groupBy("vendor", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = spans.agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy("vendor").orderBy("slot"))
    silences = slots.where("vendor is not null").withColumn("silent_to", following).join(F.broadcast(latest))
    until = F.coalesce("silent_to", "latest")
    length = (F.unix_micros(until) - F.unix_micros("last")) / F.lit(float(MINUTE))
    return silences.select("vendor", F.col("last").alias("silent_from"), "silent_to", length.alias("minutes")).where(
        F.col("minutes") > minutes
    )
