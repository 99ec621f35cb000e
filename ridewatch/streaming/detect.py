"""The detection job: topic -> validate -> score -> lake, quarantine, alert and normal topics.

One handler processes a micro-batch (or any bounded table of envelopes):

1. classify every message once (decode, type, validate, score valid rows)
   and persist that result, so each later write reuses it;
2. one aggregation gives total, rejected, anomalous and normal counts; an
   empty batch returns here and writes nothing;
3. write the metrics row, the lake, the quarantine and both topics at the same
   time (a topic is written only when it has rows). If one fails, the others are
   still finished before the batch fails.

Lake, quarantine and metrics are written with dynamic partition overwrite
keyed by ``batch_id``, so a micro-batch replayed after a failure replaces its
own earlier output instead of doubling it. So do topics kept in files; on Kafka
messages may repeat.
The same handler runs inside ``foreachBatch`` for streams and for each part
of a backfill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.encode import encode_messages
from ridewatch.functions.features import add_trip_features
from ridewatch.functions.records import TRIP_FIELDS, typed_trips
from ridewatch.operators.forest import ForestModel
from ridewatch.operators.metrics import rate_percent
from ridewatch.operators.scoring import POSITION, QUARANTINE_COLUMNS, SCORED_COLUMNS
from ridewatch.session import at_once
from ridewatch.sources import lake
from ridewatch.sources.topic import write_if_any

ANOMALY_TOPIC = "rides.anomalies"
NORMAL_TOPIC = "rides.normal"
INPUT_TOPIC = "rides.inbound"
#: What a classified message has besides the columns of a scored trip.
MESSAGE_COLUMNS = ["broker_ts", "msg_key", "msg_value", "violations", "is_valid"]
#: Offsets of each topic partition that a backfill handles at a time.
BACKFILL_OFFSETS = 2_000_000


@dataclass
class Sinks:
    """Where a detection run writes: lake, quarantine and metrics folders, and topics."""

    lake_path: str
    quarantine_path: str
    metrics_path: str
    topics: object
    anomaly_topic: str = ANOMALY_TOPIC
    normal_topic: str = NORMAL_TOPIC

    @property
    def recovered_path(self) -> str:
        """Where the messages that have left the quarantine are listed."""
        return f"{self.quarantine_path.rstrip('/')}-recovered"


def classify(spark: SparkSession, envelopes: DataFrame, model: ForestModel) -> DataFrame:
    """Every message typed and validated in one pass; valid ones scored and flagged.

    The payload is parsed once per message. Rejected rows are not scored; they
    carry null duration, score and flag.
    """
    typed = add_trip_features(typed_trips(envelopes))
    valid = F.col("is_valid")
    out = (
        typed.withColumn("anomaly_score", model.score_column(spark, where=valid))
        .withColumn("duration_seconds", F.when(valid, F.col("duration_seconds")))
        .withColumn("is_anomaly", F.when(valid, model.flag_column(F.col("anomaly_score"))))
    )
    return out.select(*SCORED_COLUMNS, *MESSAGE_COLUMNS)


def with_version(scored: DataFrame, model: ForestModel) -> DataFrame:
    """Scored trips with the id and threshold of the model version that scored them."""
    version = {"model_id": F.lit(model.model_id).cast("int"), "threshold": F.lit(model.threshold).cast("double")}
    return scored.withColumns(version)


def batch_metrics(classified: DataFrame) -> dict:
    """Counts of one batch, and the bytes its rows take, in one aggregation."""
    row = classified.agg(
        F.expr("count(*) AS total"),
        F.expr("count_if(NOT is_valid) AS rejected"),
        F.expr("count_if(is_valid AND is_anomaly) AS anomalies"),
        F.expr("count_if(is_valid AND NOT is_anomaly) AS normals"),
        F.sum(lake.row_bytes(classified)).alias("bytes"),
    ).first()
    return {k: int(row[k] or 0) for k in ("total", "rejected", "anomalies", "normals", "bytes")}


def without_used_texts(classified: DataFrame) -> DataFrame:
    """Only rejected messages are needed as they came; the others would take most of the cache."""
    rejected = ~F.col("is_valid")
    return classified.withColumns({c: F.when(rejected, F.col(c)) for c in ("broker_ts", "msg_key", "msg_value")})


def handle_batch(
    spark: SparkSession, envelopes: DataFrame, batch_id: int, model: ForestModel, sinks: Sinks, run_id: str = "batch"
) -> dict | None:
    """Process one micro-batch; returns its metrics, or None when it was empty.

    The same ``run_id`` and ``batch_id`` replace earlier output; other runs' is never touched.
    """
    return store_batch(without_used_texts(classify(spark, envelopes, model)), batch_id, model, sinks, run_id)


def store_batch(classified: DataFrame, batch_id: int, model: ForestModel, sinks: Sinks, run_id: str) -> dict | None:
    """Send the classified messages of one micro-batch to all sinks; see :func:`handle_batch`.

    A stream has thousands of small batches, so what is done for each of them is kept
    short: one task writes each sink, without a shuffle and into few files.
    """
    spark = classified.sparkSession
    classified.persist()
    try:
        m = batch_metrics(classified)
        size = m.pop("bytes")
        if m["total"] == 0:
            return None
        m["batch_id"] = int(batch_id)
        # Python rounds the exact binary value half-even too, so this equals the written rate.
        m["rate_pct"] = round(100.0 * m["anomalies"] / max(m["total"], 1), 1)

        def add(rows: DataFrame, path: str) -> None:
            # As text the id is no part of the code that Spark generates, which then serves every batch.
            keyed = rows.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(str(int(batch_id)))})
            keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "run_id", "batch_id"
            ).parquet(path)

        def add_metrics() -> None:
            counts = [F.lit(m[c]).cast("long").alias(c) for c in ("total", "rejected", "anomalies", "normals")]
            metrics = spark.range(0, 1, 1, 1).select(*counts)
            add(metrics.withColumn("rate_pct", rate_percent(F.col("anomalies"), F.col("total"))), sinks.metrics_path)

        def gathered(rows: DataFrame) -> DataFrame:
            return rows.coalesce(1) if size <= lake.ONE_TASK_BYTES else rows

        valid = classified.where("is_valid").drop(*MESSAGE_COLUMNS)
        messages = encode_messages(valid, keep=["is_anomaly"])

        def send(flagged: str, topic: str, rows: int) -> None:
            chosen = gathered(messages.where(flagged).drop("is_anomaly"))
            write_if_any(sinks.topics, chosen, topic, rows, batch_id, run_id)

        writes = [
            lambda: send("is_anomaly", sinks.anomaly_topic, m["anomalies"]),
            lambda: send("NOT is_anomaly", sinks.normal_topic, m["normals"]),
            add_metrics,
        ]
        if m["anomalies"] + m["normals"] > 0:
            trips = with_version(valid, model)
            writes.append(lambda: lake.write_batch(trips, sinks.lake_path, batch_id, run_id, size=size))
        if m["rejected"] > 0:
            rejected = classified.where("NOT is_valid").select(*QUARANTINE_COLUMNS)
            writes.append(lambda: add(gathered(rejected), sinks.quarantine_path))
        at_once(writes)
        return m
    finally:
        classified.unpersist()


def start_detection(
    spark: SparkSession,
    stream: DataFrame,
    model: ForestModel,
    sinks: Sinks,
    checkpoint: str,
    processing_time: str | None = "30 seconds",
    available_now: bool = False,
    once: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the continuous job over a streaming DataFrame of envelopes.

    Offsets are committed to ``checkpoint`` after each micro-batch, so a
    restart with the same checkpoint continues where the last run stopped.
    The model is loaded (and checked) by the caller before the stream starts.
    Output is kept by the query's id, which the checkpoint holds, so streams
    with other checkpoints can share the same sinks.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store_batch(batch, batch_id, model, sinks, run_id=query_id)

    # Classified as a stream, so that the long expressions are put together once and not for every batch.
    classified = without_used_texts(classify(spark, stream, model))
    writer = classified.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif once:
        writer = writer.trigger(once=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_backfill(
    spark: SparkSession,
    envelopes: DataFrame,
    model: ForestModel,
    sinks: Sinks,
    run_id: str = "backfill",
    batch_offsets: int = BACKFILL_OFFSETS,
) -> None:
    """Run the detection job once over a bounded table of envelopes.

    Batch n holds offsets from n x ``batch_offsets`` of every partition, so what
    is cached at a time does not grow with the table, and a scan skips files of
    other offsets. Re-running with the same ``run_id`` and ``batch_offsets``
    replaces the earlier lake and quarantine output rather than adding to it.
    """
    offset = F.col("kafka_offset")
    first, last = envelopes.agg(F.min(offset), F.max(offset)).first()
    if last is None:
        return
    for n in range(first // batch_offsets, last // batch_offsets + 1):
        part = envelopes.where((offset >= n * batch_offsets) & (offset < (n + 1) * batch_offsets))
        handle_batch(spark, part, n, model, sinks, run_id)


def lake_schema() -> T.StructType:
    """Data columns of the detection lake (partition columns are added on read)."""
    types = {
        "kafka_partition": T.IntegerType(),
        "kafka_offset": T.LongType(),
        "pickup_datetime": T.TimestampNTZType(),
        "dropoff_datetime": T.TimestampNTZType(),
        "passenger_count": T.IntegerType(),
        "trip_id": T.StringType(),
        "payment_type": T.StringType(),
        "vendor_id": T.StringType(),
        "is_anomaly": T.BooleanType(),
    }
    return T.StructType(
        [T.StructField(c, types.get(c, T.DoubleType())) for c in SCORED_COLUMNS if c != lake.PARTITION]
    )


def versioned_schema() -> T.StructType:
    """The data columns of a lake whose rows tell which model scored them."""
    return lake_schema().add("model_id", T.IntegerType()).add("threshold", T.DoubleType())


def compact_detection_lake(spark: SparkSession, path: str, target_bytes: int = lake.TARGET_BYTES) -> None:
    """Rewrite the small files of a detection lake's micro-batches into large ones; see :func:`lake.compact`."""
    lake.compact(spark, path, versioned_schema(), target_bytes)


def read_detection_lake(spark: SparkSession, path: str, version: bool = False, files: bool = False) -> DataFrame:
    """The lake of a detection run, in scored-trip column order plus ``batch_id``.

    With ``version``, ``model_id`` and ``threshold`` tell which model scored each
    trip; with ``files``, ``file_name`` tells which file holds it.
    """
    extra = ["model_id", "threshold"] * version + [lake.FILE] * files
    df = lake.read(spark, path, versioned_schema() if version else lake_schema(), batched=True, files=files)
    return df.select(*POSITION, *TRIP_FIELDS, "duration_seconds", "anomaly_score", "is_anomaly", "batch_id", *extra)
