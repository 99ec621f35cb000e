"""Topics: keyed message envelopes over Kafka or a file transport.

An envelope row is ``(kafka_partition, kafka_offset, broker_ts, msg_key,
msg_value)``. Two transports carry it:

* ``KafkaTopics`` reads and writes a Kafka cluster through Spark's Kafka
  connector (``spark-sql-kafka-0-10`` must be on the classpath).
* ``FileTopics`` keeps each topic as a folder of Parquet files of envelopes,
  the layout a topic has once landed to storage. Streaming reads take new
  files per micro-batch; writers cap records per file so that a consumer's
  ``max_files_per_trigger`` bounds a micro-batch.

Both expose the same batch read, stream read and write calls, so jobs are
written once and run against either.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.session import at_once
from ridewatch.sources.tables import read_if_present

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)
ENVELOPE_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", "msg_key", "msg_value"]

EARLIEST = "earliest"
LATEST = "latest"
#: The offset that means a Kafka partition's earliest message.
FROM_EARLIEST = -2
#: Rows that :func:`monotonically_increasing_id` numbers within a task.
TASK_ROWS = 1 << 33
POSITIONS = "run_id string, next long"

#: Landed files lie in a topic's folder itself, written messages in folders by run and batch.
ALL_FOLDERS = ("recursiveFileLookup", "true")


def offsets_predicate(starting: dict | None):
    """Rows at or after per-partition starting offsets; unnamed partitions start at 0."""
    if not starting:
        return F.lit(True)
    pairs = []
    for part, off in starting.items():
        pairs += [F.lit(int(part)), F.lit(int(off))]
    start = F.coalesce(F.element_at(F.create_map(*pairs), F.col("kafka_partition")), F.lit(0).cast("long"))
    return F.col("kafka_offset") >= start


@dataclass
class FileTopics:
    """Topics kept as Parquet folders of envelopes: ``{root}/{topic}``.

    ``tables`` maps a topic name to an existing envelope table (a path), for
    topics landed elsewhere; such a table may hold several topics in a
    ``topic`` column.
    """

    root: str
    tables: dict = field(default_factory=dict)
    max_records_per_file: int = 0

    def path(self, topic: str) -> str:
        """Folder (or landed table) holding a topic."""
        return self.tables.get(topic, f"{self.root.rstrip('/')}/{topic}")

    def read(
        self, spark: SparkSession, topic: str, starting: str | dict = EARLIEST
    ) -> DataFrame:
        """Batch read of one topic from ``earliest``, ``latest`` or per-partition offsets."""
        df = spark.read.schema(ENVELOPE_SCHEMA).option(*ALL_FOLDERS).parquet(self.path(topic))
        df = df.filter(F.col("topic") == F.lit(topic))
        if starting == LATEST:
            # Nothing already landed lies at or after the end of the topic.
            return df.filter(F.lit(False)).select(*ENVELOPE_COLUMNS)
        if isinstance(starting, dict):
            df = df.filter(offsets_predicate(starting))
        return df.select(*ENVELOPE_COLUMNS)

    def read_stream(
        self,
        spark: SparkSession,
        topic: str,
        starting: str | dict = EARLIEST,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Streaming read: each micro-batch takes files not seen before, oldest first.

        A file folder has no end position to start from, so ``latest`` is only
        offered by the Kafka transport; per-partition offsets filter rows.
        """
        if starting == LATEST:
            raise ValueError("file topics stream from the earliest file; use offsets or Kafka for latest")
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option(*ALL_FOLDERS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        df = reader.parquet(self.path(topic)).filter(F.col("topic") == F.lit(topic))
        if isinstance(starting, dict):
            df = df.filter(offsets_predicate(starting))
        return df.select(*ENVELOPE_COLUMNS)

    def land(self, envelopes: DataFrame, topic: str, files: int | None = None) -> None:
        """Land envelopes that already carry their partition and offset (as a topic-to-storage
        connector does), in ``files`` files capped at ``max_records_per_file`` rows each."""
        out = envelopes.select(F.lit(topic).alias("topic"), *ENVELOPE_COLUMNS)
        if files:
            out = out.repartition(int(files), "kafka_partition").sortWithinPartitions("kafka_partition", "kafka_offset")
        writer = out.write.mode("append")
        if self.max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(self.max_records_per_file))
        writer.parquet(self.path(topic))

    def _positions(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/_positions/{topic}"

    def _note(self, spark: SparkSession, topic: str, run_id: str, following: int) -> None:
        """Keep the first offset free after a run's latest write."""
        row = spark.range(0, 1, 1, 1).select(F.lit(run_id).alias("run_id"), F.lit(following).cast("long").alias("next"))
        row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
            self._positions(topic)
        )

    def write(
        self,
        messages: DataFrame,
        topic: str,
        batch_id: int | None = None,
        run_id: str | None = None,
        rows: int | None = None,
    ) -> None:
        """Add ``(msg_key, msg_value)`` rows to a topic; the same run and batch again replace their messages.

        The partition is the writing task. Offsets follow on the highest given so
        far, so no two messages ever share a position. One writer at a time may
        write to a topic. Without a batch, the rows are a run of their own. If the
        number of ``rows`` is known, their offsets are taken while they are written.
        """
        spark = messages.sparkSession
        run_id = run_id or (f"write-{uuid.uuid4().hex}" if batch_id is None else "batch")
        known = read_if_present(spark, self._positions(topic), POSITIONS)
        first = known.coalesce(1).agg(F.max("next")).first()[0] or 0  # a row per run, not worth a shuffle
        if batch_id is None:
            # If this write stops before its messages are counted, no later one replaces them. So it
            # takes as many offsets as a task can give until then.
            self._note(spark, topic, run_id, first + TASK_ROWS)
        out = messages.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("kafka_partition"),
            (F.monotonically_increasing_id() % TASK_ROWS + first).alias("kafka_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("msg_key").cast("string"),
            F.col("msg_value").cast("string"),
        )
        if rows is None:
            count = Observation()
            out = out.observe(count, F.max("kafka_offset").alias("last"))
        keyed = out.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(int(batch_id or 0)))
        writer = keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if self.max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(self.max_records_per_file))
        writer = writer.partitionBy("run_id", "batch_id")
        if rows is not None:
            # No task gives more offsets than there are rows.
            at_once(
                [lambda: writer.parquet(self.path(topic)), lambda: self._note(spark, topic, run_id, first + rows)]
            )
            return
        writer.parquet(self.path(topic))
        last = count.get.get("last")
        self._note(spark, topic, run_id, first if last is None else last + 1)


@dataclass
class KafkaTopics:
    """Topics on a Kafka cluster through Spark's Kafka connector.

    ``options`` pass through to the connector (security, client settings).
    Writes wait for all in-sync replicas and retry a failed send up to three times.
    """

    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def _envelopes(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )

    def read_options(self, topic: str, starting: str | dict, partitions: Iterable[int] = ()) -> dict[str, str]:
        """Connector options of a read that fetches only messages from ``starting`` on.

        The connector wants an offset for every partition of the topic, so with
        offsets, ``partitions`` must name them all; those without one start at their earliest message.
        """
        if isinstance(starting, dict):
            named = {int(p): int(o) for p, o in starting.items()}
            if not set(named) <= set(partitions):
                raise ValueError(f"name all partitions of {topic} to read from offsets")
            starting = json.dumps({topic: {str(p): named.get(p, FROM_EARLIEST) for p in sorted(partitions)}})
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": starting,
            **self.options,
        }

    def read(
        self, spark: SparkSession, topic: str, starting: str | dict = EARLIEST, partitions: Iterable[int] = ()
    ) -> DataFrame:
        """Batch read of a topic from a starting position up to its current end.

        Offsets need the ids of all ``partitions``. Nothing lies at or after ``latest`` yet, so it gives no rows.
        """
        options = self.read_options(topic, EARLIEST if starting == LATEST else starting, partitions)
        df = self._envelopes(spark.read.format("kafka").options(**options, endingOffsets=LATEST).load())
        return df.filter(F.lit(False)) if starting == LATEST else df

    def read_stream(
        self,
        spark: SparkSession,
        topic: str,
        starting: str | dict = LATEST,
        max_offsets_per_trigger: int | None = None,
        partitions: Iterable[int] = (),
    ) -> DataFrame:
        """Streaming read; ``max_offsets_per_trigger`` bounds each micro-batch, offsets need all ``partitions``."""
        options = {"failOnDataLoss": "true"} | self.read_options(topic, starting, partitions)
        if max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
        return self._envelopes(spark.readStream.format("kafka").options(**options).load())

    def write(
        self,
        messages: DataFrame,
        topic: str,
        batch_id: int | None = None,
        run_id: str | None = None,
        rows: int | None = None,
    ) -> None:
        """Send ``(msg_key, msg_value)`` rows to a topic; the broker gives positions, and a batch sent again repeats."""
        writer = (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.retries", "3")
        )
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.save()


def write_if_any(
    transport,
    messages: DataFrame,
    topic: str,
    rows: int | None = None,
    batch_id: int | None = None,
    run_id: str | None = None,
) -> bool:
    """Write to ``topic`` only when there is at least one message; returns whether it wrote.

    ``rows`` (a count already known, such as a micro-batch metric) avoids an
    extra job; otherwise one row is probed.
    """
    has_rows = (rows > 0) if rows is not None else bool(messages.limit(1).count())
    if has_rows:
        transport.write(messages, topic, batch_id, run_id, rows)
    return has_rows
