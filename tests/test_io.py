import datetime as dt
import glob
import json
import os
import shutil
from urllib.parse import unquote, urlparse

import pytest
from helpers import envelopes, trip
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.encode import encode_messages
from ridewatch.functions.records import TRIP_SCHEMA
from ridewatch.sources import lake
from ridewatch.sources.json_files import (
    export_json_lines,
    parse_trip_files,
    read_json_array,
    read_json_lines,
    write_json_array,
)
from ridewatch.sources.topic import EARLIEST, LATEST, FileTopics, offsets_predicate, write_if_any

ODD_PAYMENTS = ["card", "Card", "CARD", " card", "card ", "card ", "", "cash", "1", "other words"]


def test_lake_round_trip_keeps_exact_partition_values(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_PAYMENTS)], "id int, payment_type string")
    path = f"{scratch}/lake"
    lake.append(df, path)
    back = lake.read(spark, path, T.StructType([T.StructField("id", T.IntegerType())]))
    assert sorted((r.id, r.payment_type) for r in back.collect()) == list(enumerate(ODD_PAYMENTS))
    lake.append(df.limit(2), path)
    assert lake.read(spark, path, T.StructType([T.StructField("id", T.IntegerType())])).count() == len(ODD_PAYMENTS) + 2


def test_lake_filter_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_PAYMENTS)], "id int, payment_type string")
    path = f"{scratch}/lake"
    lake.append(df, path)
    picked = lake.read(spark, path, T.StructType([T.StructField("id", T.IntegerType())])).filter(F.col("payment_type") == "cash")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(payment_type" in plan
    assert [r.id for r in picked.collect()] == [7]


def test_batch_replay_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_PAYMENTS)], "id int, payment_type string")
    schema = T.StructType([T.StructField("id", T.IntegerType())])
    path = f"{scratch}/lake"
    lake.write_batch(df, path, 3)
    lake.write_batch(df, path, 3)
    once = lake.read(spark, path, schema, batched=True)
    assert once.count() == len(ODD_PAYMENTS)
    lake.write_batch(df.limit(3), path, 4)
    after = lake.read(spark, path, schema, batched=True)
    counts = {r.batch_id: r["count"] for r in after.groupBy("batch_id").count().collect()}
    assert counts == {3: len(ODD_PAYMENTS), 4: 3}


def test_runs_and_appends_share_a_lake(spark, scratch):
    schema, path = T.StructType([T.StructField("id", T.IntegerType())]), f"{scratch}/lake"
    texts = ["card", "x" * 300, "ü" * 300]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, payment_type string")
    lake.write_batch(df, path, 0, run_id="first")
    lake.write_batch(df.limit(1), path, 0, run_id="second")
    lake.append(df, path)
    lake.write_batch(df, path, 0, run_id="first")
    rows = lake.read(spark, path, schema).collect()
    assert sorted((r.id, r.payment_type) for r in rows) == sorted([*enumerate(texts)] * 2 + [(0, "card")])


def test_compaction_keeps_rows_and_takes_later_batches(spark, scratch):
    schema, path = T.StructType([T.StructField("id", T.IntegerType())]), f"{scratch}/lake"
    df = spark.createDataFrame(list(enumerate([*ODD_PAYMENTS, "x" * 300])), "id int, payment_type string")

    def rows(**options):
        return sorted(tuple(r) for r in lake.read(spark, path, schema, batched=True, **options).collect())

    for batch in (0, 1, 3):
        lake.write_batch(df.unionByName(df), path, batch, run_id="first")
    lake.append(df, path)
    before = rows()
    lake.compact(spark, path, schema)
    assert rows() == before
    files = {(r[1], r[4]) for r in rows(files=True)}
    assert len(files) == len({f for _, f in files}) == len({p for p, _ in files})

    # A batch stored before is replayed, then new ones come, one of them between compacted ones.
    lake.write_batch(df.unionByName(df), path, 1, run_id="first")
    assert rows() == before
    for batch in (2, 4):
        lake.write_batch(df.limit(2), path, batch, run_id="first")
    after = rows()
    assert len(after) == len(before) + 4
    lake.compact(spark, path, schema, target_bytes=100)
    assert rows() == after


def test_unneeded_lake_files_can_be_deleted(spark, scratch):
    schema, path = T.StructType([T.StructField("id", T.IntegerType())]), f"{scratch}/the lake"
    df = spark.createDataFrame(list(enumerate([*ODD_PAYMENTS, "x" * 300])), "id int, payment_type string")
    assert lake.stored_files(spark, path).count() == 0
    run = "late: 50%+ä"
    for batch in (0, 1):
        lake.write_batch(df, path, batch, run_id=run)
    assert {r.needed for r in lake.stored_files(spark, path).collect()} == {True}
    lake.compact(spark, path, schema)
    lake.compact(spark, path, schema)
    lake.write_batch(df, path, 1, run_id=run)
    lake.write_batch(df.limit(2), path, 2, run_id=run)

    # Made-up remains of writes and of a compaction that failed, one cut off in the middle.
    whole = glob.glob(f"{path}/*/*/batch_id=2/*.parquet")[0]
    places = [".spark-staging-1/payment_type=a", ".spark-staging-2/_temporary/0/_temporary/attempt_1/payment_type=a"]
    places += ["_compacted/gone/payment_type=a", "_compacted/gone/_temporary/0/task_1", "_temporary/0/_temporary/attempt_2"]
    for place in places:
        os.makedirs(f"{path}/{place}")
        shutil.copy(whole, f"{path}/{place}/left.parquet")
    with open(f"{path}/{places[0]}/left.parquet", "r+b") as f:
        f.truncate(100)

    def rows():
        return sorted(tuple(r) for r in lake.read(spark, path, schema, batched=True).collect())

    before = rows()
    files = lake.stored_files(spark, path).collect()
    local = {unquote(urlparse(r.file_name).path): r for r in files}
    stored = {p for p in glob.glob(f"{path}/**/*.parquet", recursive=True, include_hidden=True) if "/_compactions/" not in p}
    assert len(files) == len(local) and set(local) == stored
    assert all(r.bytes == os.path.getsize(p) for p, r in local.items())
    assert [p for p, r in local.items() if r.trips is None] == [f"{path}/{places[0]}/left.parquet"]
    assert sum(r.trips for r in files if r.needed) == len(before) == 2 * df.count() + 2
    seen = {r.file_name for r in lake.read(spark, path, schema, files=True).collect()}
    assert seen == {r.file_name for r in files if r.needed}

    for p, r in local.items():
        if not r.needed:
            os.remove(p)
    assert rows() == before
    lake.compact(spark, path, schema)
    assert rows() == before


def test_unfinished_compaction_changes_nothing(spark, scratch, monkeypatch):
    schema, path = T.StructType([T.StructField("id", T.IntegerType())]), f"{scratch}/lake"
    df = spark.createDataFrame([(i, "card") for i in range(50)], "id int, payment_type string")
    lake.write_batch(df, path, 0)
    content = lake._content

    def late(rows, changed):
        # Another writer changes the batch while it is being compacted.
        found = content(rows, changed)
        lake.write_batch(df.limit(40), path, 0)
        return found

    monkeypatch.setattr(lake, "_content", late)
    with pytest.raises(lake.CompactionError):
        lake.compact(spark, path, schema)
    monkeypatch.undo()
    assert lake.read(spark, path, schema).count() == 40
    lake.compact(spark, path, schema)
    assert lake.read(spark, path, schema).count() == 40


def test_file_topics_write_read_and_offsets(spark, scratch):
    topics = FileTopics(root=scratch)
    msgs = spark.createDataFrame([("k1", "v1"), ("k2", "v2")], "msg_key string, msg_value string")
    assert not write_if_any(topics, msgs.limit(0), "empty.topic")
    assert write_if_any(topics, msgs, "t")
    got = sorted((r.msg_key, r.msg_value) for r in topics.read(spark, "t", EARLIEST).collect())
    assert got == [("k1", "v1"), ("k2", "v2")]
    assert topics.read(spark, "t", LATEST).count() == 0

    env = envelopes(spark, ["a", "b", "c"], partition=0).unionByName(envelopes(spark, ["d", "e"], partition=3))
    kept = env.filter(offsets_predicate({"0": 1, "3": 5}))
    assert sorted((r.kafka_partition, r.kafka_offset) for r in kept.collect()) == [(0, 1), (0, 2)]
    assert env.filter(offsets_predicate({"0": 0, "3": 0})).count() == 5


def test_encode_messages_round_trip(spark):
    row = spark.createDataFrame(
        [("TXN-1", dt.datetime(2024, 6, 15, 14, 30, 0, 5), 1.5e-7, None, True, "café \"q\"")],
        "trip_id string, pickup_datetime timestamp_ntz, fare_amount double, vendor_id string, is_anomaly boolean, note string",
    )
    (m,) = encode_messages(row).collect()
    doc = json.loads(m.msg_value)
    assert m.msg_key == "TXN-1"
    assert doc["pickup_datetime"] == "2024-06-15T14:30:00.000005"
    assert doc["fare_amount"] == 1.5e-7 and doc["is_anomaly"] is True
    assert "vendor_id" not in doc and doc["note"] == "café \"q\""


def test_json_lines_export_round_trip(spark, scratch):
    rows = [
        ("TXN-A", dt.datetime(2025, 3, 1, 10, 0, 0, 123456), dt.datetime(2025, 3, 1, 10, 20), None, 40.7, -73.9, 40.8, 2, 1.25, 9.99, -0.5, 11.11, "card", " QRV", "normal"),
        ("TXN-A", dt.datetime(2025, 3, 1, 10, 0, 0, 123456), dt.datetime(2025, 3, 1, 10, 20), None, 40.7, -73.9, 40.8, 2, 1.25, 9.99, -0.5, 11.11, "card", " QRV", "normal"),
        ("TXN-B", dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 2, 1), -73.95, 40.71, -73.9, 40.8, None, 0.1, 1e-3, 0.0, 1.0, None, "qrv", None),
    ]
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("label", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    export_json_lines(df, f"{scratch}/out")
    back = read_json_lines(spark, f"{scratch}/out", schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_import_both_layouts_and_cut_off_files(spark):
    a = json.dumps([trip(trip_id="A0"), trip(trip_id="A1")], indent=2)
    lines = "\n".join(json.dumps(trip(trip_id=f"L{i}")) for i in range(3)) + "\n"
    # Deliberately cut-off bodies, made up for this test.
    cut_array = a[: len(a) // 2]
    cut_lines = lines[:-20]
    files = spark.createDataFrame(
        [("a.json", a), ("b.jsonl", lines), ("c.json", "[]"), ("d.json", cut_array), ("e.jsonl", cut_lines), ("f.jsonl", "")],
        "file_name string, body string",
    )
    trips, bad = parse_trip_files(files)
    got = sorted((r.file_name, r.position, r.trip_id) for r in trips.collect())
    assert got == [("a.json", 0, "A0"), ("a.json", 1, "A1"), ("b.jsonl", 0, "L0"), ("b.jsonl", 1, "L1"), ("b.jsonl", 2, "L2")]
    assert sorted(r.file_name for r in bad.collect()) == ["d.json", "e.jsonl"]
    typed = trips.filter(F.col("trip_id") == "A0").first()
    assert typed.passenger_count == 2 and typed.pickup_datetime == dt.datetime(2024, 6, 15, 14, 30)


def test_bare_tokens_survive_the_import(spark):
    rows = [trip(trip_id="A", tip_amount=float("nan")), trip(trip_id="B", fare_amount=float("-inf"), vendor_id="NaN")]
    rows += [trip(trip_id="C", tip_amount="NaN", vendor_id="x: NaN, Infinity]")]
    bodies = [("a.json", json.dumps(rows, indent=1)), ("b.jsonl", "\n".join(map(json.dumps, rows)))]
    trips, bad = parse_trip_files(spark.createDataFrame(bodies, "file_name string, body string"))
    assert bad.count() == 0
    for name in ("a.json", "b.jsonl"):
        a, b, c = trips.where(F.col("file_name") == name).orderBy("position").collect()
        assert str(a.tip_amount) == "nan" and b.fare_amount == float("-inf") and b.vendor_id == "NaN"
        assert c.tip_amount is None and c.vendor_id == "x: NaN, Infinity]"


def test_json_array_file_written_in_order(spark, scratch):
    df = spark.createDataFrame([(i, f"T{i}") for i in range(12)], "row_id long, trip_id string")
    path = f"{scratch}/sample"
    write_json_array(spark, df, "row_id", path, ["trip_id"])
    write_json_array(spark, df, "row_id", path, ["trip_id"])
    back, bad = read_json_array(spark, path)
    assert bad.count() == 0
    assert [r.trip_id for r in back.orderBy("position").collect()] == [f"T{i}" for i in range(12)]
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    assert text.startswith("[\n  {") and text.rstrip("\n").endswith("}\n]")


def test_kafka_adapter_options_and_envelope(spark):
    from ridewatch.sources.topic import KafkaTopics

    kafka = KafkaTopics("broker:9092", options={"kafka.security.protocol": "SSL"})
    # Rows shaped as the connector delivers them, made up for this test.
    raw = spark.createDataFrame(
        [(bytearray(b"TXN-1"), bytearray(b'{"a": 1}'), "rides.inbound", 2, 17, dt.datetime(2025, 3, 1, 10, 0))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    (env,) = kafka._envelopes(raw).collect()
    assert (env.kafka_partition, env.kafka_offset, env.msg_key, env.msg_value) == (2, 17, "TXN-1", '{"a": 1}')
    options = kafka.read_options("t", {"2": 18, 0: 5}, partitions=range(4))
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 5, "1": -2, "2": 18, "3": -2}}
    assert options["kafka.security.protocol"] == "SSL" and options["subscribe"] == "t"
    for starting in (EARLIEST, LATEST):
        assert kafka.read_options("t", starting)["startingOffsets"] == starting
    with pytest.raises(ValueError):
        kafka.read_options("t", {"2": 18}, partitions=[0, 1])


def test_messages_never_share_a_position(spark, scratch):
    topics = FileTopics(root=scratch)
    rows = spark.range(40).select(F.concat(F.lit("k"), "id").alias("msg_key"), F.lit("v").alias("msg_value")).repartition(3)

    def messages():
        return [(r.kafka_partition, r.kafka_offset, r.msg_key) for r in topics.read(spark, "t").collect()]

    topics.write(rows, "t")
    topics.write(rows, "t", batch_id=0, run_id="first")
    topics.write(rows.limit(10), "t", batch_id=0, run_id="second")
    before = messages()
    assert len({m[:2] for m in before}) == len(before) == 90
    assert max(m[1] for m in before) < 90
    # The second batch of a run, and then a replay of it with other rows.
    topics.write(rows, "t", batch_id=1, run_id="first")
    assert len({m[:2] for m in messages()}) == 130
    topics.write(rows.where("msg_key < 'k2'"), "t", batch_id=1, run_id="first")
    after = messages()
    assert len({m[:2] for m in after}) == len(after) == 90 + 12
    assert set(before) < set(after)
    topics.write(rows.where("msg_key = ''"), "t", batch_id=2, run_id="first")
    assert sorted(messages()) == sorted(after)
    for batch in (3, 4):
        topics.write(rows, "t", batch_id=batch, run_id="first", rows=40)
    assert len({m[:2] for m in messages()}) == len(messages()) == len(after) + 80


def test_a_batch_has_few_files(spark, scratch):
    path, schema = f"{scratch}/lake", T.StructType([T.StructField("id", T.LongType())])
    kind = F.when(F.col("id") % 10 == 0, F.concat(F.lit("type "), F.col("id") % 7)).otherwise("card")
    rows = spark.range(20_000).withColumn("payment_type", kind).repartition(8)
    # Spark would merge tasks as small as these, and with them the files of the large type.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lake.write_batch(rows, path, 0, target_bytes=60_000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = lake.read(spark, path, schema, files=True)
    files = back.groupBy("payment_type", "file_name").count().collect()
    size = sum(8 + len(r.payment_type) for r in rows.collect())
    assert back.count() == 20_000
    assert 8 < len(files) <= 8 + size / 60_000
    assert max(r["count"] for r in files) < 9_000


def test_many_folders_of_a_lake_are_listed_by_few_tasks(spark, scratch):
    columns = ["id AS distance", "'card' AS payment_type", "'run' AS run_id", "id AS batch_id", "cast(null AS string) AS payment_text"]
    rows = spark.range(0, 60, 1, 1).selectExpr(*columns)
    rows.write.partitionBy("payment_type", "run_id", "batch_id").parquet(scratch + "/lake")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, context = spark.conf.get(setting), spark.sparkContext
    context.setJobGroup("listing", "list the lake")
    try:
        files = lake.stored_files(spark, scratch + "/lake")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 1 < max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert spark.conf.get(setting) == before
    assert files.where("needed AND trips = 1").count() == 60
