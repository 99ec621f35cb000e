import json

import numpy as np
import pandas as pd
from helpers import envelopes, trip
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES
from ridewatch.operators import forest as fo
from ridewatch.operators.scoring import SCORED_COLUMNS, scored_messages
from ridewatch.sources.topic import FileTopics
from ridewatch.streaming.detect import (
    ANOMALY_TOPIC,
    INPUT_TOPIC,
    NORMAL_TOPIC,
    Sinks,
    handle_batch,
    read_detection_lake,
    run_backfill,
    start_detection,
)


def small_model(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [
            rng.uniform(5, 40, 300),
            rng.uniform(0.5, 10, 300),
            rng.uniform(300, 3000, 300),
            rng.integers(1, 4, 300).astype(float),
            rng.uniform(0, 5, 300),
            rng.uniform(2, 8, 300),
            rng.uniform(0.3, 1.5, 300),
        ]
    )
    pdf = pd.DataFrame(x, columns=TRIP_FEATURES)
    pdf.insert(0, "row_id", np.arange(300))
    return fo.fit_forest(spark, spark.createDataFrame(pdf), TRIP_FEATURES, key_cols=["row_id"], n_trees=25)


def payloads():
    good = [trip(trip_id=f"T{i}", fare_amount=10.0 + i, trip_distance=2.0 + 0.1 * i) for i in range(30)]
    spike = [trip(trip_id="SPIKE", fare_amount=450.0, trip_distance=0.2, dropoff_datetime="2024-06-15T14:38:00")]
    # Broken payloads, made up for this test.
    bad = [None, "", "[]", '{"trip_id": "X"', trip(passenger_count=10)]
    return good + spike + bad + [good[0]]


def sinks_under(root):
    return Sinks(
        lake_path=f"{root}/lake",
        quarantine_path=f"{root}/quarantine",
        metrics_path=f"{root}/metrics",
        topics=FileTopics(root=f"{root}/topics"),
    )


def test_batch_handler_routes_every_message(spark, scratch):
    model = small_model(spark)
    env = envelopes(spark, payloads())
    sinks = sinks_under(scratch)
    m = handle_batch(spark, env, 5, model, sinks)
    assert m["total"] == len(payloads())
    assert m["rejected"] == 5
    assert m["anomalies"] + m["normals"] + m["rejected"] == m["total"]
    assert spark.read.parquet(sinks.metrics_path).first().rate_pct == m["rate_pct"]
    lake_rows = read_detection_lake(spark, sinks.lake_path)
    stored = lake_rows.count()
    batch = scored_messages(spark, env, model)
    cols = [c for c in SCORED_COLUMNS]
    assert sorted(lake_rows.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert sinks.topics.read(spark, ANOMALY_TOPIC).count() == m["anomalies"]
    assert sinks.topics.read(spark, NORMAL_TOPIC).count() == m["normals"]
    quarantined = spark.read.parquet(sinks.quarantine_path)
    assert quarantined.count() == 5
    assert quarantined.filter(F.col("msg_value").isNull()).count() == 1
    flagged = sinks.topics.read(spark, ANOMALY_TOPIC).collect()
    assert "SPIKE" in {r.msg_key for r in flagged}
    for r in flagged:
        assert json.loads(r.msg_value)["is_anomaly"] is True

    # A replayed batch leaves the lake and quarantine as after one write.
    handle_batch(spark, env, 5, model, sinks)
    assert read_detection_lake(spark, sinks.lake_path).count() == stored
    assert spark.read.parquet(sinks.quarantine_path).count() == 5


def test_backfill_in_parts_equals_one_batch_and_replaces_itself(spark, scratch):
    model, env, sinks = small_model(spark), envelopes(spark, payloads()), sinks_under(scratch)
    expected = sorted(scored_messages(spark, env, model).select(*SCORED_COLUMNS).collect())
    for _ in range(2):
        run_backfill(spark, env, model, sinks, batch_offsets=7)
        rows = read_detection_lake(spark, sinks.lake_path)
        assert sorted(rows.select(*SCORED_COLUMNS).collect()) == expected
        assert spark.read.parquet(sinks.quarantine_path).count() == 5
    assert rows.select("batch_id").distinct().count() > 3
    run_backfill(spark, env.limit(0), model, sinks)


def test_empty_batch_writes_nothing(spark, scratch):
    import os

    model = small_model(spark)
    sinks = sinks_under(scratch)
    assert handle_batch(spark, envelopes(spark, ["x"]).limit(0), 0, model, sinks) is None
    assert not os.path.exists(sinks.lake_path) and not os.path.exists(sinks.metrics_path)


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    model = small_model(spark)
    env = envelopes(spark, payloads())
    landed = FileTopics(root=f"{scratch}/in", max_records_per_file=10)
    landed.land(env, INPUT_TOPIC, files=1)
    sinks = sinks_under(f"{scratch}/out")
    stream = landed.read_stream(spark, INPUT_TOPIC, max_files_per_trigger=1)
    q = start_detection(spark, stream, model, sinks, f"{scratch}/checkpoint", available_now=True)
    q.awaitTermination()
    lake_rows = read_detection_lake(spark, sinks.lake_path)
    stored = lake_rows.count()
    metrics = spark.read.parquet(sinks.metrics_path)
    assert metrics.count() >= 4
    assert metrics.agg(F.max("total")).first()[0] <= 10
    assert metrics.agg(F.sum("total")).first()[0] == len(payloads())
    expected = scored_messages(spark, env, model).select(*SCORED_COLUMNS)
    assert sorted(lake_rows.select(*SCORED_COLUMNS).collect()) == sorted(expected.collect())

    # Restarting from the same checkpoint finds nothing new.
    q2 = start_detection(
        spark, landed.read_stream(spark, INPUT_TOPIC, max_files_per_trigger=1), model, sinks, f"{scratch}/checkpoint", available_now=True
    )
    q2.awaitTermination()
    assert read_detection_lake(spark, sinks.lake_path).count() == stored


class FailingTopics(FileTopics):
    """A file transport whose first write fails, as a broker outage between sinks would."""

    failed = False

    def write(self, messages, topic, *args):
        if not FailingTopics.failed:
            FailingTopics.failed = True
            raise RuntimeError("topic unavailable")
        super().write(messages, topic, *args)


def test_failure_between_sinks_then_replay_leaves_no_duplicates(spark, scratch):
    import pytest

    model = small_model(spark)
    env = envelopes(spark, payloads())
    sinks = sinks_under(scratch)
    sinks.topics = FailingTopics(root=f"{scratch}/topics")
    with pytest.raises(RuntimeError):
        handle_batch(spark, env, 2, model, sinks)
    written = read_detection_lake(spark, sinks.lake_path).count()
    assert written > 0
    m = handle_batch(spark, env, 2, model, sinks)
    assert read_detection_lake(spark, sinks.lake_path).count() == written
    assert sinks.topics.read(spark, ANOMALY_TOPIC).count() == m["anomalies"]
    assert sinks.topics.read(spark, NORMAL_TOPIC).count() == m["normals"]
    assert spark.read.parquet(sinks.metrics_path).count() == 1


def test_a_small_batch_leaves_one_file_in_each_sink(spark, scratch):
    import glob

    sinks = sinks_under(scratch)
    handle_batch(spark, envelopes(spark, payloads()).repartition(4), 3, small_model(spark), sinks)
    for folder in (sinks.quarantine_path, f"{scratch}/topics/{ANOMALY_TOPIC}", f"{scratch}/topics/{NORMAL_TOPIC}"):
        assert len(glob.glob(f"{folder}/**/*.parquet", recursive=True)) == 1
    assert len(glob.glob(f"{sinks.lake_path}/**/*.parquet", recursive=True)) == 1  # all trips are paid by card


def test_only_rejected_messages_keep_their_text_in_the_cache(spark, scratch, monkeypatch):
    from ridewatch.streaming import detect

    count, kept = detect.batch_metrics, []

    def look(classified, *args):
        kept.extend(classified.select("is_valid", F.col("msg_value").isNotNull()).collect())
        return count(classified, *args)

    monkeypatch.setattr(detect, "batch_metrics", look)
    handle_batch(spark, envelopes(spark, payloads()), 2, small_model(spark), sinks_under(scratch))
    # One rejected message came without any text.
    assert {tuple(r) for r in kept} == {(True, False), (False, True), (False, False)}


def test_steps_at_once_all_end_before_an_error_is_raised(spark):
    import pytest

    from ridewatch.session import at_once

    done = []

    def fail():
        raise OSError("topic unavailable")

    with pytest.raises(OSError):
        at_once([fail, lambda: done.append(spark.range(3).count())])
    assert done == [3]
