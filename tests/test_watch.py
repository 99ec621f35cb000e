"""Outages, alert cases, rescored lakes, routes, cut-offs and detectors of single groups; all trips are made up for the tests."""

import datetime as dt
import json
import os
import random

import duckdb
import numpy as np
import pytest
from helpers import envelopes, trip
from pyspark.sql import functions as F
from test_tables import TABLES, same_rows

from ridewatch.functions.features import TRIP_FEATURES
from ridewatch.operators import forest as fo
from ridewatch.operators.groups import fit_group_forests, score_by_group
from ridewatch.operators.monitor import best_cutoffs
from ridewatch.operators.scoring import history_rows
from ridewatch.plans import queries as q
from ridewatch.plans import reference_sql, upkeep
from ridewatch.sources.topic import FileTopics
from ridewatch.streaming.cases import label_rule, read_cases, start_cases
from ridewatch.streaming.detect import ANOMALY_TOPIC, INPUT_TOPIC, NORMAL_TOPIC, Sinks, handle_batch, read_detection_lake
from ridewatch.streaming.outages import read_outages, start_outage_watch
from ridewatch.streaming.rescore import read_rescored, rescore_lake


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("job, sql", [("route_fare_check", reference_sql.ROUTE_FARE_CHECK), ("promote_model", reference_sql.PROMOTE_MODEL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference(spark, data_dir, folder, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
    mine = [tuple(r) for r in getattr(upkeep, job)(spark, f"{data_dir}/{folder}").collect()]
    none = [tuple("none" if v is None else v for v in r) for r in con.execute(sql).fetchall()]
    assert same_rows([tuple("none" if v is None else v for v in r) for r in mine], none)


def test_the_promoted_model_is_saved(spark, base):
    store = q.model_store(spark, base)
    before = {r.model_id: r.threshold for r in store.models().collect()}
    rows = upkeep.promote_model(spark, base, store).collect()
    (chosen,) = [r for r in rows if r.chosen]
    assert all(r.f1 >= r.old_f1 for r in rows)
    after = {r.model_id: r.threshold for r in store.models().collect()}
    assert after == before | {max(before) + 1: chosen.threshold}
    assert store.load().nodes.equals(store.load(chosen.model_id).nodes)


def test_cutoffs_at_the_ends(spark):
    rows = [(1, -0.9, True), (1, -0.8, True), (2, -0.9, False), (2, -0.5, True), (2, -0.5, True), (3, -0.4, False)]
    found = best_cutoffs(spark.createDataFrame(rows, "model_id int, anomaly_score double, is_outlier boolean"), "model_id")
    assert {r.model_id: (r.threshold, r.f1) for r in found.collect()} == {1: (0.0, 1.0), 2: (0.0, 0.8), 3: (None, None)}


def test_a_vendor_gets_the_forest_of_its_own_trips(spark, base):
    history = history_rows(q.reviewed_trips(spark, base)).select("trip_id", "vendor_id", *TRIP_FEATURES)
    halves = history.withColumn("half", F.when(F.xxhash64("trip_id") % 2 == 0, "a").otherwise("b")).cache()
    nodes = fit_group_forests(halves, "half", ["trip_id"], TRIP_FEATURES).cache()
    scores = score_by_group(halves, nodes, "half", ["trip_id"], TRIP_FEATURES).cache()
    assert scores.count() == halves.count()
    for half in "ab":
        rows = halves.where(F.col("half") == half)
        alone = fo.fit_forest(spark, rows, TRIP_FEATURES, key_cols=["trip_id"], contamination=None)
        mine = {r.trip_id: r.s for r in rows.select("trip_id", alone.score_column(spark).alias("s")).collect()}
        assert {r.trip_id: r.anomaly_score for r in scores.where(F.col("half") == half).collect()} == mine


def test_vendor_detectors_flag_extreme_fares(spark, base, scratch):
    found = upkeep.vendor_detectors(spark, base, f"{scratch}/detectors", least_rows=60).cache()
    trips = q.score_trips(spark, base).select("kafka_partition", "kafka_offset", "vendor_id", "fare_amount", "trip_distance")
    both = found.join(trips, ["kafka_partition", "kafka_offset"]).cache()
    assert both.count() == found.count() == trips.count()
    assert both.where("detector is not null and detector <> vendor_id").count() == 0
    assert {r.detector for r in found.select("detector").distinct().collect()} >= {None, "QRV"}
    extreme = both.where("fare_amount >= 180 and trip_distance between 0.05 and 0.5")
    assert extreme.where("is_anomaly").count() >= 0.9 * extreme.count()
    assert found.where("is_anomaly").count() <= 0.1 * found.count()
    assert spark.read.parquet(f"{scratch}/detectors/nodes").select("name").distinct().count() > 1


def test_outages_in_any_order(spark, scratch):
    start, draw = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), random.Random(2)
    sent = [("abc", 0), (" ABC ", 60), ("abc", 121), ("abc", 121), ("Z", 30), ("Z", 700), (None, 900), ("late", 850), ("abc", 840)]
    rows = [(start + dt.timedelta(minutes=m), json.dumps(trip(vendor_id=v))) for v, m in sent]
    draw.shuffle(rows)
    topics = FileTopics(root=scratch)
    for i, part in enumerate([rows[:4], rows[4:]]):
        made = envelopes(spark, [v for _, v in part], partition=i).drop("broker_ts")
        times = spark.createDataFrame([(n, t) for n, (t, _) in enumerate(part)], "kafka_offset long, broker_ts timestamp")
        topics.land(made.join(times, "kafka_offset").coalesce(1), INPUT_TOPIC)
    stream = topics.read_stream(spark, INPUT_TOPIC, max_files_per_trigger=1)
    start_outage_watch(stream, f"{scratch}/spans", f"{scratch}/checkpoint", available_now=True).awaitTermination()

    def minute(t):
        return None if t is None else (t.astimezone(dt.timezone.utc) - start).total_seconds() / 60

    found = {(r.vendor, minute(r.silent_from), minute(r.silent_to), r.minutes) for r in read_outages(spark, f"{scratch}/spans").collect()}
    assert found == {("ABC", 60, 121, 61), ("ABC", 121, 840, 719), ("Z", 30, 700, 670), ("Z", 700, None, 200)}


def sinks_with_trips(spark, base, scratch):
    sinks = Sinks(f"{scratch}/lake", f"{scratch}/quarantine", f"{scratch}/metrics", FileTopics(root=f"{scratch}/topics"))
    messages = q.messages(spark, base)
    for batch in range(2):
        handle_batch(spark, messages.where(F.col("kafka_offset") % 2 == batch), batch, q.saved_model(spark, base), sinks)
    return sinks


def test_rescoring_twice_changes_nothing_more(spark, base, scratch):
    sinks, model = sinks_with_trips(spark, base, scratch), q.saved_model(spark, base, 2)
    before = {r[:2]: r for r in read_detection_lake(spark, sinks.lake_path).collect()}
    sent = [sinks.topics.read(spark, t).count() for t in (ANOMALY_TOPIC, NORMAL_TOPIC)]
    rescore_lake(spark, sinks, model)
    after = {r[:2]: r for r in read_detection_lake(spark, sinks.lake_path).collect()}
    scores = {r[:2]: (r.anomaly_score, r.is_anomaly) for r in q.score_trips(spark, base, 2).collect()}
    assert after.keys() == before.keys()
    for key, row in after.items():
        assert (row.anomaly_score, row.is_anomaly) == scores[key]
        assert row[:17] == before[key][:17] and row.batch_id == before[key].batch_id
    changed = [r for k, r in after.items() if r.is_anomaly != before[k].is_anomaly]
    now = [sinks.topics.read(spark, t).count() for t in (ANOMALY_TOPIC, NORMAL_TOPIC)]
    assert now == [sent[0] + sum(r.is_anomaly for r in changed), sent[1] + sum(not r.is_anomaly for r in changed)]
    assert read_rescored(spark, sinks).where("sent_to is not null").count() == len(changed) > 0
    rescore_lake(spark, sinks, model)
    assert {r[:2]: r for r in read_detection_lake(spark, sinks.lake_path).collect()} == after
    assert [sinks.topics.read(spark, t).count() for t in (ANOMALY_TOPIC, NORMAL_TOPIC)] == now


def test_cases_count_each_alert_once(spark, base, scratch):
    sinks = sinks_with_trips(spark, base, scratch)
    alerts = sinks.topics.read(spark, ANOMALY_TOPIC).cache()
    alerts.count()
    sinks.topics.write(alerts.select("msg_key", "msg_value"), ANOMALY_TOPIC)  # every alert sent twice
    likely = label_rule(history_rows(q.reviewed_trips(spark, base)))
    stream = sinks.topics.read_stream(spark, ANOMALY_TOPIC, max_files_per_trigger=3)
    start_cases(stream, likely, f"{scratch}/cases", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    cases = {r.trip_id: r for r in read_cases(spark, f"{scratch}/cases").collect()}
    flagged = {}
    for r in q.filter_anomalies(spark, base).collect():
        flagged.setdefault(r.trip_id, []).append(r)
    assert cases.keys() == flagged.keys()
    for trip_id, rows in flagged.items():
        first, case = min(rows, key=lambda r: r[:2]), cases[trip_id]
        assert case.alerts == len(rows)
        assert (case[:2], case.fare_amount, case.anomaly_score) == (first[:2], first.fare_amount, first.anomaly_score)
        assert abs(case.duration_seconds - first.duration_seconds) < 1e-9


def test_likely_labels(spark, base):
    rng, n = np.random.default_rng(1), 400
    ranges = {
        "high_fare_low_dist": ((180, 650), (0.05, 0.5), (5, 60)),
        "low_fare_high_dist": ((1, 6), (35, 90), (30, 150)),
        "long_duration": ((20, 120), (0.8, 4), (180, 480)),
        "normal": ((20, 120), (5, 30), (10, 120)),
    }
    rows = []
    for label, (fare, miles, minutes) in ranges.items():
        for f, d, m in zip(rng.uniform(*fare, n), rng.uniform(*miles, n), rng.uniform(*minutes, n)):
            rows.append((label, float(f), float(d), float(m * 60), 2, 0.0, float(f / d), float(f / m)))
    trips = spark.createDataFrame(rows, "expected string, " + ", ".join(f"{f} double" if f != "passenger_count" else f"{f} int" for f in TRIP_FEATURES))
    rule = label_rule(history_rows(q.reviewed_trips(spark, base)))
    right = {r.expected: r.right / n for r in trips.groupBy("expected").agg(F.count_if(rule == F.col("expected")).alias("right")).collect()}
    assert min(right.values()) >= 0.9, right
    assert trips.select(label_rule(trips.withColumn("label", F.lit(None).cast("string"))).alias("l")).where("l is not null").count() == 0
