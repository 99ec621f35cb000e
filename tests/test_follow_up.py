"""Jobs around the detection stream: replayed quarantine, live feed, hourly counts."""

import json

import pytest
from helpers import envelopes, trip
from pyspark.sql import functions as F
from test_streaming import sinks_under, small_model

from ridewatch.functions.records import TRIP_FIELDS, TRIP_SCHEMA, typed_trips
from ridewatch.operators.generate import inject_fare_spikes
from ridewatch.sources.topic import FileTopics
from ridewatch.streaming.dashboard import read_dashboard, start_dashboard
from ridewatch.streaming.detect import ANOMALY_TOPIC, INPUT_TOPIC, NORMAL_TOPIC, handle_batch, read_detection_lake
from ridewatch.streaming.feed import start_feed


@pytest.fixture(scope="module")
def model(spark):
    return small_model(spark)


def test_feed_publishes_every_trip_and_resumes(spark, scratch):
    rows = [json.dumps(trip(trip_id=f"T{i}")) for i in range(200)]
    trips = typed_trips(envelopes(spark, rows + rows[:5])).select(*TRIP_FIELDS)
    topics = FileTopics(root=f"{scratch}/topics")
    for part in (trips.limit(120), trips.subtract(trips.limit(120))):
        part.write.mode("append").parquet(f"{scratch}/trips")
        stream = spark.readStream.schema(TRIP_SCHEMA).parquet(f"{scratch}/trips")
        start_feed(stream, topics, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    sent = topics.read(spark, INPUT_TOPIC)
    back = typed_trips(sent).select(*TRIP_FIELDS)
    expected = inject_fare_spikes(spark.read.schema(TRIP_SCHEMA).parquet(f"{scratch}/trips"), 42)
    assert sorted(back.collect()) == sorted(expected.select(*TRIP_FIELDS).collect())
    assert 0 < expected.where("spiked").count() < 40
    assert set(json.loads(sent.first().msg_value)) <= set(TRIP_FIELDS)


def test_dashboard_counts_each_trip_once(spark, scratch, model):
    no_id = trip(vendor_id="VTS", pickup_datetime="2024-06-15T14:59:59.999999", dropoff_datetime="2024-06-15T15:10:00")
    del no_id["trip_id"]
    first = [trip(trip_id="A"), trip(trip_id="B"), no_id, no_id, trip(trip_id="A")]
    later = [trip(trip_id="B"), trip(trip_id="C"), no_id]
    sinks = sinks_under(scratch)
    for topic in (ANOMALY_TOPIC, NORMAL_TOPIC):
        sinks.topics.land(envelopes(spark, ["x"]).limit(0), topic)
    for batch, payloads in enumerate((first, later, later)):
        handle_batch(spark, envelopes(spark, payloads, partition=batch % 2), batch, model, sinks)
        streams = [sinks.topics.read_stream(spark, t) for t in (ANOMALY_TOPIC, NORMAL_TOPIC)]
        job = start_dashboard(streams[0].unionByName(streams[1]), f"{scratch}/counts", f"{scratch}/checkpoint", True)
        job.awaitTermination()
        got = {(r.hour.hour, r.vendor_id): r.trips for r in read_dashboard(spark, f"{scratch}/counts").collect()}
        assert got == {(14, "CMT"): 2 if batch == 0 else 3, (14, "VTS"): 1}
    lowest = read_detection_lake(spark, sinks.lake_path).agg(F.min("anomaly_score")).first()[0]
    assert read_dashboard(spark, f"{scratch}/counts").agg(F.min("lowest_score")).first()[0] == lowest
