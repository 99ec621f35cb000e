import datetime as dt

from pyspark.sql import functions as F

from ridewatch.operators import generate as gen


def test_training_profile_ranges(spark):
    df = gen.generate_trips(spark, 3000, seed=7)
    rows = df.collect()
    assert len(rows) == 3000 and len({r.trip_id for r in rows}) == 3000
    for r in rows:
        assert r.trip_id.startswith("TXN-") and len(r.trip_id) == 20
        assert 0.5 <= r.trip_distance <= 20
        assert 2.5 + 2 * r.trip_distance - 0.011 <= r.fare_amount <= 2.5 + 4 * r.trip_distance + 0.001
        minutes = (r.dropoff_datetime - r.pickup_datetime).total_seconds() / 60
        assert 5 <= minutes <= 60 and minutes == int(minutes)
        assert 0 <= r.tip_amount <= 0.25 * r.fare_amount + 1e-9
        assert abs(r.total_amount - (r.fare_amount + r.tip_amount)) < 1e-9
        assert 1 <= r.passenger_count <= 4
        assert r.payment_type in ("cash", "card") and r.vendor_id in ("CMT", "VTS", "DDS")
        assert 40.68 <= r.pickup_latitude <= 40.85 and -74.02 <= r.pickup_longitude <= -73.93
        assert dt.datetime(2024, 1, 1) <= r.pickup_datetime < dt.datetime(2024, 12, 31)
        assert r.pickup_datetime.second == 0


def test_feed_profile_and_partition_independence(spark):
    now = dt.datetime(2025, 3, 10, 12, 0)
    a = gen.generate_trips(spark, 500, seed=3, profile=gen.FEED, now=now, partitions=1)
    b = gen.generate_trips(spark, 500, seed=3, profile=gen.FEED, now=now, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    for r in a.collect():
        assert now - dt.timedelta(minutes=30) <= r.pickup_datetime <= now
        assert 0.3 <= r.trip_distance <= 25


def test_patterns_and_spikes(spark):
    base = gen.generate_trips(spark, 2000, seed=1)
    injected = gen.inject_patterns(base, 1, F.col("row_id") % 2 == 0, key=F.col("row_id")).collect()
    chosen = [r for r in injected if r.row_id % 2 == 0]
    assert all(r.injected in gen.PATTERNS for r in chosen)
    assert all(r.injected is None for r in injected if r.row_id % 2 == 1)
    shares = {p: sum(r.injected == p for r in chosen) / len(chosen) for p in gen.PATTERNS}
    assert all(0.25 < s < 0.42 for s in shares.values())
    for r in chosen:
        lo, hi = gen.PATTERN_RANGES[r.injected]["distance"]
        assert lo <= r.trip_distance <= hi
        minutes = (r.dropoff_datetime - r.pickup_datetime).total_seconds() / 60
        assert gen.PATTERN_RANGES[r.injected]["minutes"][0] <= minutes <= gen.PATTERN_RANGES[r.injected]["minutes"][1]
        assert abs(r.total_amount - (r.fare_amount + r.tip_amount)) < 1e-9

    spiked = gen.inject_fare_spikes(base, 9).collect()
    share = sum(r.spiked for r in spiked) / len(spiked)
    assert abs(share - 0.05) < 4 * (0.0475 / 2000) ** 0.5
    for r in spiked:
        if r.spiked:
            assert 200 <= r.fare_amount <= 600 and 0.1 <= r.trip_distance <= 0.4


def test_training_mix_counts_and_keys(spark):
    mix = gen.training_mix(spark, 500, 40, seed=42)
    rows = mix.collect()
    assert len(rows) == 540
    assert sum(r.label == "normal" for r in rows) == 500
    assert sum(r.label in gen.PATTERNS for r in rows) == 40
    assert len({r.shuffle_key for r in rows}) == 540
    assert all(len(r.features) == 7 for r in rows)
    again = gen.training_mix(spark, 500, 40, seed=42)
    assert sorted(again.collect()) == sorted(rows)


def test_fare_spikes_on_a_stream_equal_the_table(spark, scratch):
    trips = gen.generate_trips(spark, 400, seed=2).drop("row_id")
    trips.write.parquet(f"{scratch}/trips")
    stream = spark.readStream.schema(trips.schema).parquet(f"{scratch}/trips")
    q = (
        gen.inject_fare_spikes(stream, 9)
        .writeStream.format("memory")
        .queryName("spiked_trips")
        .trigger(availableNow=True)
        .option("checkpointLocation", f"{scratch}/checkpoint")
        .start()
    )
    q.awaitTermination()
    streamed = sorted(spark.sql("SELECT * FROM spiked_trips").collect())
    batch = sorted(gen.inject_fare_spikes(spark.read.parquet(f"{scratch}/trips"), 9).collect())
    assert streamed == batch and any(r.spiked for r in batch)
