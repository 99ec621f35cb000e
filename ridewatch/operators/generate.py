"""Seeded trip datasets: ordinary trips, injected outlier patterns, fare spikes, training mixes.

Every random draw is a hash of (seed, row key, draw name) computed in the JVM
(``xxhash64``), so values depend only on the seed and the row, never on
partitioning or task retries, and generation scales with ``spark.range``.
Amounts are drawn in whole cents and coordinates in micro-degrees, so every
value has exactly the stated number of decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewatch.functions.features import TRIP_FEATURES, add_trip_features, feature_vector
from ridewatch.functions.records import TRIP_FIELDS

TRAINING = "training"
FEED = "feed"

# Outlier pattern names, in the order they are drawn.
PATTERNS = ["high_fare_low_dist", "low_fare_high_dist", "long_duration"]
NORMAL = "normal"

# Ranges per pattern: distance (miles), fare (USD), minutes; all inclusive.
PATTERN_RANGES = {
    "high_fare_low_dist": {"distance": (0.10, 0.50), "fare": (200.00, 500.00), "minutes": (5, 15)},
    "low_fare_high_dist": {"distance": (40.00, 80.00), "fare": (1.00, 5.00), "minutes": (10, 20)},
    "long_duration": {"distance": (1.00, 3.00), "fare": (10.00, 25.00), "minutes": (180, 360)},
}

# Ordinary-trip profiles: distance, per-mile rate, minutes, tip share (percent of fare).
PROFILES = {
    TRAINING: {"distance": (0.50, 20.00), "rate": (2.00, 4.00), "minutes": (5, 60), "tip_pct": (0, 25)},
    FEED: {"distance": (0.30, 25.00), "rate": (2.00, 4.50), "minutes": (5, 90), "tip_pct": (0, 30)},
}
BASE_FARE = 2.50
TRAINING_START = dt.datetime(2024, 1, 1)
TRAINING_DAYS = 365
FEED_LOOKBACK_MINUTES = 30
LATITUDE = (40.68, 40.85)
LONGITUDE = (-74.02, -73.93)
PAYMENT_TYPES = ["cash", "card"]
VENDORS = ["CMT", "VTS", "DDS"]
SPIKE_PROBABILITY = 0.05
SPIKE_FARE = (200.00, 600.00)
SPIKE_DISTANCE = (0.10, 0.40)
SPIKE_TIP_PCT = (0, 30)
PATTERN_TIP_PCT = (0, 25)

_TWO53 = 2**53


def uniform(seed: int, key: Column, name: str) -> Column:
    """A uniform double in [0, 1) from (seed, key, name)."""
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(name))
    return F.pmod(h, F.lit(_TWO53)).cast("double") / F.lit(float(_TWO53))


def uniform_int(seed: int, key: Column, name: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi] inclusive."""
    return (F.lit(int(lo)) + F.floor(uniform(seed, key, name) * F.lit(int(hi) - int(lo) + 1))).cast("long")


def uniform_fixed(seed: int, key: Column, name: str, lo: float, hi: float, places: int = 2) -> Column:
    """A uniform value in [lo, hi] with exactly ``places`` decimals (drawn in whole units)."""
    scale = 10**places
    units = uniform_int(seed, key, name, round(lo * scale), round(hi * scale))
    return units.cast("double") / F.lit(float(scale))


def uniform_between(seed: int, key: Column, name: str, lo: float, hi: float) -> Column:
    """A continuous uniform value in [lo, hi)."""
    return F.lit(float(lo)) + uniform(seed, key, name) * F.lit(float(hi) - float(lo))


def tip_cents(seed: int, key: Column, name: str, fare_cents: Column, max_percent: float) -> Column:
    """Whole cents of a tip that is a uniform share (0 to ``max_percent`` %) of the fare."""
    return F.floor(fare_cents * uniform_between(seed, key, name, 0.0, max_percent / 100.0))


def scramble(row: Column, seed: int) -> tuple[Column, Column]:
    """A bijection of non-negative row numbers to 64-bit values, as (high, low) 32-bit halves.

    Each half is mapped by an odd multiplier plus a seeded offset modulo 2^32,
    which is invertible, so different rows never share a value.
    """
    s = int(seed)
    lo = row.bitwiseAND(F.lit(0xFFFFFFFF))
    hi = F.shiftright(row, 32)
    lo_m = F.pmod(lo * F.lit(1597334677) + F.lit((s * 2654435761) % 2**32), F.lit(2**32))
    hi_m = F.pmod(hi * F.lit(1103515245) + F.lit((s * 40503 + 12345) % 2**32), F.lit(2**32))
    return hi_m, lo_m


def hex_id(row: Column, seed: int) -> Column:
    """16 upper-case hex digits, distinct for distinct rows under one seed."""
    hi, lo = scramble(row, seed)
    return F.concat(F.lpad(F.hex(hi), 8, "0"), F.lpad(F.hex(lo), 8, "0"))


def shuffle_key(row: Column, seed: int) -> Column:
    """A distinct signed 64-bit key per row that orders rows randomly."""
    hi, lo = scramble(row, seed)
    return (hi - F.lit(2**31)) * F.lit(2**32) + lo


def naive_utc(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive UTC datetime, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def generate_trips(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    profile: str = TRAINING,
    now: dt.datetime | None = None,
    first_row: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` ordinary trips with ``row_id`` first_row .. first_row + n - 1.

    Training: distance 0.5-20, fare = 2.50 + distance x (2-4), 5-60 minutes,
    tip 0-25 % of fare, pickup on a whole minute in the 365 days from
    2024-01-01. Feed: distance 0.3-25, rate 2-4.5, 5-90 minutes, tip 0-30 %,
    pickup 0-30 minutes before ``now``. Both: dropoff = pickup + minutes,
    total = fare + tip, 1-4 passengers, cash or card, vendor CMT, VTS or DDS,
    coordinates in the service area at 6 places. Ids are ``TXN-`` + 16 hex
    digits, distinct per (seed, row).
    """
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}")
    if profile == FEED and now is None:
        raise ValueError("the feed profile needs the current time")
    p = PROFILES[profile]
    rows = spark.range(int(first_row), int(first_row) + int(n), numPartitions=partitions)
    df = rows.withColumnRenamed("id", "row_id")
    key = F.col("row_id")
    dist_c = uniform_int(seed, key, "distance", round(p["distance"][0] * 100), round(p["distance"][1] * 100))
    rate = uniform_between(seed, key, "rate", *p["rate"])
    minutes = uniform_int(seed, key, "minutes", *p["minutes"])
    fare_c = F.lit(round(BASE_FARE * 100)) + F.floor(dist_c * rate)
    tip_c = tip_cents(seed, key, "tip_share", fare_c, p["tip_pct"][1])
    if profile == TRAINING:
        minute_of_year = uniform_int(seed, key, "pickup", 0, TRAINING_DAYS * 24 * 60 - 1)
        pickup = F.timestamp_add("MINUTE", minute_of_year, naive_utc(TRAINING_START))
    else:
        back = uniform_int(seed, key, "pickup", 0, FEED_LOOKBACK_MINUTES * 60)
        pickup = F.timestamp_add("SECOND", -back, naive_utc(now))
    df = (
        df.withColumn("trip_id", F.concat(F.lit("TXN-"), hex_id(key, seed)))
        .withColumn("_dist_c", dist_c)
        .withColumn("_fare_c", fare_c)
        .withColumn("_tip_c", tip_c)
        .withColumn("pickup_datetime", pickup)
        .withColumn("dropoff_datetime", F.timestamp_add("MINUTE", minutes, F.col("pickup_datetime")))
    )
    coord = {
        "pickup_longitude": LONGITUDE,
        "pickup_latitude": LATITUDE,
        "dropoff_longitude": LONGITUDE,
        "dropoff_latitude": LATITUDE,
    }
    for name, (lo, hi) in coord.items():
        df = df.withColumn(name, uniform_fixed(seed, key, name, lo, hi, places=6))
    df = (
        df.withColumn("passenger_count", uniform_int(seed, key, "passengers", 1, 4).cast("int"))
        .withColumn("trip_distance", F.col("_dist_c").cast("double") / 100)
        .withColumn("fare_amount", F.col("_fare_c").cast("double") / 100)
        .withColumn("tip_amount", F.col("_tip_c").cast("double") / 100)
        .withColumn("total_amount", (F.col("_fare_c") + F.col("_tip_c")).cast("double") / 100)
        .withColumn(
            "payment_type",
            F.element_at(F.array(*[F.lit(v) for v in PAYMENT_TYPES]), uniform_int(seed, key, "payment", 1, len(PAYMENT_TYPES)).cast("int")),
        )
        .withColumn(
            "vendor_id",
            F.element_at(F.array(*[F.lit(v) for v in VENDORS]), uniform_int(seed, key, "vendor", 1, len(VENDORS)).cast("int")),
        )
    )
    return df.select("row_id", *TRIP_FIELDS)


def inject_patterns(
    df: DataFrame,
    seed: int,
    chosen: Column,
    key: Column | None = None,
    label_col: str = "injected",
) -> DataFrame:
    """Turn chosen trips into one of three outlier patterns, each about equally likely.

    Patterns: high_fare_low_dist (distance 0.1-0.5, fare 200-500, 5-15 min),
    low_fare_high_dist (40-80, 1-5, 10-20 min), long_duration (1-3, 10-25,
    180-360 min). Dropoff = pickup + minutes, tip = new fare x 0-25 %, total
    = fare + tip; other fields unchanged. ``label_col`` holds the pattern name
    for chosen rows and null otherwise. Draws hash ``key`` (default trip_id),
    so identical rows get identical patterns.
    """
    k = key if key is not None else F.col("trip_id")
    pick = uniform_int(seed, k, "pattern", 0, len(PATTERNS) - 1).cast("int")
    name = F.element_at(F.array(*[F.lit(p) for p in PATTERNS]), pick + 1)

    def by_pattern(field: str, places: int | None):
        expr = None
        for i, p in enumerate(PATTERNS):
            lo, hi = PATTERN_RANGES[p][field]
            draw = (
                uniform_fixed(seed, k, f"{p}_{field}", lo, hi, places)
                if places is not None
                else uniform_int(seed, k, f"{p}_{field}", lo, hi)
            )
            expr = F.when(pick == i, draw) if expr is None else expr.when(pick == i, draw)
        return expr

    fare_c = F.round(by_pattern("fare", 2) * 100).cast("long")
    tip_c = tip_cents(seed, k, "pattern_tip_share", fare_c, PATTERN_TIP_PCT[1])
    out = (
        df.withColumn("_chosen", F.coalesce(chosen, F.lit(False)))
        .withColumn("_fare_c", fare_c)
        .withColumn("_tip_c", tip_c)
    )
    updates = {
        "trip_distance": by_pattern("distance", 2),
        "fare_amount": F.col("_fare_c").cast("double") / 100,
        "tip_amount": F.col("_tip_c").cast("double") / 100,
        "total_amount": (F.col("_fare_c") + F.col("_tip_c")).cast("double") / 100,
        "dropoff_datetime": F.timestamp_add("MINUTE", by_pattern("minutes", None), F.col("pickup_datetime")),
    }
    for col, value in updates.items():
        out = out.withColumn(col, F.when(F.col("_chosen"), value).otherwise(F.col(col)))
    out = out.withColumn(label_col, F.when(F.col("_chosen"), name))
    return out.drop("_chosen", "_fare_c", "_tip_c")


def inject_fare_spikes(
    df: DataFrame, seed: int, probability: float = SPIKE_PROBABILITY, key: Column | None = None
) -> DataFrame:
    """Give about ``probability`` of trips an extreme fare over a very short distance.

    The decision and draws hash (seed, trip_id), so repeated rows share them
    and a stream gets the same spikes as a table. Spiked rows: fare 200-600,
    distance 0.1-0.4, tip = fare x 0-30 %, total = fare + tip; ``spiked`` marks them.
    """
    k = key if key is not None else F.col("trip_id")
    spiked = uniform(seed, k, "spike") < F.lit(float(probability))
    fare_c = F.round(uniform_fixed(seed, k, "spike_fare", *SPIKE_FARE) * 100).cast("long")
    tip_c = tip_cents(seed, k, "spike_tip_share", fare_c, SPIKE_TIP_PCT[1])
    out = df.withColumn("spiked", spiked).withColumn("_fare_c", fare_c).withColumn("_tip_c", tip_c)
    updates = {
        "trip_distance": uniform_fixed(seed, k, "spike_distance", *SPIKE_DISTANCE),
        "fare_amount": F.col("_fare_c").cast("double") / 100,
        "tip_amount": F.col("_tip_c").cast("double") / 100,
        "total_amount": (F.col("_fare_c") + F.col("_tip_c")).cast("double") / 100,
    }
    for col, value in updates.items():
        out = out.withColumn(col, F.when(F.col("spiked"), value).otherwise(F.col(col)))
    return out.drop("_fare_c", "_tip_c")


def training_mix(spark: SparkSession, n_normal: int = 5000, n_anomaly: int = 250, seed: int = 42) -> DataFrame:
    """Exactly ``n_normal`` ordinary and ``n_anomaly`` injected trips, labelled, with features.

    Rows 0 .. n_normal - 1 are ordinary training trips (label ``normal``);
    the next ``n_anomaly`` rows get an outlier pattern (label = pattern name).
    ``shuffle_key`` is a distinct seeded key that orders rows randomly.
    """
    normal = generate_trips(spark, n_normal, seed, TRAINING).withColumn("label", F.lit(NORMAL))
    outliers = inject_patterns(
        generate_trips(spark, n_anomaly, seed, TRAINING, first_row=n_normal),
        seed,
        F.lit(True),
        key=F.col("row_id"),
        label_col="label",
    )
    mixed = normal.unionByName(outliers)
    return add_trip_features(mixed).select(
        "row_id",
        shuffle_key(F.col("row_id"), seed + 1).alias("shuffle_key"),
        "label",
        *TRIP_FIELDS,
        *[c for c in TRIP_FEATURES if c not in TRIP_FIELDS],
        feature_vector(TRIP_FEATURES).alias("features"),
    )


def draw_exactly(rows: DataFrame, count: int, seed: int, key: str) -> DataFrame:
    """Exactly ``count`` rows at random (all, if there are fewer), by a seeded hash of a unique key.

    Rows are counted in 65,536 hash ranges. Whole ranges are taken up to the
    wanted count; only the last one, a small share of the table, is sorted.
    """
    drawn = F.xxhash64(F.lit(int(seed)), F.lit("draw"), F.col(key))
    span = F.shiftrightunsigned(drawn, 48)
    taken = 0
    for r in rows.groupBy(span.alias("span")).count().orderBy("span").collect():
        if taken + r["count"] > count:
            rest = rows.where(span == r["span"]).orderBy(drawn, key).limit(count - taken)
            return rows.where(span < r["span"]).unionByName(rest)
        taken += r["count"]
    return rows


def random_order(df: DataFrame, seed: int, keys: list[str], name: str = "shuffle_key") -> DataFrame:
    """Add a distinct 64-bit key that puts the rows in random order, whatever their partitioning.

    ``keys`` identify a row. The upper 48 bits are hashed; rows that share them are numbered.
    """
    hashed = F.xxhash64(F.lit(int(seed)), F.lit("order"), *keys)
    equals = Window.partitionBy("_high").orderBy(*keys)
    return (
        df.withColumn("_high", F.shiftright(hashed, 16))
        .withColumn(name, F.shiftleft("_high", 16) + F.row_number().over(equals) - 1)
        .drop("_high")
    )


def history_mix(trips: DataFrame, seed: int = 42, normals_per_outlier: int = 20) -> DataFrame:
    """A labelled training set from reviewed trips: the normal ones and, for every twenty, one made an outlier.

    ``trips`` has one row per trip id with a ``label``. Each outlier is made from
    another normal trip, which also stays as it was.
    """
    normal = trips.where(F.col("label") == NORMAL).select(*TRIP_FIELDS, "label")
    chosen = draw_exactly(normal, normal.count() // normals_per_outlier, seed, "trip_id")
    outliers = inject_patterns(chosen, seed, F.lit(True), label_col="label")
    mixed = add_trip_features(normal.unionByName(outliers))
    mixed = mixed.select("trip_id", "label", feature_vector(TRIP_FEATURES).alias("features"))
    return random_order(mixed, seed, ["trip_id", "label"])
