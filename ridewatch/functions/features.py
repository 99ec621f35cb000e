"""Trip features as column expressions: duration, fare rates and the model vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven model features, in the fixed order the detector uses.
TRIP_FEATURES = [
    "fare_amount",
    "trip_distance",
    "duration_seconds",
    "passenger_count",
    "tip_amount",
    "fare_per_mile",
    "fare_per_minute",
]

# Divisors are floored at this value (miles, minutes).
MIN_DIVISOR = 0.01


def trip_duration(pickup: Column, dropoff: Column) -> Column:
    """Signed seconds from pickup to dropoff, microseconds kept as a fraction."""
    return F.timestamp_diff("MICROSECOND", pickup, dropoff) / F.lit(1e6)


def fare_per_mile(fare: Column, distance: Column) -> Column:
    """Fare over distance, the distance floored at 0.01 miles."""
    return fare / F.greatest(distance, F.lit(MIN_DIVISOR))


def fare_per_minute(fare: Column, duration_seconds: Column) -> Column:
    """Fare over minutes, the minutes floored at 0.01 (so zero or negative gives 100 x fare)."""
    return fare / F.greatest(duration_seconds / F.lit(60.0), F.lit(MIN_DIVISOR))


def add_trip_features(df: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, ``fare_per_mile`` and ``fare_per_minute`` to typed trips."""
    return (
        df.withColumn("duration_seconds", trip_duration(F.col("pickup_datetime"), F.col("dropoff_datetime")))
        .withColumn("fare_per_mile", fare_per_mile(F.col("fare_amount"), F.col("trip_distance")))
        .withColumn("fare_per_minute", fare_per_minute(F.col("fare_amount"), F.col("duration_seconds")))
    )


def feature_columns(names: list[str] | None = None) -> list[Column]:
    """The feature columns as doubles, in model order."""
    return [F.col(n).cast("double").alias(n) for n in (names or TRIP_FEATURES)]


def feature_vector(names: list[str] | None = None) -> Column:
    """The features as one ``array<double>``, in model order (no scaling)."""
    return F.array(*feature_columns(names))


def all_finite(names: list[str] | None = None) -> Column:
    """True when every feature is non-null and finite."""
    cond = F.lit(True)
    for c in feature_columns(names):
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return cond


def finite_vector(name: str, width: int) -> Column:
    """True when the array column has ``width`` elements, all non-null and finite."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce((F.size(name) == width) & finite, F.lit(False))
