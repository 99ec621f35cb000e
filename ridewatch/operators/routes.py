"""What trips between two areas usually cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.records import is_finite

#: Areas a degree; 50 make one about two kilometres wide.
AREAS = 50
ENDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def _area(degrees: str) -> Column:
    """The number of the strip that holds a coordinate, as a double; values too large for strips stand for themselves."""
    scaled = F.col(degrees) * F.lit(float(AREAS))
    return F.when(F.abs(scaled) < 1e15, F.floor(scaled).cast("double")).otherwise(scaled)


def with_route(trips: DataFrame) -> DataFrame:
    """``trips`` with the array ``route``: the areas they start and end in, so the way back is another route."""
    return trips.withColumn("route", F.array(*(_area(c) for c in ENDS)))


def usual_fares(trips: DataFrame) -> DataFrame:
    """``(route, reviewed_trips, usual_fare)``: number and median fare of trips with finite coordinates and fare.

    Fares have two decimals, so that a busy route holds few different ones.
    """
    finite = F.lit(True)
    for c in (*ENDS, "fare_amount"):
        finite = finite & F.coalesce(is_finite(F.col(c)), F.lit(False))
    fares = with_route(trips.where(finite)).groupBy("route")
    return fares.agg(F.count("*").alias("reviewed_trips"), F.median("fare_amount").alias("usual_fare"))


def compare_fares(trips: DataFrame, usual: DataFrame) -> DataFrame:
    """``trips`` with what their route usually costs and how their fare compares; without such trips, 0 and nulls."""
    found = with_route(trips).join(usual, "route", "left").drop("route")
    return found.withColumns(
        {
            "reviewed_trips": F.coalesce("reviewed_trips", F.lit(0)),
            "ratio": F.when(F.col("usual_fare") != 0, F.col("fare_amount") / F.col("usual_fare")),
        }
    )
