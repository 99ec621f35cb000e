"""Builders of small test inputs."""

import json

# Base trip of the detector's unit tests: 20 minutes, $15 fare, 3.5 miles.
BASE_TRIP = {
    "trip_id": "TXN-0000BASE",
    "pickup_datetime": "2024-06-15T14:30:00",
    "dropoff_datetime": "2024-06-15T14:50:00",
    "fare_amount": 15.0,
    "trip_distance": 3.5,
    "passenger_count": 2,
    "tip_amount": 3.0,
    "total_amount": 18.0,
    "payment_type": "card",
    "vendor_id": "CMT",
    "pickup_longitude": -73.985,
    "pickup_latitude": 40.748,
    "dropoff_longitude": -73.961,
    "dropoff_latitude": 40.762,
}


def trip(**changes):
    t = dict(BASE_TRIP)
    for k, v in changes.items():
        if v is _DROP:
            t.pop(k, None)
        else:
            t[k] = v
    return t


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def envelopes(spark, payloads, partition=0):
    """Envelope rows from payload texts (or dicts, encoded as JSON); offsets 0, 1, 2, ..."""
    rows = []
    for i, p in enumerate(payloads):
        value = json.dumps(p) if isinstance(p, dict) else p
        rows.append(("rides.inbound", partition, i, None, None, value))
    return spark.createDataFrame(
        rows,
        "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key string, msg_value string",
    )
