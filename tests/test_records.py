import datetime as dt
import math

from helpers import DROP, envelopes, trip
from pyspark.sql import functions as F

from ridewatch.functions.features import add_trip_features
from ridewatch.functions.records import (
    assign_trip_ids,
    coerce_trips,
    decode_trips,
    normalize_amount,
    parse_iso_time,
    typed_trips,
)


def _typed(spark, payloads):
    rows = add_trip_features(typed_trips(envelopes(spark, payloads))).orderBy("kafka_offset").collect()
    return rows


def test_base_trip_is_valid_with_expected_features(spark):
    (r,) = _typed(spark, [trip()])
    assert r.is_valid and r.violations == []
    assert r.duration_seconds == 1200.0
    assert math.isclose(r.fare_per_mile, 15.0 / 3.5)
    assert math.isclose(r.fare_per_minute, 0.75)
    assert r.trip_id == "TXN-0000BASE" and not r.id_filled


def test_passenger_counts(spark):
    rows = _typed(spark, [trip(passenger_count=v) for v in (1, 9, 9.9, 0, 0.9, 10, None, 2.5)])
    assert [r.is_valid for r in rows] == [True, True, True, False, False, False, False, True]
    assert [r.passenger_count for r in rows[:3]] == [1, 9, 9]
    assert rows[7].passenger_count == 2
    assert rows[3].violations == ["passenger_count"]


def test_distance_and_tip_rules_after_rounding(spark):
    rows = _typed(spark, [trip(trip_distance=0), trip(trip_distance=-0.004), trip(tip_amount=-0.004), trip(trip_distance=-1)])
    assert [r.is_valid for r in rows] == [True, True, False, False]
    assert rows[0].fare_per_mile == 1500.0 and rows[1].fare_per_mile == 1500.0
    assert rows[1].trip_distance == 0.0 and math.copysign(1, rows[1].trip_distance) == 1.0
    assert rows[2].violations == ["tip_amount"]
    assert rows[3].violations == ["trip_distance"]


def test_amount_rounding_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(v,) for v in (2.675, 0.125, 1.005, 0.005, -0.004, None, float("nan"), float("inf"), 12.345)], "x double")
    got = [r.y for r in df.select(normalize_amount(F.col("x")).alias("y")).collect()]
    assert got[:5] == [2.67, 0.12, 1.0, 0.01, 0.0]
    assert math.copysign(1, got[4]) == 1.0
    assert got[5] is None and math.isnan(got[6]) and got[7] == float("inf")
    assert got[8] == round(12.345, 2)


def test_rounding_twice_equals_once(spark):
    values = [i / 1000 for i in range(-3000, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    once = df.select(normalize_amount(F.col("x")).alias("y"))
    twice = once.select(F.col("y"), normalize_amount(F.col("y")).alias("z"))
    assert all(r.y == r.z for r in twice.collect())
    assert all(r.y == round(v, 2) or abs(r.y - round(v, 2)) < 1e-12 for r, v in zip(once.collect(), values))


def test_negative_fare_is_valid_and_bad_fares_rejected(spark):
    rows = _typed(
        spark,
        [
            trip(fare_amount=-5),
            trip(fare_amount=None),
            trip(fare_amount=float("nan")),
            trip(fare_amount=float("inf")),
            trip(fare_amount="12.5"),
            trip(fare_amount=2.675),
        ],
    )
    assert [r.is_valid for r in rows] == [True, False, False, False, False, True]
    assert all(r.violations == ["fare_amount"] for r in rows[1:5])
    assert rows[5].fare_amount == 2.67


def test_quoted_number_keeps_other_fields_and_marks_decode(spark):
    decoded = decode_trips(envelopes(spark, [trip(fare_amount="12.5"), trip()])).orderBy("kafka_offset").collect()
    assert decoded[0].fare_amount is None and decoded[0].payload_ok and not decoded[0].decode_ok
    assert decoded[0].trip_distance == 3.5
    assert decoded[1].decode_ok


def test_times(spark):
    rows = _typed(
        spark,
        [
            trip(dropoff_datetime="2024-06-15T14:50:00.500000"),
            trip(dropoff_datetime="2024-06-15T16:50:00+02:00"),
            trip(dropoff_datetime="2024-06-15T14:30:00"),
            trip(dropoff_datetime="2024-06-15T14:20:00"),
            trip(pickup_datetime="junk"),
            trip(pickup_datetime="08:22"),
            trip(pickup_datetime="2024-06-15 14:30:00Z"),
        ],
    )
    assert rows[0].duration_seconds == 1200.5
    assert rows[1].duration_seconds == 1200.0
    assert rows[1].dropoff_datetime == dt.datetime(2024, 6, 15, 14, 50)
    assert rows[2].duration_seconds == 0.0 and rows[2].fare_per_minute == 1500.0
    assert rows[3].is_valid and rows[3].fare_per_minute == 1500.0
    assert not rows[4].is_valid and rows[4].violations == ["pickup_datetime"]
    assert not rows[5].is_valid
    assert rows[6].is_valid and rows[6].duration_seconds == 1200.0


def test_iso_parser_rejects_other_spellings(spark):
    texts = [
        "2025-02-30T10:00:00",
        " 2025-03-01T10:00:00",
        "2025-03-01T10:00:00 ",
        "1741000000",
        "",
        "2025-03-01T10:00",
        "2025-03-01T10:00:00.1234567",
        "2025-03-01T10:00:00.123Z",
        "2025-03-01T10:00:00-04:30",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_iso_time(F.col("s")).alias("t")).collect()]
    assert got[:7] == [None] * 7
    assert got[7] == dt.datetime(2025, 3, 1, 10, 0, 0, 123000)
    assert got[8] == dt.datetime(2025, 3, 1, 14, 30)


def test_missing_id_is_filled_and_distinct(spark):
    rows = _typed(spark, [trip(trip_id=DROP), trip(trip_id=None), trip(trip_id=" txn-lower ")])
    assert all(r.is_valid for r in rows)
    assert rows[0].id_filled and rows[1].id_filled and not rows[2].id_filled
    assert rows[0].trip_id != rows[1].trip_id
    for r in rows[:2]:
        assert r.trip_id.startswith("TXN-") and len(r.trip_id) >= 20
        assert all(c in "0123456789ABCDEF" for c in r.trip_id[4:])
    assert rows[2].trip_id == " txn-lower "


def test_payment_rules_and_extra_keys(spark):
    rows = _typed(
        spark,
        [trip(payment_type=DROP), trip(payment_type=""), trip(app_version="3.1", meta={"a": [1, 2]}, notes="x" * 5000)],
    )
    assert [r.is_valid for r in rows] == [False, True, True]
    assert rows[0].violations == ["payment_type"]
    assert rows[1].payment_type == ""


def test_undecodable_payloads_report_only_payload(spark):
    payloads = [None, "", '{"trip_id": "TXN-1", "fare', "[]", "42", '"ride"', "null"]
    rows = _typed(spark, payloads)
    assert all(not r.is_valid and r.violations == ["payload"] for r in rows)
    assert [r.msg_value for r in rows] == payloads
    assert all(r.trip_id is None for r in rows)


def test_empty_object_breaks_every_rule_but_not_payload(spark):
    (r,) = _typed(spark, ["{}"])
    assert "payload" not in r.violations and len(r.violations) == 13


def test_case_sensitive_keys_and_unicode(spark):
    payload = '{"Fare_amount": 9.0, "vendor_id": "caf\\u00e9", "payment_type": "card "}'
    decoded = decode_trips(envelopes(spark, [payload])).collect()[0]
    assert decoded.fare_amount is None
    assert decoded.vendor_id == "café"
    assert decoded.payment_type == "card "


def test_coerce_keeps_every_row(spark):
    payloads = [trip(), None, "{}", trip(passenger_count=float("nan"))]
    out = coerce_trips(assign_trip_ids(decode_trips(envelopes(spark, payloads)))).orderBy("kafka_offset").collect()
    assert len(out) == 4
    assert out[3].passenger_count is None


def test_same_trip_twice_gives_two_rows(spark):
    rows = _typed(spark, [trip(), trip()])
    assert len(rows) == 2 and all(r.is_valid for r in rows)


def test_single_trip_as_one_row_table(spark):
    from ridewatch.functions.features import TRIP_FEATURES
    from ridewatch.operators import generate as gen
    from ridewatch.operators.forest import fit_forest
    from ridewatch.operators.scoring import add_scores, result_records

    training = add_trip_features(gen.generate_trips(spark, 400, seed=5))
    model = fit_forest(spark, training, TRIP_FEATURES, key_cols=["row_id"], n_trees=20)
    one = add_trip_features(typed_trips(envelopes(spark, [trip()])).filter("is_valid"))
    (r,) = result_records(add_scores(spark, one, model)).collect()
    assert r.trip_id == "TXN-0000BASE" and len(r.features) == 7
    assert r.features[:5] == [15.0, 3.5, 1200.0, 2.0, 3.0]
    assert -1 <= r.anomaly_score < 0 and r.processed_at is not None


def test_quoted_non_finite_numbers_are_not_numbers(spark):
    # Payloads made up for this test: quoted special values and bare tokens.
    payloads = [
        '{"fare_amount": "NaN", "tip_amount": 1.0}',
        '{"fare_amount": NaN, "tip_amount": "Infinity"}',
        '{"fare_amount": -Infinity, "tip_amount": 2.0}',
    ]
    rows = decode_trips(envelopes(spark, payloads)).orderBy("kafka_offset").collect()
    assert rows[0].fare_amount is None and not rows[0].decode_ok and rows[0].tip_amount == 1.0
    assert math.isnan(rows[1].fare_amount) and rows[1].tip_amount is None and not rows[1].decode_ok
    assert rows[2].fare_amount == float("-inf") and rows[2].decode_ok


def test_results_do_not_depend_on_session_time_zone(spark):
    from ridewatch.operators import generate as gen

    texts = ["2025-03-09T01:30:00", "2025-03-09T02:30:00-05:00", "2025-11-02 01:30:00.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")

    def run():
        times = [r.t for r in df.select(parse_iso_time(F.col("s")).alias("t")).collect()]
        trips = sorted((r.row_id, r.pickup_datetime, r.dropoff_datetime) for r in gen.generate_trips(spark, 50, seed=4).collect())
        return times, trips

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert before[0][1] == dt.datetime(2025, 3, 9, 7, 30)


def test_non_string_tokens_in_string_fields(spark):
    # Payloads made up for this test.
    payloads = [
        '{"trip_id": 123, "vendor_id": true, "payment_type": "42", "pickup_datetime": {"a": 1}}',
        '{"trip_id": "123", "vendor_id": "true", "payment_type": "[x]"}',
    ]
    rows = decode_trips(envelopes(spark, payloads)).orderBy("kafka_offset").collect()
    assert rows[0].trip_id is None and rows[0].vendor_id is None and rows[0].pickup_datetime is None
    assert rows[0].payment_type == "42" and rows[0].payload_ok and not rows[0].decode_ok
    assert (rows[1].trip_id, rows[1].vendor_id, rows[1].payment_type) == ("123", "true", "[x]")
    assert rows[1].decode_ok


def test_results_do_not_depend_on_ansi_mode(spark):
    payloads = [
        trip(),
        trip(passenger_count=float("nan")),
        trip(passenger_count=1e12),
        trip(fare_amount="12.5"),
        trip(pickup_datetime="2025-02-30T10:00:00"),
        trip(dropoff_datetime="2024-06-15T16:50:00+02:00"),
        None,
        "[]",
    ]

    def run():
        return sorted(tuple(r) for r in add_trip_features(typed_trips(envelopes(spark, payloads))).drop("violations").collect())

    before = run()
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        after = run()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in before] == [
        tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in after
    ]


# Payloads made up for the test: each looks like an object at first sight.
NOT_ONE_OBJECT = ['{"vendor_id": "A"} tail', '{"vendor_id": "A"} {"vendor_id": "B"}', "{'vendor_id': 'A'}", '{"a": {}}{}', "null"]
ONE_OBJECT = ['{"vendor_id": "} {"}', ' {"vendor_id": "A", "meta": {"a": {}}} \n', '{"notes": [{"a": 1}, {"b": 2}]}']


def test_only_single_json_objects_are_trips(spark):
    rows = spark.createDataFrame([(v,) for v in NOT_ONE_OBJECT + ONE_OBJECT], "msg_value string")
    got = {r["msg_value"]: r["payload_ok"] for r in decode_trips(rows).collect()}
    assert got == {v: v in ONE_OBJECT for v in NOT_ONE_OBJECT + ONE_OBJECT}


def test_times_with_a_line_break_after_them_are_rejected(spark):
    rows = spark.createDataFrame([("2025-03-01T10:00:00",), ("2025-03-01T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_time(F.col("t"))).collect()] == [False, True]
