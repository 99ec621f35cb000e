"""Trip records: decode JSON payloads, type them, fill ids and validate.

Every function here maps a DataFrame to a DataFrame with column expressions
only (no actions, no Python UDFs), so Catalyst keeps them inside whole-stage
codegen and they run the same way on a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire form of a trip payload, in the order the fields are published.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
    ]
)
WIRE_FIELDS = [f.name for f in WIRE_SCHEMA.fields]

# Typed trip record, in record order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
    ]
)
TRIP_FIELDS = [f.name for f in TRIP_SCHEMA.fields]

# Fields checked by validation, in the order violations are reported.
VALIDATED_FIELDS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "vendor_id",
]
NUMERIC_FIELDS = {
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
}
PAYLOAD_VIOLATION = "payload"
ID_PREFIX = "TXN-"

_CORRUPT = "_corrupt_record"
_STRICT_SCHEMA = T.StructType(WIRE_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
_LOOSE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in WIRE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)

_JSON = {"allowSingleQuotes": "false"}

# Text the JSON reader produces for a non-string token in a string field:
# a number, true, false, or an object or array.
_LITERAL_TEXT = r"(?s)^(-?\d+(\.\d+)?([eE][-+]?\d+)?|true|false|\{.*|\[.*)$"

# ISO-8601 date, T or one space, time, optional 1-6 fraction digits, optional Z or +HH:MM offset.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"
)


def is_finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _one_object(raw: Column) -> Column:
    """Whether text that the reader takes for an object is nothing but that object.

    The reader stops after the first object. Text whose first closing brace is its
    end can hold no second one. Outside of strings, valid JSON never has one brace
    close and the next open, so only payloads with that somewhere are parsed again,
    inside an object of their own. These are branches, not conditions joined by
    "or", as Spark would parse every payload again for those.
    """
    whole = F.from_json(F.concat(F.lit('{"doc":'), raw, F.lit("}")), f"doc map<string,string>, {_CORRUPT} string", _JSON)
    alone = F.when(raw.rlike(r"\}\s*\{"), whole[_CORRUPT].isNull() & whole["doc"].isNotNull()).otherwise(True)
    return F.when(F.instr(raw, "}") == F.length(raw), True).when(raw.rlike(r"\}[ \t\r\n]*\z"), alone).otherwise(False)


def decode_trips(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Parse the JSON payload into the fourteen wire fields.

    Adds ``payload_ok`` (the payload is a JSON object) and ``decode_ok`` (it is
    an object and every known key holds its wire type or null). Unknown keys
    are ignored, key names match case-sensitively, a quoted number gives a null
    field, and NaN / Infinity tokens give those doubles. Non-objects, empty and
    cut-off payloads give all fields null. Other input columns are kept.
    """
    raw = F.col(value_col)
    # The parse is produced by a generator (one element per row). Filters on
    # decoded fields cannot be pushed below a generator, so each payload is
    # parsed once instead of once per field reference in later predicates.
    out = df.withColumn("_wire", F.explode(F.array(F.struct(F.from_json(raw, _STRICT_SCHEMA, _JSON).alias("doc")))))
    # A type mismatch and a broken document both set the corrupt-record field.
    # Re-reading only the rows whose parse failed, with every field as text,
    # tells them apart: a complete JSON object parses cleanly then.
    corrupt = F.col(f"_wire.doc.{_CORRUPT}")
    complete = F.when(corrupt.isNotNull(), F.from_json(raw, _LOOSE_SCHEMA, _JSON)[_CORRUPT].isNull())
    payload_ok = F.col("_wire.doc").isNotNull() & (corrupt.isNull() | complete)
    out = out.withColumn("payload_ok", F.coalesce(payload_ok & _one_object(raw), F.lit(False)))
    # The JSON reader also accepts the quoted texts "NaN" and "Infinity" for a
    # number, and turns a number, boolean, object or array into text for a
    # string field. Neither is the wire type. Such values are rare, so the raw
    # text is inspected only for values that look like one of them.
    mismatched = {}
    for f in WIRE_SCHEMA.fields:
        v = F.col(f"_wire.doc.{f.name}")
        if isinstance(f.dataType, T.DoubleType):
            suspect, token = ~is_finite(v), rf'"{f.name}"\s*:\s*"'
        else:
            suspect, token = v.rlike(_LITERAL_TEXT), rf'"{f.name}"\s*:\s*[^"\s]'
        mismatched[f.name] = F.coalesce(F.when(suspect, raw.rlike(token)), F.lit(False))
    fields = [
        F.when(F.col("payload_ok") & ~mismatched[f], F.col(f"_wire.doc.{f}")).alias(f) for f in WIRE_FIELDS
    ]
    any_mismatch = F.lit(False)
    for m in mismatched.values():
        any_mismatch = any_mismatch | m
    out = out.select(
        *[c for c in df.columns if c not in WIRE_FIELDS],
        *fields,
        "payload_ok",
        (F.col("payload_ok") & F.col(f"_wire.doc.{_CORRUPT}").isNull() & ~any_mismatch).alias("decode_ok"),
    )
    return out


def normalize_amount(c: Column) -> Column:
    """Round to two decimals by the exact binary value of the double, ties to even.

    ``format_number`` formats the exact binary value with HALF_EVEN, so
    2.675 -> 2.67, 0.125 -> 0.12 and 1.005 -> 1.0. Adding 0.0 turns a negative
    zero into 0.0. Null stays null; NaN and infinities pass unchanged.
    """
    rounded = F.call_function("format_number", c, F.lit("0.00")).try_cast("double") + F.lit(0.0)
    return F.when(is_finite(c), rounded).otherwise(c)


def parse_iso_time(c: Column) -> Column:
    """Parse an ISO-8601 string to a naive UTC timestamp, or null.

    Accepts ``YYYY-MM-DD``, ``T`` or one space, ``HH:MM:SS``, 1-6 optional
    fraction digits and an optional ``Z`` or ``+HH:MM`` offset, which is applied
    so that the result is UTC. Impossible dates, bare times, epoch numbers,
    words and surrounding spaces give null. Independent of the session zone.
    """
    # Date and time have fixed places in text of this pattern, so one match is enough.
    offset = F.when(c.endswith("Z"), "Z").when(F.substring(c, -6, 1).isin("+", "-"), F.substring(c, -6, 6)).otherwise("")
    local = F.substring(c, F.lit(1), F.length(c) - F.length(offset)).try_cast("timestamp_ntz")
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    in_range = (F.substring(offset, 2, 2) <= "18") & (F.substring(offset, 5, 2) <= "59")
    utc = F.when(in_range, F.timestamp_add("MINUTE", F.when(offset.startswith("-"), minutes).otherwise(-minutes), local))
    return F.when(c.rlike(ISO_TIME_PATTERN), F.when(F.length(offset) < 6, local).otherwise(utc))


def coerce_trips(df: DataFrame) -> DataFrame:
    """Turn decoded wire fields into the typed trip record.

    Times are parsed by :func:`parse_iso_time`; passenger counts are truncated
    toward zero (NaN, infinite or out-of-range give null); distance, fare and
    total are rounded by :func:`normalize_amount`; tip and coordinates pass
    unchanged. Nothing is dropped; a field that cannot be converted is null.
    """
    typed = {
        "trip_id": F.col("trip_id"),
        "pickup_datetime": parse_iso_time(F.col("pickup_datetime")),
        "dropoff_datetime": parse_iso_time(F.col("dropoff_datetime")),
        "pickup_longitude": F.col("pickup_longitude"),
        "pickup_latitude": F.col("pickup_latitude"),
        "dropoff_longitude": F.col("dropoff_longitude"),
        "dropoff_latitude": F.col("dropoff_latitude"),
        "passenger_count": F.col("passenger_count").try_cast("int"),
        "trip_distance": normalize_amount(F.col("trip_distance")),
        "fare_amount": normalize_amount(F.col("fare_amount")),
        "tip_amount": F.col("tip_amount"),
        "total_amount": normalize_amount(F.col("total_amount")),
        "payment_type": F.col("payment_type"),
        "vendor_id": F.col("vendor_id"),
    }
    others = [c for c in df.columns if c not in typed]
    return df.select(*others, *[typed[f].alias(f) for f in TRIP_FIELDS])


def filled_trip_id(position_cols: list[str]) -> Column:
    """A fresh id from the message position: ``TXN-`` and 16 hex digits per column.

    Positions are unique per delivered message, so filled ids differ between
    messages, are stable under replay, and (at 32 digits for a partition and
    offset) cannot equal the 16-digit ids producers assign.
    """
    parts = [F.lpad(F.hex(F.col(c).cast("bigint")), 16, "0") for c in position_cols]
    return F.concat(F.lit(ID_PREFIX), *parts)


def assign_trip_ids(
    df: DataFrame, position_cols: tuple[str, ...] = ("kafka_partition", "kafka_offset")
) -> DataFrame:
    """Keep the payload's trip_id byte for byte; fill one where it is null.

    Adds ``id_filled``. Only rows whose payload is a JSON object get an id.
    The message key is never used.
    """
    fill = F.col("trip_id").isNull() & F.col("payload_ok")
    return df.withColumn("id_filled", fill).withColumn(
        "trip_id", F.when(fill, filled_trip_id(list(position_cols))).otherwise(F.col("trip_id"))
    )


def violations(payload_ok: Column | None = None) -> Column:
    """Names of the broken rules of a typed trip, in field order.

    A field breaks a rule when it is null or, if numeric, not finite; the
    passenger count must lie in 1..9; the rounded distance and the unrounded
    tip must be >= 0. An undecodable payload reports only ``payload``.
    """
    checks = []
    for name in VALIDATED_FIELDS:
        c = F.col(name)
        bad = c.isNull()
        if name in NUMERIC_FIELDS:
            bad = bad | ~is_finite(c.cast("double"))
        if name == "passenger_count":
            bad = bad | (c < 1) | (c > 9)
        if name in ("trip_distance", "tip_amount"):
            bad = bad | (c < 0)
        checks.append(F.when(bad, F.lit(name)))
    # concat_ws skips nulls; joining and splitting keeps the whole expression in
    # generated code, unlike a lambda-based array filter.
    joined = F.concat_ws(",", *checks)
    listed = F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
    ok = F.col("payload_ok") if payload_ok is None else payload_ok
    return F.when(ok, listed).otherwise(F.array(F.lit(PAYLOAD_VIOLATION)))


def validate_trips(df: DataFrame) -> DataFrame:
    """Add ``violations`` (array of rule names) and ``is_valid`` to typed trips."""
    return df.withColumn("violations", violations()).withColumn(
        "is_valid", F.size("violations") == 0
    )


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into (and re-evaluating) the expressions of ``df``.

    Spark pushes a filter below projections by substituting each referenced
    column with its defining expression, once per reference. For the
    regular-expression and formatting work of typing, that multiplies the
    per-row cost and the generated code. A one-element generator keeps the
    computed columns as plain attributes for everything above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def typed_trips(envelopes: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Envelopes -> decoded, id-filled, typed and validated trips (one row per message)."""
    # Fences also keep the generated methods below the size up to which the JVM compiles them.
    typed = fence(coerce_trips(assign_trip_ids(fence(decode_trips(envelopes, value_col)))))
    return fence(validate_trips(typed))
