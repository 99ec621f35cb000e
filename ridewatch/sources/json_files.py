"""JSON trip files: export as JSON Lines, import arrays or JSON Lines, the sample array file.

Exports use Spark's JSON writer (one object per line, so any size splits
across tasks). Imports take file bodies as rows (a table of
``file_name, body`` or ``spark.read.text(..., wholetext=True)``) and parse
each body with JSON functions: a JSON Lines body is turned into an array
text first, so both layouts go through one parser and a cut-off body, in
either layout, is unreadable as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.encode import JSON_OPTIONS, row_json
from ridewatch.functions.records import TRIP_FIELDS, coerce_trips, decode_trips, fence

#: Numbers that stand for the bare tokens of JSON writers without a number for them, while an array is split.
TOKENS = {"NaN": "7" * 41, "Infinity": "8" * 41}
READ_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines: keys named as columns, nulls omitted, ISO times with microseconds."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`export_json_lines` back with a fixed schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).json(path)


def body_as_array(body, name):
    """JSON text of an array of the objects in a body: arrays as they are, JSON Lines joined.

    JSON strings cannot hold raw line breaks, so splitting JSON Lines on them is safe.
    """
    stripped = F.regexp_replace(body, r"^\s+|\s+$", "")
    lines = F.concat(F.lit("["), F.regexp_replace(stripped, r"\s*\n\s*", ","), F.lit("]"))
    return F.when(name.endswith(".jsonl"), lines).otherwise(body)


def split_objects(array: Column) -> Column:
    """The elements of a JSON array as texts, or null if it is not complete.

    Splitting writes each element anew, which would turn a bare ``NaN`` or
    ``Infinity`` into text; so these travel as numbers that no export holds.
    """
    for token, number in TOKENS.items():
        array = F.regexp_replace(array, rf"(?<=[:\[,\s-]){token}(?=\s*[,}}\]])", number)
    objects = F.from_json(array, T.ArrayType(T.StringType()))
    return F.transform(objects, lambda o: reduce(lambda text, t: F.replace(text, F.lit(t[1]), F.lit(t[0])), TOKENS.items(), o))


def parse_trip_files(files: DataFrame, name_col: str = "file_name", body_col: str = "body"):
    """Trip objects of each readable file, typed as decoded trips.

    Returns (trips, unreadable): ``trips`` has ``file_name``, ``position`` (0-based
    order in the file) and the typed trip fields, elements that are no objects
    left out; ``unreadable`` lists files
    whose body is not complete JSON. An empty array yields no rows and no error.
    """
    arr = split_objects(body_as_array(F.col(body_col), F.col(name_col)))
    parsed = fence(files.select(F.col(name_col).alias("file_name"), arr.alias("_objects")))
    unreadable = parsed.filter(F.col("_objects").isNull()).select("file_name")
    objects = parsed.select("file_name", F.posexplode("_objects").alias("position", "_object"))
    trips = coerce_trips(decode_trips(objects.withColumn("position", F.col("position").cast("int")), "_object"))
    return trips.where("payload_ok").select("file_name", "position", *TRIP_FIELDS), unreadable


def write_json_array(spark: SparkSession, rows: DataFrame, order_col: str, path: str, columns: list[str]) -> None:
    """Write rows as one indented JSON array file (in ``order_col`` order), replacing earlier output.

    One array is one file, so this is meant for small demonstration sets;
    large exports use :func:`export_json_lines`.
    """
    items = rows.select(F.col(order_col).alias("_o"), row_json(columns).alias("_j"))
    text = items.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_o", "_j"))), lambda s: F.concat(F.lit("  "), s["_j"])),
            ",\n",
        ).alias("_body")
    ).select(
        F.when(F.col("_body") == "", F.lit("[]")).otherwise(F.concat(F.lit("[\n"), F.col("_body"), F.lit("\n]"))).alias("value")
    )
    text.coalesce(1).write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str):
    """Read array files back: ``(file_name, position, typed trip fields)`` per element."""
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("body")
    )
    return parse_trip_files(files)
