"""Topic message encoding: the row as one JSON object, keyed by trip id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamps are written as ISO-8601 text with microseconds; naive ones carry no offset.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


def row_json(columns: list[str]) -> Column:
    """The named columns as one JSON object; null columns are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def encode_messages(df: DataFrame, key_col: str = "trip_id", keep: list[str] | None = None) -> DataFrame:
    """``(msg_key, msg_value)`` per row: the key column and the whole row as JSON.

    ``keep`` columns (such as the source position) are carried alongside.
    """
    return df.select(
        *[F.col(c) for c in (keep or [])],
        F.col(key_col).cast("string").alias("msg_key"),
        row_json(["*"]).alias("msg_value"),
    )
