"""Surrogate hash keys.

A key is the MD5 of its parts joined with ``-``; a NULL part is replaced by a
fixed marker so that the key is never NULL and a NULL id gets its own stable
key. A backslash marks a separator, a backslash or the marker inside text, so
different parts never join to the same string. Timestamps are formatted explicitly (microseconds) before hashing, so the
key does not depend on the session time zone or on the string cast rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

# Stands in for a NULL part of a key.
NULL_MARKER = "_null_"
SEPARATOR = "-"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"


def key_part(col: Column, data_type=None) -> Column:
    """Text form of one key part, NULL replaced by the marker."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = F.date_format(col, TIMESTAMP_TEXT)
    elif isinstance(data_type, DateType):
        text = F.date_format(col, DATE_TEXT)
    elif isinstance(data_type, StringType):
        text = F.regexp_replace(col, r"(\\|-|_null_)", r"\\$1")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def hash_key(*parts: Column) -> Column:
    """MD5 over already-textual parts (see ``key_part``)."""
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def surrogate_key(df: DataFrame, cols: list[str]) -> Column:
    """Hash key over ``cols`` of ``df``, typed by the frame's schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return hash_key(*[key_part(F.col(c), types[c]) for c in cols])


def with_surrogate_key(df: DataFrame, name: str, cols: list[str] | None = None) -> DataFrame:
    """Adds ``name`` = hash of ``cols`` (every column when ``cols`` is None)."""
    return df.withColumn(name, surrogate_key(df, cols or df.columns))


def text_part_sql(column: str) -> str:
    """DuckDB expression for the same text as ``key_part`` gives for a string column."""
    return f"coalesce(regexp_replace({column}, '(\\\\|-|_null_)', '\\\\\\1', 'g'), '{NULL_MARKER}')"
