"""Column expressions shared by the jobs: JSON fields, times, ids and codes.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Content languages: entry name and the code sent to the news provider.
LANGUAGE_CODES = {"English": "en", "French": "fr", "Spanish": "es", "Ukrainian": "uk"}

# Integration details, a union tagged by ``type``: news_api or youtube fields.
INTEGRATION_DETAILS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("access_token", T.StringType()),
        T.StructField("refresh_token", T.StringType()),
        T.StructField("exchanged_at", T.StringType()),
        T.StructField("expires_in_seconds", T.LongType()),
    ]
)

# Puller cursor: provider type and the last processed local time.
CURSOR = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("last_processed_at", T.StringType()),
    ]
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_type(c: str | Column) -> Column:
    """The ``type`` tag of a tagged JSON document, whatever its key order or spacing."""
    return F.get_json_object(col(c), "$.type")


def local_ts(c: str | Column) -> Column:
    """An ISO local date-time read as UTC wall time; any offset is discarded, fraction kept."""
    return col(c).try_cast(T.TimestampNTZType()).cast(T.TimestampType())


def utc_ts(c: str | Column) -> Column:
    """An ISO date-time with its offset applied, as UTC; no offset means UTC."""
    return col(c).try_cast(T.TimestampType())


def language_code(c: str | Column) -> Column:
    """Language name compared without regard to case, mapped to its code; others give null."""
    lowered = F.lower(col(c))
    expr = None
    for name, code in LANGUAGE_CODES.items():
        expr = (F.when(lowered == name.lower(), code) if expr is None else expr.when(lowered == name.lower(), code))
    return expr


def exact_language_code(c: str | Column) -> Column:
    """Language name in its exact case, mapped to its code; others give null."""
    expr = None
    for name, code in LANGUAGE_CODES.items():
        expr = F.when(col(c) == name, code) if expr is None else expr.when(col(c) == name, code)
    return expr


def key_uuid(*cols: str | Column) -> Column:
    """A UUID-shaped id derived from a natural key: the same key always gives the same id."""
    digest = F.md5(F.concat_ws("\u0001", *[col(c).cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def plus_seconds(c: str | Column, seconds: int | Column) -> Column:
    """A timestamp moved by a number of seconds, exact to the microsecond."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(col(c)) + secs.cast("long") * F.lit(1_000_000))


def ts_literal(value) -> Column:
    """A timestamp parameter (a ``datetime`` or an ISO string read as UTC)."""
    return F.lit(str(value)).cast(T.TimestampType())


def date_literal(value) -> Column:
    return F.lit(str(value)).cast(T.DateType())
