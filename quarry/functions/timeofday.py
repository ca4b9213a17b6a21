"""Column expressions for the time-of-day histogram of log lines.

A log line is ``<client> <HH>:<MM>:<SS> ...``. The hour is the second white-space separated
token, cut at its first colon, and must be an optional sign followed by ASCII digits. Buckets are
half-open six-hour ranges; the last bucket also takes every other integer (24, -1, 99). A line
without an hour has a null bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second token of the line (leading white space ignored), up to its first colon.
_HOUR_TOKEN = r"^\s*\S+\s+([^\s:]*)"
_INTEGER = r"^[+-]?[0-9]+$"

# Bucket names, in hour order.
BUCKETS = ["0-6", "6-12", "12-18", "18-24"]


def _hour_text(line: Column) -> Column:
    """The hour field's text when it is an integer, of any length, else null."""
    token = F.regexp_extract(line, _HOUR_TOKEN, 1)
    return F.when(token.rlike(_INTEGER), token)


def extract_hour(line: Column) -> Column:
    """The integer hour field of a log line, or null when the line has none (or one beyond 32 bits)."""
    return _hour_text(line).try_cast("int")


def line_bucket(line: Column) -> Column:
    """Six-hour bucket name of a log line; null when it has no hour. Integers beyond 32 bits count too."""
    return F.when(_hour_text(line).isNotNull(), hour_bucket(F.coalesce(extract_hour(line), F.lit(24))))


def hour_bucket(hour: Column) -> Column:
    """Six-hour bucket name of an integer hour; null stays null."""
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when((hour >= 0) & (hour < 6), F.lit("0-6"))
        .when((hour >= 6) & (hour < 12), F.lit("6-12"))
        .when((hour >= 12) & (hour < 18), F.lit("12-18"))
        .otherwise(F.lit("18-24"))
    )
