"""Access-log operators: header removal, hour buckets and the time-of-day histogram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.timeofday import extract_hour, line_bucket


def first_header(log_lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line") -> str | None:
    """The text of line 1 of the first file in text order.

    Only the line-1 rows are read (the filter reaches the Parquet scan) and one value comes back
    to the driver, where it becomes a literal of the filter that drops headers.
    """
    row = (
        log_lines.where(F.col(line_no_col) == 1)
        .agg(F.min_by(F.col(line_col), F.col(file_col)).alias("header"))
        .first()
    )
    return None if row is None else row["header"]


def drop_header_lines(log_lines: DataFrame, header: str | None, line_col: str = "line") -> DataFrame:
    """Remove every row whose line equals the header exactly, wherever it occurs."""
    if header is None:
        return log_lines
    return log_lines.where(~F.col(line_col).eqNullSafe(F.lit(header)))


def with_hour_bucket(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``hour`` and ``bucket`` parsed from the line text."""
    line = F.col(line_col)
    return df.withColumns({"hour": extract_hour(line), "bucket": line_bucket(line)})


def bucket_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per six-hour bucket: ``bucket``, ``n``. Buckets without lines are absent.

    The group key has at most five values, so the partial aggregate on each partition already
    reduces the shuffle to a handful of rows per task, however large or skewed the input is.
    """
    bucket = line_bucket(F.col(line_col))
    return lines.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def tuple_line(key: Column, count: Column) -> Column:
    """Render ``(key, n)`` the way a Python tuple of a string and an int prints."""
    return F.when(key.isNull(), F.format_string("(None, %d)", count)).otherwise(
        F.format_string("('%s', %d)", key, count)
    )
