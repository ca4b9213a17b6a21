"""Sinks: text outputs, a single-file text output for small results, and folder-per-label tables.

Every sink writes to a new location and fails if something is already there; it never
replaces existing data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import CSV_FORMAT


def write_text(df: DataFrame, path: str, value: Column | str | None = None) -> None:
    """Write one value per line as text, one shard per task (like a sharded text sink)."""
    col = F.col(df.columns[0]) if value is None else (F.col(value) if isinstance(value, str) else value)
    df.select(col.cast("string").alias("value")).write.text(path)


def write_single_text_file(df: DataFrame, path: str, value: Column | str | None = None) -> None:
    """Write a small, already aggregated result as exactly one text file.

    ``coalesce(1)`` moves every row into one task, so this is only for results whose size does
    not grow with the input (histograms, metrics, counts).
    """
    col = F.col(df.columns[0]) if value is None else (F.col(value) if isinstance(value, str) else value)
    df.select(col.cast("string").alias("value")).coalesce(1).write.text(path)


def write_by_label(df: DataFrame, path: str, label_col: str) -> None:
    """Write a table with one sub-folder per label value (``<path>/<label_col>=<value>/``).

    Readers that filter on the label only list the matching folders (partition pruning).
    """
    df.write.partitionBy(label_col).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header each, so that ``sources.files`` reads back the same values.

    Nulls are left empty and empty texts quoted; quotes are doubled, and white space is kept.
    Times are written with microseconds and their offset from UTC.
    """
    df.write.options(**CSV_FORMAT, quoteAll="false", emptyValue='""').csv(path)
