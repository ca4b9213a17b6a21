"""Column profiles of a table: missing values, exact and approximate distinct counts.

Every profile is one pass over the table. Per-column results come out as rows
``(column, value)``, so tables with many columns do not produce wide rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that, after trimming, reads as a floating-point NaN in any case ("nan", " NaN ", "-nan").
_NAN_TEXT = r"(?i)^\s*[+-]?nan\s*$"


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, a floating-point NaN, or text that reads as NaN."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return c.isNull() | c.rlike(_NAN_TEXT)
    if dtype.typeName() in ("float", "double"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def text_pairs(df: DataFrame, columns: Sequence[str], name_col: str) -> DataFrame:
    """Unpivot ``columns`` into rows ``(<name_col>, value)`` with every value as text (nulls kept).

    Planned as one ``Expand`` inside the scan's code-generated stage.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return as_text.unpivot([], list(columns), name_col, "value")


def column_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, value, n``: rows per distinct text value (null included) of every column.

    One scan and one shuffle; hot values are pre-counted in each task. Missing values, distinct
    counts before or after filling nulls, and sorted value lists of any column all follow from
    this table without reading the source again.
    """
    columns = list(columns or df.columns)
    return text_pairs(df, columns, "column").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def profile_from_value_counts(counts: DataFrame, fill_text: str, filled_columns: Sequence[str]) -> DataFrame:
    """``column, missing, distinct`` from ``column_value_counts`` of a table whose values are text.

    ``missing`` counts rows that are null or read as NaN; ``distinct`` (only for ``filled_columns``,
    else null) counts distinct values after nulls become ``fill_text``, so a null and a real
    ``fill_text`` merge into one value.
    """
    value = F.col("value")
    missing_rows = F.when(value.isNull() | value.rlike(_NAN_TEXT), F.col("n")).otherwise(F.lit(0))
    merged = (F.max(value.isNull().cast("int")) + F.coalesce(F.max((value == fill_text).cast("int")), F.lit(0)) == 2).cast("int")
    per_column = counts.groupBy("column").agg(
        F.sum(missing_rows).cast("bigint").alias("missing"),
        (F.count(F.lit(1)) - merged).cast("bigint").alias("_distinct"),
    )
    return per_column.select(
        "column", "missing",
        F.when(F.col("column").isin(list(filled_columns)), F.col("_distinct")).alias("distinct"),
    )


def _as_rows(wide: DataFrame, columns: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row table of per-column results into rows ``(column, value_name)``."""
    return wide.unpivot([], list(columns), "column", value_name)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, missing``: rows where each column is null or NaN (as number or text)."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in columns])
    return _as_rows(wide, columns, "missing")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, null_as_value: bool = True) -> DataFrame:
    """``column, distinct``: exact number of distinct values per column (null counted as a value).

    The table is unpivoted into ``(column, value)`` pairs compared as text; each task removes its
    own duplicates before the shuffle, so a value that fills a third of the table crosses the
    network once per task.
    """
    columns = list(columns or df.columns)
    pairs = text_pairs(df, columns, "column")
    if not null_as_value:
        pairs = pairs.where(F.col("value").isNotNull())
    distinct_pairs = pairs.dropDuplicates(["column", "value"])
    counted = distinct_pairs.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    # Columns with no values at all (possible only when nulls are not counted) still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counted, "column", "left").select("column", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """``column, approx_distinct``: HyperLogLog sketch estimates of distinct non-null values, one pass.

    Each task builds one DataSketches HLL sketch per column (sparse while a column has few
    values) and only the sketches are merged, so the cost does not depend on how many distinct
    values there are. With ``lg_k = 14`` the relative standard error is about 0.8%.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).cast("bigint").alias(c) for c in columns])
    return _as_rows(wide, columns, "approx_distinct")
