"""Rows with keys of their own, whatever columns a table has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, new_work_dir


def packed_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Each row of ``df`` as one value ``row``, with a ``row_key`` that no two rows share.

    As the table's columns lie within ``row``, no name that a step adds can clash with them; ``select("row.*")``
    gives them back. The result is stored, so that every later read sees the same keys.
    """
    keyed = df.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row"))
    return materialize(keyed, f"{new_work_dir(df.sparkSession, purpose)}/keyed")
