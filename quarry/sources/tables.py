"""Reading the Parquet tables that the jobs start from.

Every job takes the folder holding its tables as an argument; a table ``name`` lives in
``<folder>/<name>.parquet``. Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
