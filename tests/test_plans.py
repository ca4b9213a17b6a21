"""Physical plans: native operators stay in the JVM, scans are pruned, no single-task global sorts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_positions, range_sorted
from quarry.plans import  tickets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_histogram_scan_reads_only_the_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    from quarry.operators.logs import bucket_counts

    plan = _plan(bucket_counts(lines))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_header_lookup_pushes_line_number_filter(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").where(F.col("line_no") == 1)
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in _plan(lines.agg(F.min_by("line", "file_name")))


def test_positions_do_not_gather_rows_in_one_partition(spark, sf001):
    counts = spark.read.parquet(f"{sf001}/tickets.parquet").groupBy("violation_precinct").count()
    assert "rangepartitioning" in _plan(range_sorted(counts, [F.col("violation_precinct")]))
    plan = _plan(ordered_positions(counts, [F.col("violation_precinct")]))
    # The only single-partition step is the window over one count per partition.
    assert plan.count("SinglePartition") <= 1
