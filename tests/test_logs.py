"""Log-line jobs: hour parsing, bucket edges, header removal and the histogram."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions.timeofday import extract_hour, hour_bucket
from quarry.operators.logs import bucket_counts, drop_header_lines, first_header, with_hour_bucket
from quarry.plans import logs
from tests.oracle import assert_matches_sql


def test_bucket_edges(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23]
    df = spark.createDataFrame([(f"d {h}:00:00",) for h in hours], "line string")
    got = df.select(hour_bucket(extract_hour(F.col("line"))).alias("b")).groupBy("b").count()
    assert {r["b"]: r["count"] for r in got.collect()} == {"0-6": 2, "6-12": 2, "12-18": 2, "18-24": 2}


def test_malformed_lines(spark):
    lines = ["d 24:00", "d -1:00", "d", "d xx:1", "", "   ", "a\t7:05:00 GET", "  a 7:5:0", "a +3:1", None]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(extract_hour(F.col("line")).alias("h")).withColumn("b", hour_bucket(F.col("h"))).collect()
    assert [(r["h"], r["b"]) for r in got] == [
        (24, "18-24"), (-1, "18-24"), (None, None), (None, None), (None, None), (None, None),
        (7, "6-12"), (7, "6-12"), (3, "0-6"), (None, None),
    ]


def test_hours_beyond_32_bits_fall_in_the_last_bucket(spark):
    df = spark.createDataFrame([("d 99999999999:00",), ("d -99999999999999999999999:00",), ("d 5x:00",)], "line string")
    assert [tuple(r) for r in with_hour_bucket(df).select("hour", "bucket").collect()] == [(None, "18-24"), (None, "18-24"), (None, None)]
    assert {r["bucket"]: r["n"] for r in bucket_counts(df).collect()} == {"18-24": 2, None: 1}


def test_every_header_copy_removed(spark):
    rows = [("b.log", 1, "H"), ("a.log", 1, "H"), ("a.log", 2, "x 1:00"), ("a.log", 3, "H"), ("a.log", 4, "h"), ("b.log", 2, "H ")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    header = first_header(df)
    assert header == "H"
    kept = sorted(r["line"] for r in drop_header_lines(df, header).collect())
    assert kept == ["H ", "h", "x 1:00"]
    counts = {r["bucket"]: r["n"] for r in bucket_counts(drop_header_lines(df, header)).collect()}
    assert counts == {"0-6": 1, None: 2}


def test_log_line_buckets_match_sql(spark, sf001):
    assert_matches_sql(logs.log_line_buckets(spark, sf001), logs.LOG_LINE_BUCKETS_SQL, sf001)


def test_drop_log_headers_match_sql(spark, sf001):
    assert_matches_sql(logs.drop_log_headers(spark, sf001), logs.DROP_LOG_HEADERS_SQL, sf001)


def test_histogram_matches_sql_and_writes_one_file(spark, sf001, tmp_path):
    out = str(tmp_path / "hist")
    counts = logs.histogram_job(spark, os.path.join(sf001, "log_lines.parquet"), out)
    assert_matches_sql(counts, logs.TIME_OF_DAY_HISTOGRAM_SQL, sf001)
    text_files = [f for f in os.listdir(os.path.join(out, "text")) if f.startswith("part-")]
    assert len(text_files) == 1
    with open(os.path.join(out, "text", text_files[0])) as fh:
        lines = fh.read().splitlines()
    assert sorted(lines) == sorted(str((r["bucket"], r["n"])) for r in counts.collect())


def test_histogram_query(spark, sf001):
    assert_matches_sql(logs.time_of_day_histogram(spark, sf001), logs.TIME_OF_DAY_HISTOGRAM_SQL, sf001)
