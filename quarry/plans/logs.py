"""Jobs over access-log lines: hour buckets, header removal and the time-of-day histogram.

The input is the ``log_lines`` table (file_name, line_no, line): one row per line of a log file,
with a header line at the top of each file that may also recur mid-file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.logs import bucket_counts, drop_header_lines, first_header, tuple_line, with_hour_bucket
from quarry.session import materialize, new_work_dir
from quarry.sources.sinks import write_single_text_file
from quarry.sources.tables import read_table, table_path
from quarry.streaming.logs import latest_batch, log_histogram_stream
from quarry.streaming.runner import table_stream


def log_line_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour field and six-hour bucket of every log line, header lines included."""
    lines = read_table(spark, tables_dir, "log_lines")
    return with_hour_bucket(lines).select("file_name", "line_no", "hour", "bucket")


def drop_log_headers(spark: SparkSession, tables_dir: str, header: str | None = None) -> DataFrame:
    """Every log line except copies of the header (by default the first file's line 1)."""
    lines = read_table(spark, tables_dir, "log_lines")
    if header is None:
        header = first_header(lines)
    return drop_header_lines(lines, header).select("file_name", "line_no", "line")


def histogram_job(spark: SparkSession, log_lines_path: str, output_path: str, header: str | None = None) -> DataFrame:
    """Count log lines per six-hour bucket and write them as one text file of ``('bucket', n)`` lines.

    Reads the Parquet table at ``log_lines_path``; writes the counts as Parquet below
    ``output_path/counts`` and the text file below ``output_path/text``. Returns the counts.
    """
    lines = spark.read.parquet(log_lines_path)
    if header is None:
        header = first_header(lines)
    counts = materialize(bucket_counts(drop_header_lines(lines, header)), f"{output_path}/counts")
    in_hour_order = counts.orderBy(F.split("bucket", "-").getItem(0).cast("int").asc_nulls_last())
    write_single_text_file(in_hour_order, f"{output_path}/text", tuple_line(F.col("bucket"), F.col("n")))
    return counts


def time_of_day_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per six-hour bucket after removing headers, also written as one text file."""
    out = new_work_dir(spark, "time_of_day_histogram")
    return histogram_job(spark, table_path(tables_dir, "log_lines"), out)


def stream_log_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running six-hour bucket counts of log lines, maintained by a stream as log files arrive."""
    work = new_work_dir(spark, "stream_log_histogram")
    header = first_header(read_table(spark, tables_dir, "log_lines"))
    log_histogram_stream(table_stream(spark, tables_dir, "log_lines"), header, f"{work}/out", f"{work}/checkpoint")
    return latest_batch(spark.read.parquet(f"{work}/out"))


# The same results in SQL (DuckDB), for tests, over the table registered as the view log_lines.
_HOUR_SQL = """
    CASE WHEN regexp_matches(regexp_extract(line, '^\\s*\\S+\\s+([^\\s:]*)', 1), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_extract(line, '^\\s*\\S+\\s+([^\\s:]*)', 1) AS INTEGER) END
"""

_BUCKET_SQL = """
    CASE WHEN hour IS NULL THEN NULL
         WHEN hour >= 0 AND hour < 6 THEN '0-6'
         WHEN hour >= 6 AND hour < 12 THEN '6-12'
         WHEN hour >= 12 AND hour < 18 THEN '12-18'
         ELSE '18-24' END
"""

LOG_LINE_BUCKETS_SQL = f"""
SELECT file_name, line_no, hour, {_BUCKET_SQL} AS bucket
FROM (SELECT file_name, line_no, {_HOUR_SQL} AS hour FROM log_lines)
"""

_HEADER_SQL = "(SELECT arg_min(line, file_name) FROM log_lines WHERE line_no = 1)"

DROP_LOG_HEADERS_SQL = f"""
SELECT file_name, line_no, line FROM log_lines WHERE line IS DISTINCT FROM {_HEADER_SQL}
"""

TIME_OF_DAY_HISTOGRAM_SQL = f"""
SELECT bucket, count(*) AS n
FROM (SELECT {_BUCKET_SQL} AS bucket
      FROM (SELECT {_HOUR_SQL} AS hour FROM log_lines WHERE line IS DISTINCT FROM {_HEADER_SQL}))
GROUP BY bucket
"""

STREAM_LOG_HISTOGRAM_SQL = TIME_OF_DAY_HISTOGRAM_SQL
