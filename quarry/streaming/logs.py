"""Running time-of-day histogram of log lines as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.logs import bucket_counts, drop_header_lines
from quarry.streaming.batches import write_batch
from quarry.streaming.runner import run_until_done


def log_histogram_stream(
    lines: DataFrame, header: str | None, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-bucket line counts up to date; each micro-batch writes the whole histogram.

    The counts live in the checkpointed state store (one row per bucket), so a restarted query
    continues from them and never counts a line twice.
    """
    counts = bucket_counts(drop_header_lines(lines, header))

    def emit(histogram: DataFrame, batch_id: int) -> None:
        write_batch(histogram.select(F.lit(batch_id).cast("long").alias("batch"), "*"), batch_id, output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(emit).queryName("log_histogram")
    return run_until_done(writer.option("checkpointLocation", checkpoint_path), available_now)


def latest_batch(output: DataFrame) -> DataFrame:
    """The rows written by the most recent micro-batch of a per-batch output."""
    last = output.agg(F.max("batch")).first()[0]
    return output.where(F.col("batch") == F.lit(last)).drop("batch", "batch_id")
