"""Stream jobs that decode messages, set bad ones aside and score the rest with a saved model.

Decoding never raises: a message that cannot be used gets a reason and goes to its own output,
and the stream carries on. Scored rows and set-aside rows of each micro-batch are written to
``<output>/batch_id=<id>`` folders, replaced if the batch is retried, so every message appears
once in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.metrics import confusion_counts, metrics_from_confusion
from quarry.sources.topic import message_keys
from quarry.streaming.batches import write_batch
from quarry.streaming.runner import run_until_done

Decoder = Callable[[DataFrame], DataFrame]
Scorer = Callable[[DataFrame], DataFrame]


def set_aside_stream(
    messages: DataFrame, decode: Decoder, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append the message keys (``partition, offset`` and/or ``key``), ``reason`` and ``value`` of
    every message that cannot be used."""
    bad = decode(messages).where(~F.col("valid")).select(*message_keys(messages), "reason", "value")
    writer = (
        bad.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .queryName("set_aside")
    )
    return run_until_done(writer, available_now)


def scoring_stream(
    messages: DataFrame,
    decode: Decoder,
    score: Scorer,
    scored_path: str,
    rejected_path: str,
    checkpoint_path: str,
    name: str = "scored_messages",
    available_now: bool = True,
) -> StreamingQuery:
    """Decode each micro-batch once, write set-aside messages and scored rows, in append mode."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        rejected = decoded.where(~F.col("valid")).select(*message_keys(batch), "reason", "value")
        write_batch(rejected, batch_id, rejected_path)
        write_batch(score(decoded.where(F.col("valid"))), batch_id, scored_path)
        decoded.unpersist()

    writer = messages.writeStream.foreachBatch(emit).outputMode("append").queryName(name).option("checkpointLocation", checkpoint_path)
    return run_until_done(writer, available_now)


def batch_metrics_stream(
    messages: DataFrame,
    decode: Decoder,
    score: Scorer,
    label: str,
    prediction: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """For each non-empty micro-batch: ``batch_id, rows, accuracy, f1_by_true, f1_by_predicted``.

    Each batch is scored and reduced to its confusion table on the executors; only one metrics
    row per batch is written.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        scored = score(decode(batch).where(F.col("valid")))
        m = metrics_from_confusion(confusion_counts(scored, label, prediction), label, prediction)
        write_batch(m.where(F.col("rows") > 0).select(F.lit(batch_id).cast("long").alias("batch"), "*"), batch_id, output_path)

    writer = messages.writeStream.foreachBatch(emit).queryName("batch_metrics").option("checkpointLocation", checkpoint_path)
    return run_until_done(writer, available_now)


def cumulative_metrics_stream(
    messages: DataFrame,
    decode: Decoder,
    score: Scorer,
    label: str,
    prediction: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Metrics over all messages so far, refreshed each micro-batch.

    The running state is the confusion table (one count per pair of true and predicted class),
    kept in the checkpointed state store, so a restart resumes without counting a message twice.
    Each batch writes one metrics row computed from the whole table.
    """
    counts = confusion_counts(score(decode(messages).where(F.col("valid"))), label, prediction)

    def emit(confusion: DataFrame, batch_id: int) -> None:
        m = metrics_from_confusion(confusion, label, prediction)
        write_batch(m.select(F.lit(batch_id).cast("long").alias("batch"), "*"), batch_id, output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(emit).queryName("cumulative_metrics")
    return run_until_done(writer.option("checkpointLocation", checkpoint_path), available_now)
