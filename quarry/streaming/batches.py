"""Idempotent per-batch writes for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<output>/batch_id=<id>``, replacing whatever an earlier,
interrupted attempt of the same batch left there, so a retried batch never leaves duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_COL = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, output_path: str) -> None:
    """Write one micro-batch result to its own folder, replacing an earlier attempt of that batch.

    Only the ``batch_id=<id>`` folder that this query writes for this batch is ever replaced.
    """
    batch.write.mode("overwrite").parquet(f"{output_path}/{BATCH_COL}={batch_id}")
