"""Alarms when a model starts to miss more messages than expected.

Each topic partition keeps a sum in the order of its offsets. A miss raises it and a hit lowers it, never below 0, by as much
that it stays low while misses are as frequent as expected. Above a limit an alarm is raised and the sum starts anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.batches import write_batch
from quarry.streaming.runner import run_until_done
from quarry.streaming.scoring import Decoder, Scorer

_STATE = "partition int, level double, messages long, misses long, alarms long, first_alarm long, raised array<long>"


def miss_alarm_stream(
    messages: DataFrame, decode: Decoder, score: Scorer, expected: float, output_path: str, checkpoint_path: str,
    slack: float = 0.05, limit: float = 10.0, available_now: bool = True,
) -> StreamingQuery:
    """Watch the share of misses (rows of ``score`` whose ``accuracy`` is 0) against the ``expected`` one.

    Each micro-batch writes where the sums stand to ``<output>/state`` and its alarms (``partition, offset``) to
    ``<output>/alarms``. The next batch starts from the state of the one before, so neither a restart nor the cut into
    batches changes an alarm. A task runs through the messages of a partition in order and holds few of them at a time.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        states = spark.read.parquet(f"{output_path}/state/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], _STATE)
        before = {row.partition: tuple(row)[1:6] for row in states.collect()}  # one row per topic partition

        def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            partition, raised = None, []
            level, n, misses, alarms, first = 0.0, 0, 0, 0, None

            def state() -> pd.DataFrame:
                row = (partition, level, n, misses, alarms, first, raised)
                return pd.DataFrame([row], columns=[field.split()[0] for field in _STATE.split(", ")]).astype({"first_alarm": "Int64"})

            for part in batches:
                for own, offset, hit in zip(part["partition"].tolist(), part["offset"].tolist(), part["accuracy"].tolist()):
                    if own != partition:
                        if partition is not None:
                            yield state()
                        partition, raised = own, []
                        level, n, misses, alarms, first = before.get(own, (0.0, 0, 0, 0, None))
                    n += 1
                    misses += hit == 0
                    level = max(level - expected - slack, 0.0) if hit else level + 1 - expected - slack
                    if level > limit:
                        level, alarms, first = 0.0, alarms + 1, offset if first is None else first
                        raised.append(offset)
            if partition is not None:
                yield state()

        scored = score(decode(batch).where(F.col("valid"))).select("partition", "offset", "accuracy")
        in_order = scored.repartition("partition").sortWithinPartitions("partition", "offset")
        new = in_order.mapInPandas(follow, _STATE).persist()
        rest = states.join(new, "partition", "left_anti").withColumn("raised", F.array().cast("array<long>"))
        write_batch(new.unionByName(rest), batch_id, f"{output_path}/state")
        write_batch(new.select("partition", F.explode("raised").alias("offset")), batch_id, f"{output_path}/alarms")
        new.unpersist()

    writer = messages.writeStream.foreachBatch(emit).queryName("miss_alarm").option("checkpointLocation", checkpoint_path)
    return run_until_done(writer, available_now)


def alarm_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Per topic partition, the scored ``messages``, ``misses``, ``alarms`` and the offset of the ``first_alarm`` so far."""
    states = spark.read.parquet(f"{output_path}/state")
    last = states.groupBy("partition").agg(F.max_by(F.struct("messages", "misses", "alarms", "first_alarm"), "batch_id").alias("last"))
    return last.select("partition", "last.*")
