"""Message topics: publishing rows as keyed byte messages and subscribing to them as a stream.

A topic is either a Kafka topic (pass ``kafka`` options: ``kafka.bootstrap.servers`` and
``topic``; the Spark Kafka connector must be on the classpath) or a folder of Parquet files with
the Kafka record columns ``key`` and ``value`` (binary). Both are written by executors in one
job: nothing passes through the driver. Each successful publish job commits its files once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.streaming.runner import DEFAULT_FILES_PER_BATCH, parquet_stream

TOPIC_SCHEMA = StructType([StructField("key", BinaryType()), StructField("value", BinaryType())])

# Columns that identify a message, in the order they are kept: the topic position (Kafka and
# message tables) and the message key (keyed topics).
MESSAGE_KEYS = ("partition", "offset", "key")


def message_keys(messages: DataFrame) -> list[str]:
    """The identifying columns present on a message DataFrame."""
    return [c for c in MESSAGE_KEYS if c in messages.columns]


def publish(df: DataFrame, topic: str, value: Column, key: Column | None = None, kafka: dict[str, str] | None = None) -> None:
    """Publish one message per row: ``value`` (text or bytes) and an optional ``key``."""
    key_col = F.lit(None).cast("binary") if key is None else key.cast("string").cast("binary")
    value_col = value.cast("binary")
    messages = df.select(key_col.alias("key"), value_col.alias("value"))
    if kafka:
        messages.write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("append").parquet(topic)


def subscribe(
    spark: SparkSession, topic: str | None, kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the messages of a topic: ``key, value`` (binary), plus ``partition, offset`` from Kafka.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``) the Kafka source is used
    and ``topic`` is ignored; otherwise ``topic`` is a folder of Parquet message files.
    """
    if kafka:
        return spark.readStream.format("kafka").options(**kafka).load().select("key", "value", "partition", "offset")
    return parquet_stream(spark, topic, TOPIC_SCHEMA, max_files_per_trigger=max_files_per_trigger)
