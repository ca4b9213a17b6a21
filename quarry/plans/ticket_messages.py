"""Jobs over the topic of delimited ticket messages.

A message carries the eight ticket features and the target precinct as ``",f1,...,f9,"``,
double quotes included. The ``ticket_messages`` table (partition, offset, ts, value) is such a
topic; the jobs here publish prepared tickets to a topic, decode messages, and score them with
the saved precinct model, as a stream with per-batch and running quality metrics.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import delimited_message, delimiter_problem, parse_delimited
from quarry.operators.cleaning import TICKET_FEATURES, TICKET_KEY, TICKET_TARGET, prepare_ticket_training_table
from quarry.operators.models import PREDICTED
from quarry.operators.profile import column_value_counts
from quarry.plans.tickets import ticket_model_path
from quarry.session import new_work_dir
from quarry.sources.tables import read_table
from quarry.sources.topic import message_keys, publish, subscribe
from quarry.streaming.logs import latest_batch
from quarry.streaming.runner import run_until_done, table_stream
from quarry.streaming.scoring import batch_metrics_stream, cumulative_metrics_stream, scoring_stream, set_aside_stream

FIELDS = [*TICKET_FEATURES, TICKET_TARGET]


def publish_tickets_job(spark: SparkSession, tables_dir: str, topic: str, rejected_path: str) -> None:
    """Publish each prepared ticket once as a delimited message keyed by its number.

    Rows with a comma or a double quote in a field cannot be framed unescaped; they are written
    to ``rejected_path`` with their reason instead.
    """
    prepared = prepare_ticket_training_table(read_table(spark, tables_dir, "tickets"))
    checked = prepared.withColumn("reason", delimiter_problem(FIELDS))
    checked.where(F.col("reason").isNotNull()).write.parquet(rejected_path)
    accepted = checked.where(F.col("reason").isNull())
    publish(accepted, topic, delimited_message(FIELDS), F.col(TICKET_KEY))


def publish_ticket_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared tickets published as delimited messages; returns them as read from the topic."""
    work = new_work_dir(spark, "ticket_topic")
    publish_tickets_job(spark, tables_dir, f"{work}/topic", f"{work}/rejected")
    return spark.read.parquet(f"{work}/topic").select(
        F.col("key").cast("string").cast("bigint").alias(TICKET_KEY), F.col("value").cast("string").alias("value")
    )


def decode_tickets(messages: DataFrame) -> DataFrame:
    """Message columns plus the nine decoded fields, ``valid`` and ``reason``."""
    return messages.select("*", parse_delimited(F.col("value"), FIELDS).alias("t")).select(
        *[c for c in messages.columns], "t.*"
    )


def parse_ticket_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delimited message split into its nine fields, flagged when malformed."""
    decoded = decode_tickets(read_table(spark, tables_dir, "ticket_messages"))
    return decoded.select("partition", "offset", *FIELDS, "valid")


def field_drift(messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """How far the values of each field in ``messages`` have moved from those in ``tickets``.

    One row per field: ``unseen_values`` (distinct values that no ticket has), ``unseen_messages`` (messages
    with such a value) and ``distance``, half the sum of the absolute differences between the shares of
    all values (null when either side has no rows). Values are counted in each task first.
    """

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return column_value_counts(rows, FIELDS).withColumnRenamed("n", name)

    both = counts(messages, "m").join(counts(tickets, "t"), ["column", "value"], "full").na.fill(0, ["m", "t"])
    n_messages, n_tickets = messages.count(), tickets.count()
    gap = F.abs(F.try_divide("m", F.lit(n_messages)) - F.try_divide("t", F.lit(n_tickets)))
    found = both.groupBy(F.col("column").alias("field")).agg(
        F.count_if(F.col("t") == 0).alias("unseen_values"), F.sum(F.when(F.col("t") == 0, F.col("m")).otherwise(0)).alias("unseen_messages"),
        (F.sum(gap) / 2).alias("distance"),
    )
    fields = messages.sparkSession.createDataFrame([(f,) for f in FIELDS], "field string")
    return fields.join(found, "field", "left").na.fill(0, ["unseen_values", "unseen_messages"])


def ticket_message_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the incoming ticket messages from the tickets that the precinct model learns from, field by field."""
    valid = decode_tickets(read_table(spark, tables_dir, "ticket_messages")).where("valid")
    return field_drift(valid, prepare_ticket_training_table(read_table(spark, tables_dir, "tickets")))


def ticket_replay_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish prepared tickets, read the topic back as a stream and recover the fields."""
    work = new_work_dir(spark, "ticket_replay")
    publish_tickets_job(spark, tables_dir, f"{work}/topic", f"{work}/rejected")
    decoded = decode_tickets(subscribe(spark, f"{work}/topic"))
    rows = decoded.select(F.col("key").cast("string").cast("bigint").alias(TICKET_KEY), *FIELDS)
    writer = rows.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
    run_until_done(writer)
    return spark.read.parquet(f"{work}/out")


def stream_ticket_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket messages that cannot be scored, with the reason, written by a stream to their own output."""
    work = new_work_dir(spark, "ticket_quarantine")
    set_aside_stream(table_stream(spark, tables_dir, "ticket_messages"), decode_tickets, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def score_tickets(model: PipelineModel):
    def score(valid: DataFrame) -> DataFrame:
        return model.transform(valid).select(
            *message_keys(valid), F.col(TICKET_TARGET).alias("target"), F.col(PREDICTED).alias("prediction")
        )

    return score


def stream_score_ticket_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valid message with the saved precinct model; malformed messages set aside."""
    model = PipelineModel.load(ticket_model_path(spark, tables_dir))
    work = new_work_dir(spark, "score_tickets")
    scoring_stream(
        table_stream(spark, tables_dir, "ticket_messages"), decode_tickets, score_tickets(model),
        f"{work}/scored", f"{work}/rejected", f"{work}/checkpoint", name="scored_tickets",
    )
    return spark.read.parquet(f"{work}/scored").drop("batch_id")


def stream_ticket_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, accuracy and weighted F1 of each non-empty micro-batch of scored messages."""
    model = PipelineModel.load(ticket_model_path(spark, tables_dir))
    work = new_work_dir(spark, "ticket_batch_metrics")
    batch_metrics_stream(
        table_stream(spark, tables_dir, "ticket_messages"), decode_tickets, score_tickets(model),
        "target", "prediction", f"{work}/out", f"{work}/checkpoint",
    )
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def stream_ticket_cumulative_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, accuracy and weighted F1 over all scored messages received so far."""
    model = PipelineModel.load(ticket_model_path(spark, tables_dir))
    work = new_work_dir(spark, "ticket_cumulative_metrics")
    cumulative_metrics_stream(
        table_stream(spark, tables_dir, "ticket_messages"), decode_tickets, score_tickets(model),
        "target", "prediction", f"{work}/out", f"{work}/checkpoint",
    )
    return latest_batch(spark.read.parquet(f"{work}/out"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_TEXT = "CASE WHEN TRY(decode(value)) IS NOT NULL THEN decode(value) END"
_PIECES = "string_split(substr(s, 2, length(s) - 2), ',')"
_VALID = (
    f"coalesce(length(s) >= 2 AND starts_with(s, '\"') AND ends_with(s, '\"') AND len({_PIECES}) = 11 "
    f"AND {_PIECES}[1] = '' AND {_PIECES}[11] = '', false)"
)

PARSE_TICKET_MESSAGES_SQL = f"""
SELECT partition, "offset", {", ".join(f"CASE WHEN v THEN p[{i + 2}] END AS {f}" for i, f in enumerate(FIELDS))}, v AS valid
FROM (SELECT partition, "offset", {_PIECES} AS p, {_VALID} AS v
      FROM (SELECT partition, "offset", {_TEXT} AS s FROM ticket_messages))
"""

STREAM_TICKET_QUARANTINE_SQL = f"""
SELECT partition, "offset",
       CASE WHEN s IS NULL THEN 'not_utf8'
            WHEN NOT coalesce(length(s) >= 2 AND starts_with(s, '"') AND ends_with(s, '"'), false) THEN 'not_framed'
            WHEN len({_PIECES}) <> 11 THEN 'wrong_field_count'
            ELSE 'not_framed' END AS reason,
       value
FROM (SELECT partition, "offset", value, {_TEXT} AS s FROM ticket_messages)
WHERE NOT {_VALID}
"""

_FILLED = ", ".join(f"coalesce({f}, 'NULL') AS {f}" for f in FIELDS)
_ACCEPTED = f"""
SELECT {TICKET_KEY}, {", ".join(FIELDS)} FROM (SELECT {TICKET_KEY}, {_FILLED} FROM tickets WHERE {TICKET_TARGET} IS NOT NULL)
WHERE NOT ({" OR ".join(f"contains({f}, ',') OR contains({f}, '\"')" for f in FIELDS)})
"""

PUBLISH_TICKET_MESSAGES_SQL = f"""
SELECT {TICKET_KEY}, '",' || concat_ws(',', {", ".join(FIELDS)}) || ',"' AS value FROM ({_ACCEPTED})
"""

TICKET_REPLAY_ROUND_TRIP_SQL = _ACCEPTED
