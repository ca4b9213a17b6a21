"""Jobs over flower measurements and the topic of JSON measurement messages.

Tables: ``measurements`` (specimen_id, four measurements as 32-bit floats, class, recorded_at)
and ``reading_messages`` (partition, offset, ts, value), a topic of JSON messages.

The classifiers share one repeatable 80/20 split by a hash of ``specimen_id``. Their input is
read through a SQL view with a not-null filter that reaches the Parquet scan; rows holding a NaN
measurement are then left out, because no classifier can use them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import MEASUREMENTS, SPECIES, parse_reading, reading_from_json, reading_json
from quarry.functions.messages import match_flag
from quarry.operators.cleaning import sql_over_view, where_all_present
from quarry.operators.features import class_index, min_max_scaled
from quarry.operators.models import PREDICTED, accuracy, fit_classifier, numeric_features, species_classifiers
from quarry.operators.ranking import top_n_per_group
from quarry.operators.split import assign_parts
from quarry.session import materialize, new_work_dir, save_model, saved_model, saved_model_path
from quarry.sources.files import read_csv_declared
from quarry.sources.sinks import write_csv
from quarry.sources.tables import read_table, table_path
from quarry.sources.topic import message_keys, publish, subscribe
from quarry.streaming.alarms import alarm_summary, miss_alarm_stream
from quarry.streaming.runner import run_until_done, table_stream
from quarry.streaming.scoring import scoring_stream, set_aside_stream

KEY = "specimen_id"
FIVE = [*MEASUREMENTS, SPECIES]
TRAIN_SHARE = 0.8
SPLIT_SEED = 42
FOREST = "random_forest"


def measurements_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all five fields present (NaN counts as present), through a SQL view."""
    present = " AND ".join(f"`{c}` IS NOT NULL" for c in FIVE)
    return sql_over_view(read_table(spark, tables_dir, "measurements"), f"SELECT * FROM {{rows}} WHERE {present}")


def filtered_species_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with sepal width above 3, petal length below 2 and class Flora-caspica.

    Spark orders NaN above every number, so NaN is excluded explicitly: it satisfies no bound.
    """
    m = read_table(spark, tables_dir, "measurements")
    cond = (
        (F.col("sepal_width") > 3) & ~F.isnan("sepal_width")
        & (F.col("petal_length") < 2) & ~F.isnan("petal_length")
        & (F.col(SPECIES) == "Flora-caspica")
    )
    return m.where(cond).agg(F.count(F.lit(1)).alias("n"))


def species_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class text with its rows and label index, commonest first."""
    return class_index(measurements_not_null(spark, tables_dir), SPECIES)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all five fields present and no NaN measurement."""
    rows = measurements_not_null(spark, tables_dir)
    for m in MEASUREMENTS:
        rows = rows.where(~F.isnan(m))
    return rows


def scaled_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measurements min-max scaled to [0, 1] over rows where all four are numbers."""
    rows = where_all_present(read_table(spark, tables_dir, "measurements"), MEASUREMENTS)
    for m in MEASUREMENTS:
        rows = rows.where(~F.isnan(m))
    return min_max_scaled(rows, MEASUREMENTS, KEY)


# ---------------------------------------------------------------- classifiers


def species_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with ``part`` train (about 80%) or test, by a hash of the specimen id."""
    return assign_parts(_usable(spark, tables_dir), KEY, [("train", TRAIN_SHARE), ("test", 1 - TRAIN_SHARE)], SPLIT_SEED)


def _split_tables(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The split rows written once to shared storage, and its train (cached for the fits) and test parts."""
    split = materialize(species_split(spark, tables_dir).select(KEY, *FIVE, "part"), f"{work}/split")
    train = split.where(F.col("part") == "train").drop("part").persist()
    test = split.where(F.col("part") == "test").drop("part")
    return split, train, test


def fit_species_model(train: DataFrame, name: str) -> PipelineModel:
    classifier, scaled = species_classifiers()[name]
    return fit_classifier(train, SPECIES, numeric_features(MEASUREMENTS, scaled), classifier)


def _predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(KEY, F.col(SPECIES).alias("label"), F.col(PREDICTED).alias("prediction"))


def compare_species_classifiers_job(spark: SparkSession, tables_dir: str, work: str, place: str, parallelism: int = 4) -> DataFrame:
    """Train the four classifiers on one split; report train and test accuracy; save the forest below ``place``.

    The fits are independent, so up to ``parallelism`` of them run as concurrent Spark jobs on
    the cached training rows. Each model scores the whole split once; one aggregate yields both
    accuracies.
    """
    split, train, _ = _split_tables(spark, tables_dir, work)
    names = list(species_classifiers())
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = dict(zip(names, pool.map(lambda name: fit_species_model(train, name), names)))
    hit = F.when(F.col(SPECIES) == F.col(PREDICTED), 1.0).otherwise(0.0)
    results = [
        models[name].transform(split).agg(
            F.avg(F.when(F.col("part") == "train", hit)).alias("train_accuracy"),
            F.avg(F.when(F.col("part") == "test", hit)).alias("test_accuracy"),
        ).select(F.lit(name).alias("model"), "train_accuracy", "test_accuracy")
        for name in names
    ]
    combined = results[0]
    for r in results[1:]:
        combined = combined.unionByName(r)
    out = materialize(combined, f"{work}/accuracy")
    _save_forest(spark, models[FOREST], place, out.where(F.col("model") == FOREST).first()["test_accuracy"])
    train.unpersist()
    return out


def _save_forest(spark: SparkSession, model: PipelineModel, place: str, test_accuracy: float | None) -> str:
    figures = {} if test_accuracy is None else {"test_accuracy": test_accuracy}
    return save_model(spark, model, place, **figures)


def _forest_place(spark: SparkSession, tables_dir: str) -> str:
    return saved_model_path(spark, "species-forest", read_table(spark, tables_dir, "measurements"))


def compare_species_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test accuracy of four species classifiers on a shared split.

    The forest is saved where the scoring jobs look for it.
    """
    work = new_work_dir(spark, "species_classifiers")
    return compare_species_classifiers_job(spark, tables_dir, work, _forest_place(spark, tables_dir))


def species_forest(spark: SparkSession, tables_dir: str) -> tuple[str, float | None]:
    """Path and test accuracy of the saved species forest for these measurements.

    It is trained only if no application has saved it yet. Without test rows the accuracy is None.
    """
    place = _forest_place(spark, tables_dir)
    saved = saved_model(spark, place)
    if saved is None:
        _, train, test = _split_tables(spark, tables_dir, new_work_dir(spark, "species_forest"))
        model = fit_species_model(train, FOREST)
        _save_forest(spark, model, place, accuracy(model.transform(test), SPECIES).first()["accuracy"])
        train.unpersist()
        saved = saved_model(spark, place)
    return saved[0], saved[1].get("test_accuracy")


def species_forest_path(spark: SparkSession, tables_dir: str) -> str:
    return species_forest(spark, tables_dir)[0]


def _test_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    work = new_work_dir(spark, f"species_{name}")
    _, train, test = _split_tables(spark, tables_dir, work)
    model = fit_species_model(train, name)
    out = materialize(_predictions(model, test), f"{work}/predictions")
    train.unpersist()
    return out


def species_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of an elastic-net multinomial logistic regression on scaled measurements."""
    return _test_predictions(spark, tables_dir, "logistic_regression")


def species_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 decision tree."""
    return _test_predictions(spark, tables_dir, "decision_tree")


def species_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of one binary logistic model per class on scaled measurements."""
    return _test_predictions(spark, tables_dir, "one_vs_rest")


def species_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a 13-tree forest, made by the saved and reloaded model."""
    work = new_work_dir(spark, "species_random_forest")
    _, train, test = _split_tables(spark, tables_dir, work)
    path = f"{work}/{FOREST}"
    fit_species_model(train, FOREST).save(path)
    train.unpersist()
    return materialize(_predictions(PipelineModel.load(path), test), f"{work}/predictions")


def species_prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two commonest predictions of the saved forest within each true species of the held-out split."""
    forest = PipelineModel.load(species_forest_path(spark, tables_dir))
    test = species_split(spark, tables_dir).where(F.col("part") == "test")
    pairs = _predictions(forest, test).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(pairs, ["label"], [F.col("n").desc(), F.col("prediction").asc()], 2)
    return top.select("label", F.col("rank").cast("int").alias("rank"), "prediction", "n")


def measurement_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurements written as CSV and read back with declared types; lines that don't fit are set aside."""
    work, measurements = new_work_dir(spark, "measurement_csv"), read_table(spark, tables_dir, "measurements")
    write_csv(measurements, f"{work}/measurements")
    rows, others = read_csv_declared(spark, f"{work}/measurements", measurements.schema, f"{work}/parsed")
    others.write.parquet(f"{work}/set_aside")
    return rows


# ---------------------------------------------------------------- quantiles

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
#: Size of the sketches; their ranks are off by less than 0.5% of the values, also after merging.
SKETCH_SIZE = 800


def utc_month(moment: F.Column) -> F.Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")


def monthly_summaries(measurements: DataFrame) -> DataFrame:
    """Count, extremes and quantile sketch of each measurement in each month; nulls and NaN are left out."""
    long = measurements.select(utc_month(F.col("recorded_at")).alias("month"), *MEASUREMENTS).unpivot(
        "month", MEASUREMENTS, "measurement", "value"
    )
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("month", "measurement").agg(
        F.count("value").alias("n"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
        F.kll_sketch_agg_float("value", SKETCH_SIZE).alias("sketch"),
    )


def measurement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of each measurement by month and overall; the overall ones come from the stored monthly summaries."""
    summaries = materialize(
        monthly_summaries(read_table(spark, tables_dir, "measurements")), f"{new_work_dir(spark, 'monthly_summaries')}/table"
    )
    overall = summaries.groupBy("measurement").agg(
        F.sum("n").alias("n"), F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
        F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch"),
    )
    every = summaries.unionByName(overall.withColumn("month", F.lit("all")))
    at = {f"q{round(q * 100):02}": F.kll_sketch_get_quantile_float("sketch", F.lit(q)).alias(f"q{round(q * 100):02}") for q in QUANTILES}
    return every.select("month", "measurement", "n", "minimum", *at.values(), "maximum")


# ---------------------------------------------------------------- messages


def reading_messages_of(measurements: DataFrame) -> DataFrame:
    """``specimen_id, value``: each measurement row as a JSON message text."""
    return measurements.select(KEY, reading_json(FIVE).alias("value"))


def publish_readings_job(spark: SparkSession, tables_dir: str, topic: str) -> None:
    """Publish every measurement row once as a UTF-8 JSON message keyed by its specimen id."""
    schema = "specimen_id bigint, sepal_length float, sepal_width float, petal_length float, petal_width float, `class` string, recorded_at timestamp"
    measurements = spark.read.schema(schema).parquet(table_path(tables_dir, "measurements"))
    messages = reading_messages_of(measurements)
    publish(messages, topic, F.col("value"), F.col(KEY))


def publish_reading_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements published as JSON messages; returns the messages as read from the topic."""
    topic = f"{new_work_dir(spark, 'reading_topic')}/topic"
    publish_readings_job(spark, tables_dir, topic)
    return spark.read.parquet(topic).select(
        F.col("key").cast("string").cast("bigint").alias(KEY), F.col("value").cast("string").alias("value")
    )


def reading_replay_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish measurements, read the topic back as a stream and recover the typed rows."""
    work = new_work_dir(spark, "reading_replay")
    publish_readings_job(spark, tables_dir, f"{work}/topic")
    parsed = subscribe(spark, f"{work}/topic").select(
        F.col("key").cast("string").cast("bigint").alias(KEY),
        reading_from_json(F.col("value").cast("string")).alias("r"),
    ).select(KEY, "r.*")
    writer = parsed.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
    run_until_done(writer)
    return spark.read.parquet(f"{work}/out")


def decode_readings(messages: DataFrame) -> DataFrame:
    """The message keys, ``value``, the decoded fields, ``valid`` and ``reason``."""
    keys = message_keys(messages)
    return messages.select(*keys, "value", parse_reading(F.col("value")).alias("r")).select(*keys, "value", "r.*")


def parse_reading_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON measurement message decoded into typed columns and a validity flag."""
    decoded = decode_readings(read_table(spark, tables_dir, "reading_messages"))
    return decoded.select("partition", "offset", *MEASUREMENTS, SPECIES, "valid")


def stream_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be scored, with the reason, written by a stream to their own output."""
    work = new_work_dir(spark, "reading_quarantine")
    set_aside_stream(table_stream(spark, tables_dir, "reading_messages"), decode_readings, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def score_readings(model: PipelineModel):
    def score(valid: DataFrame) -> DataFrame:
        scored = model.transform(valid)
        return scored.select(
            *message_keys(valid), F.col(SPECIES).alias("true_label"), F.col(PREDICTED).alias("predicted_label"),
            match_flag(F.col(PREDICTED), F.col(SPECIES)).alias("accuracy"),
        )

    return score


def stream_score_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valid JSON message with the saved forest and flag matches; bad messages set aside."""
    model = PipelineModel.load(species_forest_path(spark, tables_dir))
    work = new_work_dir(spark, "score_readings")
    scoring_stream(
        table_stream(spark, tables_dir, "reading_messages"), decode_readings, score_readings(model),
        f"{work}/scored", f"{work}/rejected", f"{work}/checkpoint", name="scored_readings",
    )
    return spark.read.parquet(f"{work}/scored").drop("batch_id")


def stream_accuracy_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms per topic partition, raised when the saved forest misses more messages than it did in its test."""
    path, tested = species_forest(spark, tables_dir)
    work = new_work_dir(spark, "accuracy_alarm")
    miss_alarm_stream(
        table_stream(spark, tables_dir, "reading_messages"), decode_readings, score_readings(PipelineModel.load(path)),
        1 - (1.0 if tested is None else tested), f"{work}/out", f"{work}/checkpoint",
    )
    return alarm_summary(spark, f"{work}/out")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

_PRESENT = " AND ".join(f'"{c}" IS NOT NULL' for c in FIVE)

MEASUREMENTS_NOT_NULL_SQL = f"SELECT * FROM measurements WHERE {_PRESENT}"

# A round trip through the topic returns the source rows unchanged (NaN included).
READING_REPLAY_ROUND_TRIP_SQL = 'SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, "class" FROM measurements'

FILTERED_SPECIES_COUNT_SQL = """
SELECT count(*) AS n FROM measurements
WHERE sepal_width > 3 AND NOT isnan(sepal_width) AND petal_length < 2 AND NOT isnan(petal_length)
  AND "class" = 'Flora-caspica'
"""

SPECIES_INDEX_SQL = f"""
SELECT "class", n, CAST(row_number() OVER (ORDER BY n DESC, "class") - 1 AS INTEGER) AS label_index
FROM (SELECT "class", count(*) AS n FROM measurements WHERE {_PRESENT} GROUP BY 1)
"""

_NUMBERS = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASUREMENTS)

SCALED_MEASUREMENTS_SQL = f"""
WITH r AS (SELECT * FROM measurements WHERE {_NUMBERS}),
b AS (SELECT {", ".join(f"min(CAST({m} AS DOUBLE)) AS lo_{m}, max(CAST({m} AS DOUBLE)) AS hi_{m}" for m in MEASUREMENTS)} FROM r)
SELECT specimen_id, {", ".join(
    f"CASE WHEN hi_{m} = lo_{m} THEN 0.5 ELSE (CAST({m} AS DOUBLE) - lo_{m}) / (hi_{m} - lo_{m}) END AS {m}" for m in MEASUREMENTS)}
FROM r, b
"""

_TEXT = "CASE WHEN TRY(decode(value)) IS NOT NULL THEN decode(value) END"
_JSON_NUMBER = "json_type(s, '$.{m}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
_IS_OBJECT = "CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END"
_VALID = f"CASE WHEN {_IS_OBJECT} THEN (" + " AND ".join(_JSON_NUMBER.format(m=m) for m in MEASUREMENTS) + ") ELSE false END"

PARSE_READING_MESSAGES_SQL = f"""
SELECT partition, "offset",
       {", ".join(f"CASE WHEN v THEN CAST(json_extract(s, '$.{m}') AS FLOAT) END AS {m}" for m in MEASUREMENTS)},
       CASE WHEN v THEN json_extract_string(s, '$.class') END AS "class",
       v AS valid
FROM (SELECT partition, "offset", s, coalesce({_VALID}, false) AS v FROM (SELECT partition, "offset", {_TEXT} AS s FROM reading_messages))
"""

STREAM_READING_QUARANTINE_SQL = f"""
SELECT partition, "offset",
       CASE WHEN s IS NULL THEN 'not_utf8'
            WHEN NOT ({_IS_OBJECT}) THEN 'not_json'
            ELSE 'missing_field' END AS reason,
       value
FROM (SELECT partition, "offset", value, {_TEXT} AS s FROM reading_messages)
WHERE NOT coalesce({_VALID}, false)
"""
