"""Jobs over parking tickets: profiling, cleaning, the training table, vocabularies, splits,
the precinct classifier and baselines built from the location column.

The ``tickets`` table is raw parking tickets read from a headered CSV: ``summons_number`` is a
number, every other column is text. The classifier predicts ``violation_precinct`` from eight
categorical features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import (
    NULL_TEXT,
    SPARSE_TICKET_COLUMNS,
    TICKET_FEATURES,
    TICKET_KEY,
    TICKET_TARGET,
    clean_tickets,
    fill_text_nulls,
    prepare_ticket_training_table as prepare,
    repeatable_sample,
)
from quarry.operators.dependencies import column_dependencies, value_combinations
from quarry.operators.features import fit_indexers, one_hot_positions, vocabulary
from quarry.operators.metrics import METRICS_FROM_PAIRS_SQL, confusion_counts, metrics_from_confusion
from quarry.operators.models import PREDICTED, categorical_features, fit_classifier
from quarry.operators.profile import (
    approx_distinct_counts,
    column_value_counts,
    distinct_counts,
    is_missing,
    null_profile,
    profile_from_value_counts,
)
from quarry.operators.ranking import ordered_positions, top_n_per_group
from quarry.operators.split import assign_parts, hash_bucket, split_sql
from quarry.session import materialize, new_work_dir, save_model, saved_model, saved_model_path
from quarry.sources.files import read_csv_text, scan_csv_text
from quarry.sources.sinks import write_csv
from quarry.sources.tables import read_table

# Shares of the repeatable ticket split: 1% train, 0.1% validation, the rest unused.
TICKET_PARTS = [("train", 0.01), ("validation", 0.001), ("rest", 0.989)]
SPLIT_SEED = 42
SAMPLE_SIZE = 150


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(_tickets(spark, tables_dir))


# ---------------------------------------------------------------- profiling and cleaning


def clean_ticket_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets without the 19 sparse columns, text nulls replaced by ``NULL``."""
    return clean_tickets(_tickets(spark, tables_dir))


def ticket_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null, or text reading as NaN) of every ticket column."""
    return null_profile(_tickets(spark, tables_dir))


def ticket_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of every ticket column, null counted as a value."""
    return distinct_counts(_tickets(spark, tables_dir))


def approx_ticket_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every ticket column, in one pass (about 0.8% standard error)."""
    return approx_distinct_counts(_tickets(spark, tables_dir))


def target_sorted_distinct_of(tickets: DataFrame) -> DataFrame:
    """Distinct targets with their row count and 1-based position in text order."""
    counts = tickets.where(F.col(TICKET_TARGET).isNotNull()).groupBy(TICKET_TARGET).agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_positions(counts, [F.col(TICKET_TARGET).asc()], "position")
    return ranked.select(TICKET_TARGET, "n", F.col("position").cast("int").alias("position"))


def target_sorted_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct precinct targets in text order ("10" before "2"), with counts."""
    return target_sorted_distinct_of(_tickets(spark, tables_dir))


def explore_tickets_of(tickets: DataFrame, work: str) -> DataFrame:
    """The pre-training profile of a ticket table, every value read as text, in one pass.

    Only tickets with a target are profiled. The table is reduced once to the count of every
    distinct value of every column (written to ``<work>/value_counts``); missing values, distinct
    values of the kept columns after nulls are filled (a null and the text ``NULL`` merge), and the
    sorted list of targets (``<work>/targets``) all come from that table, so the tickets are
    scanned a single time.
    """
    columns = list(tickets.columns)
    with_target = tickets.where(F.col(TICKET_TARGET).isNotNull())
    # Of a sparse column only the missing values count, so its other values are all sent as one.
    text = with_target.select(*[
        F.when(~is_missing(tickets, c), F.lit("")).alias(c) if c in SPARSE_TICKET_COLUMNS else F.col(c).cast("string").alias(c)
        for c in columns
    ])
    counts = materialize(column_value_counts(text, columns), f"{work}/value_counts")
    targets = counts.where((F.col("column") == TICKET_TARGET) & F.col("value").isNotNull())
    ranked = ordered_positions(targets.select(F.col("value").alias(TICKET_TARGET), "n"), [F.col(TICKET_TARGET).asc()], "position")
    ranked.select(TICKET_TARGET, "n", F.col("position").cast("int").alias("position")).write.parquet(f"{work}/targets")
    kept = [c for c in columns if c not in SPARSE_TICKET_COLUMNS]
    profile = profile_from_value_counts(counts, NULL_TEXT, kept).select(
        "column", "missing", F.col("column").isin(SPARSE_TICKET_COLUMNS).alias("dropped"), "distinct"
    )
    return materialize(profile, f"{work}/profile")


def explore_ticket_files(spark: SparkSession, csv_paths: str | list[str], work: str) -> DataFrame:
    """Profile ticket CSV files (paths or globs) read with header names and every value as text."""
    return explore_tickets_of(scan_csv_text(spark, csv_paths), work)


def explore_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile before training: missing values per column, and distinct values of kept columns."""
    return explore_tickets_of(_tickets(spark, tables_dir), new_work_dir(spark, "explore_tickets"))


def prepare_ticket_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table: tickets with a target, nulls filled, eight features and the target.

    Written to shared storage for training and publishing; the written table is returned.
    """
    return materialize(_prepared(spark, tables_dir), f"{new_work_dir(spark, 'prepared_tickets')}/table")


# ---------------------------------------------------------------- location baseline


def location_pairs(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col(TICKET_TARGET).isNotNull()).select(
        TICKET_TARGET, F.coalesce(F.col("violation_location"), F.lit(NULL_TEXT)).alias("violation_location")
    )


def location_precinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pair of precinct target and violation location (null location as ``NULL``)."""
    return confusion_counts(location_pairs(_tickets(spark, tables_dir)), TICKET_TARGET, "violation_location")


def top2_locations_per_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two locations seen most often with each precinct target."""
    pairs = location_precinct_counts(spark, tables_dir)
    top = top_n_per_group(pairs, [TICKET_TARGET], [F.col("n").desc(), F.col("violation_location").asc()], 2)
    return top.select(TICKET_TARGET, F.col("rank").cast("int").alias("rank"), "violation_location", "n")


def location_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the violation location used as a precinct prediction."""
    counts = location_precinct_counts(spark, tables_dir)
    return metrics_from_confusion(counts, TICKET_TARGET, "violation_location")


# ---------------------------------------------------------------- vocabularies and encodings


def ticket_split_of(prepared: DataFrame) -> DataFrame:
    return assign_parts(prepared, TICKET_KEY, TICKET_PARTS, SPLIT_SEED)


def ticket_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (1%), validation (0.1%) or rest for each prepared ticket, by a hash of its number."""
    return ticket_split_of(_prepared(spark, tables_dir)).select(TICKET_KEY, "part")


def ticket_feature_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index vocabulary of each of the eight features, commonest value first."""
    return vocabulary(_prepared(spark, tables_dir), TICKET_FEATURES)


def ticket_feature_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared ticket's features as the positions set in its concatenated one-hot blocks."""
    prepared = _prepared(spark, tables_dir)
    indexers = fit_indexers(prepared, TICKET_FEATURES)
    encoded, size = one_hot_positions(indexers.transform(prepared), indexers)
    return encoded.select(TICKET_KEY, F.lit(size).cast("int").alias("size"), "active")


def ticket_index_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's index in the label vocabulary mapped back to its text."""
    prepared = _prepared(spark, tables_dir)
    labels = StringIndexer(inputCol=TICKET_TARGET, outputCol="label_index", stringOrderType="frequencyDesc").fit(prepared)
    back = IndexToString(inputCol="label_index", outputCol="label_text", labels=labels.labels)
    mapped = back.transform(labels.transform(prepared.select(TICKET_TARGET)))
    return (
        mapped.groupBy(F.col("label_index").cast("int").alias("label_index"))
        .agg(F.min("label_text").alias(TICKET_TARGET))
    )


def ticket_publish_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fixed batch of 150 prepared tickets for a demonstration replay.

    Rows are ordered by a hash of their content (then by the content itself) and the first 150
    are kept: a top-k that every task computes locally, so no full sort happens.
    """
    return repeatable_sample(_prepared(spark, tables_dir), SAMPLE_SIZE)


# ---------------------------------------------------------------- the precinct classifier

def _split_tables(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Train and validation rows, written once to shared storage and cached for the fit."""
    parts = ticket_split_of(_prepared(spark, tables_dir)).where(F.col("part") != "rest")
    parts = materialize(parts, f"{work}/split")
    train = parts.where(F.col("part") == "train").drop("part").persist()
    validation = parts.where(F.col("part") == "validation").drop("part")
    return train, validation


def _evaluate(model: PipelineModel, rows: DataFrame, split: str) -> DataFrame:
    labels = model.stages[-1].getLabels()
    scored = model.transform(rows.where(F.col(TICKET_TARGET).isin(labels)))
    m = metrics_from_confusion(confusion_counts(scored, TICKET_TARGET, PREDICTED), TICKET_TARGET, PREDICTED)
    return m.select(F.lit(split).alias("split"), "rows", "accuracy", F.col("f1_by_true").alias("weighted_f1"))


def train_ticket_model_job(spark: SparkSession, tables_dir: str, work: str, place: str) -> tuple[str, DataFrame]:
    """Fit the precinct model, save it below ``place`` and reload it; return its path and train/validation metrics.

    Feature vocabularies and the label index are fitted on the 1% training split only. Rows whose
    target was not seen in training are left out of the evaluation.
    """
    train, validation = _split_tables(spark, tables_dir, work)
    model = fit_classifier(train, TICKET_TARGET, categorical_features(TICKET_FEATURES), LogisticRegression())
    path = save_model(spark, model, place)
    reloaded = PipelineModel.load(path)
    metrics = _evaluate(reloaded, train, "train").unionByName(_evaluate(reloaded, validation, "validation"))
    metrics = materialize(metrics, f"{work}/metrics")
    train.unpersist()
    return path, metrics


def train_ticket_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the precinct classifier on 1% of prepared tickets and report train/validation quality.

    The model is saved where the scoring jobs look for it.
    """
    place = saved_model_path(spark, "precincts", _tickets(spark, tables_dir))
    return train_ticket_model_job(spark, tables_dir, new_work_dir(spark, "ticket_model"), place)[1]


def ticket_model_path(spark: SparkSession, tables_dir: str) -> str:
    """The saved precinct model for these tickets; trained only if no application has saved it yet."""
    place = saved_model_path(spark, "precincts", _tickets(spark, tables_dir))
    saved = saved_model(spark, place)
    return saved[0] if saved else train_ticket_model_job(spark, tables_dir, new_work_dir(spark, "ticket_model"), place)[0]


def predict_missing_precincts(tickets: DataFrame, model_path: str) -> DataFrame:
    """``summons_number`` and ``predicted_precinct`` of every ticket without a precinct, by a saved model."""
    lacking = tickets.where(F.col(TICKET_TARGET).isNull()).select(TICKET_KEY, *TICKET_FEATURES)
    scored = PipelineModel.load(model_path).transform(fill_text_nulls(lacking))
    return scored.select(TICKET_KEY, F.col(PREDICTED).alias("predicted_precinct"))


def fill_missing_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A precinct for every ticket that lacks one, predicted by the saved precinct model."""
    return predict_missing_precincts(read_table(spark, tables_dir, "tickets"), ticket_model_path(spark, tables_dir))


REGULARIZATIONS = (0.0, 0.001, 0.01, 0.1)


def tune_ticket_model_job(spark: SparkSession, tables_dir: str, work: str, folds: int = 3, parallelism: int = 4) -> DataFrame:
    """Cross-validate the precinct model's L2 regularization; save the best one at ``<work>/model``.

    Each fold is predicted by models fitted, vocabularies included, on the other folds. Up to
    ``parallelism`` fits run as concurrent Spark jobs on the cached training rows.
    """
    train, _ = _split_tables(spark, tables_dir, work)
    folded = train.withColumn("fold", hash_bucket(F.col(TICKET_KEY), seed=7) % folds).persist()

    def fit(rows: DataFrame, strength: float) -> PipelineModel:
        features = categorical_features(TICKET_FEATURES)
        return fit_classifier(rows, TICKET_TARGET, features, LogisticRegression(regParam=strength))

    def hits(setting: tuple[float, int]) -> int:
        strength, fold = setting
        others, own = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        if others.isEmpty() or own.isEmpty():
            return 0
        return fit(others, strength).transform(own).where(F.col(TICKET_TARGET) == F.col(PREDICTED)).count()

    settings = [(strength, fold) for strength in REGULARIZATIONS for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        right = list(pool.map(hits, settings))
    n = max(folded.count(), 1)
    accuracy = {s: sum(h for (own, _), h in zip(settings, right) if own == s) / n for s in REGULARIZATIONS}
    best = max(REGULARIZATIONS, key=lambda s: (accuracy[s], s))
    fit(train, best).save(f"{work}/model")
    folded.unpersist()
    train.unpersist()
    rows = [(s, accuracy[s], s == best) for s in REGULARIZATIONS]
    return spark.createDataFrame(rows, "regularization double, accuracy double, chosen boolean")


def tune_ticket_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of the precinct model for four strengths of regularization."""
    return tune_ticket_model_job(spark, tables_dir, new_work_dir(spark, "tuned_ticket_model"))


def ticket_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tickets written as CSV files with headers and read back through one pattern, all as text."""
    folder = f"{new_work_dir(spark, 'ticket_csv')}/tickets"
    write_csv(read_table(spark, tables_dir, "tickets"), folder)
    return read_csv_text(spark, f"{folder}/part-*.csv")


def ticket_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation tickets per pair of true and predicted precinct, for the saved model."""
    model = PipelineModel.load(ticket_model_path(spark, tables_dir))
    labels = model.stages[-1].getLabels()
    validation = ticket_split_of(_prepared(spark, tables_dir)).where(F.col("part") == "validation")
    scored = model.transform(validation.where(F.col(TICKET_TARGET).isin(labels)))
    return confusion_counts(scored, TICKET_TARGET, PREDICTED).withColumnRenamed(PREDICTED, "prediction")


# ---------------------------------------------------------------- what the columns say about each other


def ticket_column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each text column of the cleaned tickets determines each other one."""
    cleaned = clean_ticket_columns(spark, tables_dir)
    return column_dependencies(cleaned, [c for c in cleaned.columns if c != TICKET_KEY])


def ticket_value_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of features and precinct that occur together in at least 5% of the prepared tickets."""
    return value_combinations(_prepared(spark, tables_dir), [*TICKET_FEATURES, TICKET_TARGET])


def feature_importance(rows: DataFrame, model: PipelineModel, features: list[str], target: str) -> DataFrame:
    """How the accuracy of a saved model falls when it can't see one of its features.

    The feature gets a value that training never saw. Equal rows are counted first and scored once. Returns ``feature,
    rows, accuracy, accuracy_without, accuracy_drop``; without rows the last three are null.
    """
    unseen = F.lit("\x00 unseen")
    distinct = rows.groupBy(*features, target).agg(F.count(F.lit(1)).alias("n"))
    hidden = distinct.withColumn("hidden", F.explode(F.array(*map(F.lit, ["", *features]))))
    hidden = hidden.withColumns({c: F.when(F.col("hidden") == c, unseen).otherwise(F.col(c)) for c in features})
    right = F.when(F.col(target) == F.col(PREDICTED), F.col("n")).otherwise(0)
    scored = model.transform(hidden).groupBy("hidden").agg(F.sum(right).alias("right"), F.sum("n").alias("n"))
    figures = scored.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("rows"),
        F.map_from_entries(F.collect_list(F.struct("hidden", F.col("right") / F.col("n")))).alias("shares"),
    )
    whole, without = F.try_element_at("shares", F.lit("")), F.try_element_at("shares", F.col("feature"))
    return figures.withColumn("feature", F.explode(F.array(*map(F.lit, features)))).select(
        "feature", "rows", whole.alias("accuracy"), without.alias("accuracy_without"), (whole - without).alias("accuracy_drop")
    )


def ticket_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the saved precinct model relies on each feature, over the tickets that it wasn't trained on."""
    model = PipelineModel.load(ticket_model_path(spark, tables_dir))
    rest = ticket_split_of(_prepared(spark, tables_dir)).where(F.col("part") != "train")
    known = rest.where(F.col(TICKET_TARGET).isin(model.stages[-1].getLabels()))
    return feature_importance(known, model, TICKET_FEATURES, TICKET_TARGET)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

# Columns of the tickets table, in table order.
TICKET_COLUMNS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date", "violation_code",
    "vehicle_body_type", "vehicle_make", "issuing_agency", "street_code1", "violation_location",
    "violation_precinct", "issuer_precinct", "issuer_code", "issuer_command", "issuer_squad",
    "violation_time", "time_first_observed", "violation_county", "violation_in_front_of_or_opposite",
    "house_number", "street_name", "intersecting_street", "date_first_observed", "law_section",
    "sub_division", "violation_legal_code", "days_parking_in_effect", "from_hours_in_effect",
    "to_hours_in_effect", "vehicle_color", "unregistered_vehicle", "vehicle_year", "meter_number",
    "feet_from_curb", "violation_post_code", "violation_description",
    "no_standing_or_stopping_violation", "hydrant_violation", "double_parking_violation", "latitude",
    "longitude", "community_board", "community_council", "census_tract", "bin", "bbl", "nta",
]
_KEPT = [c for c in TICKET_COLUMNS if c not in SPARSE_TICKET_COLUMNS]
_TEXT = [c for c in TICKET_COLUMNS if c != TICKET_KEY]


def _filled(cols: list[str]) -> str:
    return ", ".join(c if c == TICKET_KEY else f"coalesce({c}, 'NULL') AS {c}" for c in cols)


def _missing(c: str) -> str:
    if c == TICKET_KEY:
        return f"count_if({c} IS NULL)"
    return f"count_if({c} IS NULL OR regexp_matches({c}, '^\\s*[+-]?nan\\s*$', 'i'))"


def _rows_of(wide_sql: str, value: str, cols: list[str]) -> str:
    names = ", ".join(cols)
    return f'SELECT "column", CAST("{value}" AS BIGINT) AS "{value}" FROM (UNPIVOT ({wide_sql}) ON {names} INTO NAME "column" VALUE "{value}")'


CLEAN_TICKET_COLUMNS_SQL = f"SELECT {_filled(_KEPT)} FROM tickets"

_PREPARED_SQL = f"""
SELECT {_filled([TICKET_KEY, *TICKET_FEATURES, TICKET_TARGET])}
FROM tickets WHERE {TICKET_TARGET} IS NOT NULL
"""

PREPARE_TICKET_TRAINING_TABLE_SQL = _PREPARED_SQL

TICKET_NULL_PROFILE_SQL = _rows_of(
    "SELECT " + ", ".join(f"{_missing(c)} AS {c}" for c in TICKET_COLUMNS) + " FROM tickets", "missing", TICKET_COLUMNS
)

TICKET_COLUMN_CARDINALITY_SQL = _rows_of(
    "SELECT " + ", ".join(f"count(DISTINCT {c}) + CAST(count_if({c} IS NULL) > 0 AS BIGINT) AS {c}" for c in TICKET_COLUMNS) + " FROM tickets",
    "distinct", TICKET_COLUMNS,
)

_EXPLORE_MISSING = _rows_of(
    "SELECT " + ", ".join(f"{_missing(c)} AS {c}" for c in TICKET_COLUMNS) + f" FROM tickets WHERE {TICKET_TARGET} IS NOT NULL",
    "missing", TICKET_COLUMNS,
)
_EXPLORE_DISTINCT = _rows_of(
    "SELECT " + ", ".join(f"count(DISTINCT coalesce(CAST({c} AS VARCHAR), 'NULL')) AS {c}" for c in _KEPT)
    + f" FROM tickets WHERE {TICKET_TARGET} IS NOT NULL",
    "distinct", _KEPT,
)
_SPARSE_LIST = ", ".join(f"'{c}'" for c in SPARSE_TICKET_COLUMNS)

EXPLORE_TICKETS_SQL = f"""
SELECT m."column", m.missing, m."column" IN ({_SPARSE_LIST}) AS dropped, d."distinct"
FROM ({_EXPLORE_MISSING}) m LEFT JOIN ({_EXPLORE_DISTINCT}) d ON m."column" = d."column"
"""

TARGET_SORTED_DISTINCT_SQL = f"""
SELECT {TICKET_TARGET}, count(*) AS n, CAST(row_number() OVER (ORDER BY {TICKET_TARGET}) AS INTEGER) AS position
FROM tickets WHERE {TICKET_TARGET} IS NOT NULL GROUP BY {TICKET_TARGET}
"""

LOCATION_PRECINCT_COUNTS_SQL = f"""
SELECT {TICKET_TARGET}, coalesce(violation_location, 'NULL') AS violation_location, count(*) AS n
FROM tickets WHERE {TICKET_TARGET} IS NOT NULL GROUP BY ALL
"""

TOP2_LOCATIONS_PER_PRECINCT_SQL = f"""
SELECT {TICKET_TARGET}, rank, violation_location, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {TICKET_TARGET} ORDER BY n DESC, violation_location) AS INTEGER) AS rank
  FROM ({LOCATION_PRECINCT_COUNTS_SQL})) WHERE rank <= 2
"""

LOCATION_BASELINE_METRICS_SQL = METRICS_FROM_PAIRS_SQL.format(
    label=TICKET_TARGET,
    prediction="violation_location",
    source=f"SELECT {TICKET_TARGET}, coalesce(violation_location, 'NULL') AS violation_location FROM tickets WHERE {TICKET_TARGET} IS NOT NULL",
)

_BUCKET = split_sql(TICKET_KEY, SPLIT_SEED)

TICKET_SPLIT_SQL = f"""
SELECT {TICKET_KEY}, CASE WHEN {_BUCKET} < 100 THEN 'train' WHEN {_BUCKET} < 110 THEN 'validation' ELSE 'rest' END AS part
FROM ({_PREPARED_SQL})
"""

_FEATURE_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(TICKET_FEATURES))

_VOCAB_SQL = f"""
SELECT feature, value, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS value_index
FROM (SELECT feature, value, count(*) AS n
      FROM (UNPIVOT ({_PREPARED_SQL}) ON {", ".join(TICKET_FEATURES)} INTO NAME feature VALUE value)
      GROUP BY ALL)
"""

TICKET_FEATURE_VOCAB_SQL = _VOCAB_SQL

TICKET_FEATURE_ENCODING_SQL = f"""
WITH prep AS (SELECT row_number() OVER () AS rid, * FROM ({_PREPARED_SQL})),
vocab AS ({_VOCAB_SQL}),
ord(feature, pos) AS (VALUES {_FEATURE_ORDER}),
sizes AS (SELECT o.feature, o.pos, count(v.value) AS k FROM ord o LEFT JOIN vocab v USING (feature) GROUP BY ALL),
offs AS (SELECT feature, k, coalesce(sum(k) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes),
cells AS (SELECT rid, feature, value FROM (UNPIVOT (SELECT rid, {", ".join(TICKET_FEATURES)} FROM prep)
          ON {", ".join(TICKET_FEATURES)} INTO NAME feature VALUE value)),
active AS (SELECT c.rid, list_sort(list(CAST(o.off + v.value_index AS INTEGER))) AS active
           FROM cells c JOIN vocab v USING (feature, value) JOIN offs o USING (feature) GROUP BY c.rid)
SELECT p.{TICKET_KEY}, CAST((SELECT sum(k) FROM sizes) AS INTEGER) AS size, a.active
FROM prep p JOIN active a USING (rid)
"""

TICKET_INDEX_TO_LABEL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {TICKET_TARGET}) - 1 AS INTEGER) AS label_index, {TICKET_TARGET}
FROM (SELECT {TICKET_TARGET}, count(*) AS n FROM ({_PREPARED_SQL}) GROUP BY ALL)
"""
