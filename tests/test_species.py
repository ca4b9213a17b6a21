"""Measurement jobs: SQL view source, counts, scaling, classifiers and JSON messages."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.functions.messages import parse_reading, reading_from_json, reading_json
from quarry.plans import species
from quarry.session import save_model, saved_model
from tests.oracle import assert_matches_sql

SQL_BACKED = [
    "measurements_not_null", "filtered_species_count", "species_index", "scaled_measurements",
    "parse_reading_messages", "stream_reading_quarantine",
]


@pytest.mark.parametrize("name", SQL_BACKED)
def test_species_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(species, name)(spark, sf001), getattr(species, name.upper() + "_SQL"), sf001)


def test_not_null_filter_reaches_the_scan(spark, sf001):
    plan = species.measurements_not_null(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sepal_length)" in plan


def test_scaler_does_not_clip_new_rows(spark):
    fit_rows = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    new_rows = spark.createDataFrame([(5.0, 9.0)], "a double, b double")
    assemble = VectorAssembler(inputCols=["a", "b"], outputCol="v")
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(assemble.transform(fit_rows))
    got = model.transform(assemble.transform(new_rows)).select(vector_to_array("s").alias("s")).first()["s"]
    assert got == [2.0, 0.5]


def test_classifiers_meet_their_accuracy_laws(spark, sf001):
    acc = {r["model"]: r for r in species.compare_species_classifiers(spark, sf001).collect()}
    assert set(acc) == {"logistic_regression", "decision_tree", "random_forest", "one_vs_rest"}
    assert acc["logistic_regression"]["test_accuracy"] >= 0.6
    for name in ("decision_tree", "random_forest", "one_vs_rest"):
        assert acc[name]["test_accuracy"] >= 0.85, (name, acc[name])
    split = species.species_split(spark, sf001)
    share = split.where(F.col("part") == "train").count() / split.count()
    assert abs(share - 0.8) <= 0.01 + 1e-9 or split.count() < 2000


@pytest.mark.parametrize("name", ["species_decision_tree", "species_random_forest", "species_one_vs_rest", "species_logistic_regression"])
def test_held_out_predictions(spark, sf001, name):
    preds = getattr(species, name)(spark, sf001)
    n = preds.count()
    hits = preds.where(F.col("label") == F.col("prediction")).count()
    floor = 0.6 if name == "species_logistic_regression" else 0.85
    assert hits / n >= floor
    test = species.species_split(spark, sf001).where(F.col("part") == "test")
    assert n == test.count()


def test_prediction_counts_laws(spark, sf001):
    top = species.species_prediction_counts(spark, sf001).collect()
    by_label = {}
    for r in top:
        by_label.setdefault(r["label"], {})[r["rank"]] = r["n"]
    for ranks in by_label.values():
        assert set(ranks) <= {1, 2}
        if 2 in ranks:
            assert ranks[1] >= ranks[2]


def test_json_encoding_rules(spark):
    rows = [(5.1, 3.5, None, float("nan"), 'Fl"ora é'), (0.1, 10.0, 1.0e-5, 2.0, None)]
    df = spark.createDataFrame(rows, "sepal_length float, sepal_width float, petal_length float, petal_width float, `class` string")
    values = [r[0] for r in df.select(reading_json()).collect()]
    assert values[0] == '{"sepal_length":5.1,"sepal_width":3.5,"petal_width":NaN,"class":"Fl\\"ora é"}'
    assert values[1].startswith('{"sepal_length":0.1,"sepal_width":10.0,')
    back = df.select(reading_from_json(reading_json()).alias("r")).select("r.*").collect()
    assert back[0]["sepal_length"] == pytest.approx(5.1) and back[0]["petal_length"] is None
    assert math.isnan(back[0]["petal_width"]) and back[0]["class"] == 'Fl"ora é'


def test_bad_messages_are_flagged_with_reasons(spark):
    # Made-up message payloads, including deliberately broken ones.
    payloads = [
        b'{"sepal_length":5.1,"sepal_width":3.5,"petal_length":1.4,"petal_width":0.2,"class":"Flora-alpina","note":"x"}',
        b"{bad", b"", b"\xffA", b"[1,2]",
        b'{"sepal_length":5.1,"sepal_width":"3.5","petal_length":1.4,"petal_width":0.2}',
        b'{"sepal_width":3.5,"petal_length":1.4,"petal_width":0.2,"class":"x"}',
        b'{"sepal_length":5,"sepal_width":3.5,"petal_length":1.4,"petal_width":0.2,"class":null}',
    ]
    good = b'{"sepal_length":5,"sepal_width":3.5,"petal_length":1.4,"petal_width":0.2,"class":7}'
    trailing = [good + b" trash", good + good, good + b"," + good, good + b"]", b'1,"w":' + good, good + b',"w":1', good + b"],["]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = df.select(parse_reading(F.col("value")).alias("r")).select("r.*").collect()
    assert [r["reason"] for r in got] == [None, "not_json", "not_json", "not_utf8", "not_json", "missing_field", "missing_field", None]
    assert got[0]["valid"] and got[0]["class"] == "Flora-alpina" and got[0]["sepal_length"] == pytest.approx(5.1)
    assert got[7]["valid"] and got[7]["class"] is None and got[7]["sepal_length"] == 5.0
    assert all(r["sepal_length"] is None for r in got[1:7])
    more = spark.createDataFrame([(p,) for p in (*trailing, b" \n" + good + b"\t ")], "value binary")
    *bad, spaced = more.select(parse_reading(F.col("value")).alias("r")).select("r.*").collect()
    assert [r["reason"] for r in bad] == ["not_json"] * len(trailing)
    assert spaced["valid"] and spaced["class"] is None  # a number is no class name


def test_publish_and_replay_return_the_source(spark, sf001):
    published = species.publish_reading_messages(spark, sf001)
    source = spark.read.parquet(f"{sf001}/measurements.parquet")
    assert published.count() == source.count()
    assert published.select("specimen_id").distinct().count() == source.count()
    replay = species.reading_replay_round_trip(spark, sf001)
    cols = ["specimen_id", "sepal_length", "sepal_width", "petal_length", "petal_width", "class"]
    # exceptAll compares NaN as equal to NaN, as the round trip requires.
    assert replay.select(cols).exceptAll(source.select(cols)).count() == 0
    assert source.select(cols).exceptAll(replay.select(cols)).count() == 0


def test_stream_scoring_law(spark, sf001):
    scored = species.stream_score_readings(spark, sf001)
    valid = species.parse_reading_messages(spark, sf001).where("valid")
    assert scored.count() == valid.count()
    known = ["Flora-alpina", "Flora-borealis", "Flora-caspica"]
    seen = scored.where(F.col("true_label").isin(known))
    assert seen.where(F.col("accuracy") == 100).count() / seen.count() >= 0.85


def test_model_scores_rows_without_a_target_and_unseen_labels_miss(spark):
    from quarry.operators.models import PREDICTED, accuracy

    rows = [(float(i % 3), float(i % 3) * 2.0, 1.0, 1.0, ["a", "b", "c"][i % 3]) for i in range(60)]
    train = spark.createDataFrame(rows, "sepal_length double, sepal_width double, petal_length double, petal_width double, `class` string")
    model = species.fit_species_model(train, "decision_tree")
    no_target = train.drop("class").limit(5)
    assert model.transform(no_target).select(PREDICTED).where(F.col(PREDICTED).isNull()).count() == 0
    unseen = spark.createDataFrame([(0.0, 0.0, 1.0, 1.0, "z"), (1.0, 2.0, 1.0, 1.0, "b")], train.schema)
    assert accuracy(model.transform(unseen), "class").first()["accuracy"] == pytest.approx(0.5)


def test_published_readings_are_scored_end_to_end(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    from quarry.sources.topic import subscribe
    from quarry.streaming.scoring import scoring_stream

    topic = str(tmp_path / "topic")
    species.publish_readings_job(spark, sf001, topic)
    model = PipelineModel.load(species.species_forest_path(spark, sf001))
    scoring_stream(subscribe(spark, topic), species.decode_readings, species.score_readings(model),
                   str(tmp_path / "scored"), str(tmp_path / "bad"), str(tmp_path / "cp"))
    scored = spark.read.parquet(str(tmp_path / "scored"))
    rejected = spark.read.parquet(str(tmp_path / "bad"))
    source = spark.read.parquet(f"{sf001}/measurements.parquet")
    assert scored.count() + rejected.count() == source.count()
    # Rows with a missing or NaN measurement cannot be scored: NaN is written as a bare token,
    # which is not a JSON number, and a null field is left out of the message.
    usable = source.where(" AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in ["sepal_length", "sepal_width", "petal_length", "petal_width"]))
    assert scored.count() == usable.count()
    known = scored.where(F.col("true_label").isin("Flora-alpina", "Flora-borealis", "Flora-caspica"))
    assert known.where("accuracy = 100").count() / known.count() >= 0.85


def test_prediction_counts_equal_counting_the_forest_predictions(spark, sf001):
    preds = species.species_random_forest(spark, sf001)
    counts = {}
    for r in preds.collect():
        counts.setdefault(r["label"], {}).setdefault(r["prediction"], 0)
        counts[r["label"]][r["prediction"]] += 1
    expected = set()
    for label, by_pred in counts.items():
        ranked = sorted(by_pred.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        expected |= {(label, i + 1, p, n) for i, (p, n) in enumerate(ranked)}
    got = {(r["label"], r["rank"], r["prediction"], r["n"]) for r in species.species_prediction_counts(spark, sf001).collect()}
    assert got == expected


def test_forest_is_found_by_its_place_until_the_table_changes(spark, sf001, tmp_path):
    path = species.species_forest_path(spark, sf001)
    assert species.species_forest_path(spark, sf001) == path
    table = str(tmp_path / "measurements.parquet")
    spark.read.parquet(f"{sf001}/measurements.parquet").limit(500).write.parquet(table)
    other = species.species_forest_path(spark, str(tmp_path))
    spark.read.parquet(f"{sf001}/measurements.parquet").limit(100).write.mode("append").parquet(table)
    assert len({path, other, species.species_forest_path(spark, str(tmp_path))}) == 3


def test_class_index_and_filtered_count_by_hand(spark, tmp_path):
    nan = float("nan")
    rows = [
        (1, 5.0, 3.5, 1.0, 0.2, "Flora-caspica"), (2, 5.0, 3.0, 1.0, 0.2, "Flora-caspica"), (3, 5.0, nan, 1.0, 0.2, "Flora-caspica"),
        (4, 5.0, 3.1, 1.9, None, "Flora-caspica"), (5, 5.0, 3.5, 2.0, 0.2, "Flora-caspica"), (6, 5.0, 3.5, 1.0, 0.2, "Flora-alpina"),
        (7, 5.0, 3.5, 1.0, 0.2, "Flora-alpina"), (8, 5.0, 3.5, 1.0, 0.2, None), (9, 5.0, 3.5, 1.0, 0.2, "B"),
    ]
    schema = "specimen_id long, sepal_length float, sepal_width float, petal_length float, petal_width float, `class` string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/measurements.parquet")
    assert species.filtered_species_count(spark, str(tmp_path)).first()["n"] == 2
    index = {r["class"]: (r["label_index"], r["n"]) for r in species.species_index(spark, str(tmp_path)).collect()}
    assert index == {"Flora-caspica": (0, 4), "Flora-alpina": (1, 2), "B": (2, 1)}


def test_models_are_loaded_where_training_saves_them(spark, sf001, tmp_path):
    place = str(tmp_path / "place")
    assert saved_model(spark, place) is None
    forest = PipelineModel.load(species.species_forest_path(spark, sf001))
    forest.save(f"{place}/model-interrupted")  # without a note, as if the save had been interrupted
    assert saved_model(spark, place) is None
    first, second = (save_model(spark, forest, place, test_accuracy=share) for share in (0.5, 0.75))
    assert first != second and saved_model(spark, place) == (second, {"test_accuracy": 0.75})
    compared = {r["model"]: r["test_accuracy"] for r in species.compare_species_classifiers(spark, sf001).collect()}
    assert species.species_forest(spark, sf001)[1] == compared["random_forest"]


def test_quantiles_are_within_one_percent(spark, sf01):
    rows = species.measurement_quantiles(spark, sf01).collect()
    source = spark.read.parquet(f"{sf01}/measurements.parquet").toPandas()
    months = source["recorded_at"].dt.strftime("%Y-%m")
    assert {r["month"] for r in rows} == {"all", *months}
    for r in rows:
        own = source if r["month"] == "all" else source[months == r["month"]]
        values = np.sort(own[r["measurement"]].dropna().to_numpy())
        assert (r["n"], r["minimum"], r["maximum"]) == (len(values), values[0], values[-1])
        for q in (5, 25, 50, 75, 95):
            value = np.float32(r[f"q{q:02}"])
            assert value in values
            assert (values < value).sum() <= (q / 100 + 0.01) * len(values)
            assert (values <= value).sum() >= (q / 100 - 0.01) * len(values)


def test_months_are_those_of_utc(spark):
    moments = [dt.datetime(2026, 1, 31, 23, 59, 59, 999999, dt.timezone.utc), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.createDataFrame([(m,) for m in moments], "t timestamp")
        assert [r[0] for r in table.select(species.utc_month(F.col("t"))).collect()] == ["2026-01", "2026-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
