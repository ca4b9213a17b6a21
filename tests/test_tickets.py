"""Ticket jobs: profiles, cleaning, ranks, splits, vocabularies, metrics and the classifier."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from quarry.operators.features import fit_indexers, vocabulary
from quarry.operators.metrics import classification_metrics
from quarry.operators.profile import approx_distinct_counts, distinct_counts, null_profile
from quarry.operators.ranking import ordered_positions, positions_within, top_n_per_group
from quarry.operators.split import assign_parts
from quarry.plans import tickets
from quarry.session import new_work_dir
from tests.oracle import assert_matches_sql, duckdb_rows

SQL_BACKED = [
    "clean_ticket_columns", "prepare_ticket_training_table", "ticket_null_profile", "ticket_column_cardinality",
    "explore_tickets", "target_sorted_distinct", "location_precinct_counts", "top2_locations_per_precinct",
    "location_baseline_metrics", "ticket_split", "ticket_feature_vocab", "ticket_feature_encoding",
    "ticket_index_to_label",
]


@pytest.mark.parametrize("name", SQL_BACKED)
def test_ticket_jobs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(tickets, name)(spark, sf001), getattr(tickets, name.upper() + "_SQL"), sf001)


def test_profile_before_training_by_hand(spark):
    columns = {"violation_precinct": ["14", "14", None, "2"], "plate_id": ["A", " A", "A", "NULL"], "bin": ["1", "nan", "3", None]}
    columns |= {"issuer_squad": [None] * 4, "street_name": [None, "NULL", "x", "y"]}
    rows = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    found = {r["column"]: (r["missing"], r["dropped"], r["distinct"]) for r in tickets.explore_tickets_of(rows, new_work_dir(spark, "profile")).collect()}
    assert found == {
        "violation_precinct": (0, False, 2), "plate_id": (0, False, 3), "bin": (2, True, None),
        "issuer_squad": (3, False, 1), "street_name": (1, False, 2),
    }


def test_missing_counts_nan_text_and_null(spark):
    df = spark.createDataFrame([("NY",), (" NaN ",), (None,), ("nan",), ("banana",)], "s string")
    assert null_profile(df).first()["missing"] == 3


def test_null_counts_as_one_distinct_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("NULL",), (None,)], "s string")
    assert distinct_counts(df).first()["distinct"] == 3
    all_null = spark.createDataFrame([(None,), (None,)], "s string")
    assert distinct_counts(all_null).first()["distinct"] == 1
    assert approx_distinct_counts(all_null).first()["approx_distinct"] == 0


def test_approx_cardinality_within_five_percent(spark, sf001):
    approx = {r["column"]: r["approx_distinct"] for r in tickets.approx_ticket_column_cardinality(spark, sf001).collect()}
    exact = {r["column"]: r["distinct"] for r in distinct_counts(
        spark.read.parquet(f"{sf001}/tickets.parquet"), null_as_value=False).collect()}
    assert approx.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, approx[c], n)


def test_metrics_example(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (0, 1), (1, 1), (2, 1)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "label string, prediction string")
    m = classification_metrics(df).first()
    assert m["rows"] == 6
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["f1_by_true"] == pytest.approx(0.5111, abs=1e-4)
    assert m["f1_by_predicted"] == pytest.approx(0.4889, abs=1e-4)


def test_positions_match_brute_force(spark):
    values = [f"v{(i * 7919) % 503}" for i in range(503)] + ["10", "2", "02", "2 ", None]
    df = spark.createDataFrame([(v, i % 5) for i, v in enumerate(values)], "v string, g int").repartition(7)
    got = {(r["v"], r["g"]): r["position"] for r in ordered_positions(df, [F.col("v").asc_nulls_first(), F.col("g")]).collect()}
    expected = sorted(((v, g) for v, g in ((v, i % 5) for i, v in enumerate(values))), key=lambda t: ("" if t[0] is None else "\x01" + t[0], t[1]))
    assert [got[k] for k in expected] == list(range(1, len(values) + 1))
    within = positions_within(df, ["g"], [F.col("v").asc_nulls_first()]).collect()
    for g in range(5):
        ranks = sorted(r["position"] for r in within if r["g"] == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_top_n_keeps_ties_by_name(spark):
    df = spark.createDataFrame([("p", "b", 3), ("p", "a", 3), ("p", "c", 1), ("q", "z", 1)], "g string, v string, n long")
    got = [(r["g"], r["rank"], r["v"]) for r in top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("v")], 2).orderBy("g", "rank").collect()]
    assert got == [("p", 1, "a"), ("p", 2, "b"), ("q", 1, "z")]


def test_split_does_not_depend_on_partitioning(spark, sf001):
    prepared = spark.read.parquet(f"{sf001}/tickets.parquet").select("summons_number")
    parts = [("train", 0.01), ("validation", 0.001), ("rest", 0.989)]
    one = assign_parts(prepared.coalesce(1), "summons_number", parts)
    four = assign_parts(prepared.repartition(4), "summons_number", parts)
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0


def test_vocabulary_order_equals_string_indexer(spark, sf001):
    prepared = tickets._prepared(spark, sf001)
    vocab = vocabulary(prepared, ["registration_state", "violation_code"])
    model = fit_indexers(prepared, ["registration_state", "violation_code"])
    for feature, labels in zip(["registration_state", "violation_code"], model.labelsArray):
        ours = [r["value"] for r in vocab.where(F.col("feature") == feature).orderBy("value_index").collect()]
        assert ours == list(labels)


def test_unseen_values_encode_to_nothing(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "f string")
    model = fit_indexers(train, ["f"])
    assert list(model.labelsArray[0]) == ["c", "a", "b"]
    from quarry.operators.features import one_hot_positions

    new = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "f string")
    encoded, size = one_hot_positions(model.transform(new), model)
    assert size == 3
    assert [r["active"] for r in encoded.collect()] == [[0], [1], [2], [], []]


def test_publish_sample_is_fixed_and_drawn_from_input(spark, sf001):
    a = tickets.ticket_publish_sample(spark, sf001)
    b = tickets.ticket_publish_sample(spark, sf001)
    assert a.count() == 150
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(tickets._prepared(spark, sf001)).count() == 0


def test_ticket_model_beats_majority_and_confusion_agrees(spark, sf01):
    # The validation split is 0.1% of the tickets, so this needs the larger tables to mean anything.
    sf001 = sf01
    metrics = {r["split"]: r for r in tickets.train_ticket_model(spark, sf001).collect()}
    assert set(metrics) == {"train", "validation"}
    val = metrics["validation"]
    _, rows = duckdb_rows(
        f"""WITH p AS ({tickets._PREPARED_SQL}),
        s AS (SELECT *, {tickets._BUCKET} AS b FROM p),
        tr AS (SELECT violation_precinct, count(*) AS n FROM s WHERE b < 100 GROUP BY 1),
        top AS (SELECT violation_precinct FROM tr ORDER BY n DESC, violation_precinct LIMIT 1),
        v AS (SELECT * FROM s WHERE b >= 100 AND b < 110 AND violation_precinct IN (SELECT violation_precinct FROM tr))
        SELECT count_if(violation_precinct = (SELECT * FROM top)) / count(*), count(*) FROM v""",
        sf001,
    )
    majority_share, n_val = rows[0]
    assert val["rows"] == n_val
    assert val["accuracy"] > majority_share
    conf = tickets.ticket_confusion_counts(spark, sf001)
    total = conf.agg(F.sum("n")).first()[0]
    hits = conf.where(F.col("violation_precinct") == F.col("prediction")).agg(F.sum("n")).first()[0]
    assert total == n_val
    assert hits / total == pytest.approx(val["accuracy"])


def test_explore_from_csv_files_equals_table(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/tickets.parquet")
    csv = str(tmp_path / "csv")
    table.write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(csv)
    from_csv = tickets.explore_ticket_files(spark, f"{csv}/*.csv", str(tmp_path / "work_csv"))
    from_table = tickets.explore_tickets(spark, sf001)
    assert from_csv.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_csv).count() == 0
    targets = spark.read.parquet(str(tmp_path / "work_csv" / "targets")).orderBy("position").collect()
    assert [r["violation_precinct"] for r in targets] == sorted(r["violation_precinct"] for r in targets)


def test_split_shares_within_four_standard_deviations(spark, sf01):
    import math

    parts = tickets.ticket_split(spark, sf01).dropDuplicates(["summons_number"])
    n = parts.count()
    shares = {r["part"]: r["count"] / n for r in parts.groupBy("part").count().collect()}
    for part, p in (("train", 0.01), ("validation", 0.001)):
        assert abs(shares[part] - p) <= 4 * math.sqrt(p * (1 - p) / n), (part, shares[part])
    # Equal numbers always share a part.
    assert tickets.ticket_split(spark, sf01).groupBy("summons_number").agg(F.countDistinct("part").alias("k")).where("k > 1").count() == 0


def test_ticket_csv_import(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/tickets.parquet")
    as_text = source.select(*[F.col(c).cast("string") for c in source.columns])
    back = tickets.ticket_csv_import(spark, sf001)
    assert back.columns == source.columns
    assert back.exceptAll(as_text).count() == 0 == as_text.exceptAll(back).count()


def test_missing_precincts_are_predicted_by_the_saved_model(spark, sf001):
    source = spark.read.parquet(f"{sf001}/tickets.parquet")
    filled = tickets.fill_missing_precincts(spark, sf001)
    assert filled.count() == source.where("violation_precinct is null").count()
    known = {r[0] for r in source.select("violation_precinct").distinct().collect()} - {None}
    assert {r["predicted_precinct"] for r in filled.collect()} <= known


def test_tuning_chooses_one_setting(spark, sf001):
    rows = tickets.tune_ticket_model(spark, sf001).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert [r["regularization"] for r in rows] == list(tickets.REGULARIZATIONS) and len(chosen) == 1
    assert chosen[0]["accuracy"] == max(r["accuracy"] for r in rows)


@pytest.fixture(scope="module")
def few_tickets(spark, tmp_path_factory):
    """A folder with a ticket table of five rows; columns that are not named are null."""
    named = ["summons_number", "plate_id", "violation_location", "violation_precinct", "feet_from_curb", "bin"]
    rows = [
        (1, "A", "14", "14", "0", "x"), (2, None, "14", "14", None, None), (3, "NULL", None, "14", "0", None),
        (4, " b ", "2", "010", "0", None), (5, "c", "2", None, "0", None),
    ]
    others = [F.lit(None).cast("string").alias(c) for c in tickets.TICKET_COLUMNS if c not in named]
    table = spark.createDataFrame(rows, ", ".join(["summons_number long", *(f"{c} string" for c in named[1:])]))
    folder = str(tmp_path_factory.mktemp("tickets"))
    table.select("*", *others).write.parquet(f"{folder}/tickets.parquet")
    return folder


def test_cleaned_columns_by_hand(spark, few_tickets):
    cleaned = tickets.clean_ticket_columns(spark, few_tickets)
    assert len(cleaned.columns) == 29 and "bin" not in cleaned.columns
    rows = cleaned.orderBy("summons_number").select("plate_id", "feet_from_curb", "issuer_squad", "violation_precinct").collect()
    assert [tuple(r) for r in rows] == [
        ("A", "0", "NULL", "14"), ("NULL", "NULL", "NULL", "14"), ("NULL", "0", "NULL", "14"), (" b ", "0", "NULL", "010"),
        ("c", "0", "NULL", "NULL"),
    ]


def test_training_table_by_hand(spark, few_tickets):
    prepared = tickets.prepare_ticket_training_table(spark, few_tickets).orderBy("summons_number")
    assert [(r["summons_number"], r["feet_from_curb"], r["violation_code"], r["violation_precinct"]) for r in prepared.collect()] == [
        (1, "0", "NULL", "14"), (2, "NULL", "NULL", "14"), (3, "0", "NULL", "14"), (4, "0", "NULL", "010"),
    ]


def test_location_counts_by_hand(spark, few_tickets):
    counts = tickets.location_precinct_counts(spark, few_tickets)
    assert {r["n"] for r in counts.collect()} == {1, 2}
    assert sum(r["n"] for r in counts.where("violation_location = '14' and violation_precinct = '14'").collect()) == 2


@pytest.fixture(scope="module")
def small_columns():
    draw = random.Random(6)
    rows = [(a := draw.choice("abc"), a * 2 if draw.random() < 0.9 else "x", str(draw.randrange(150)), "same", draw.choice("pq")) for _ in range(200)]
    return list("vwxyz"), [*rows, ("once", "1", "2", "same", "NULL")]


def test_importance_of_ticket_features(spark, sf001):
    tickets.train_ticket_model(spark, sf001)
    model = PipelineModel.load(tickets.ticket_model_path(spark, sf001))
    split = tickets.ticket_split_of(tickets.prepare(spark.read.parquet(f"{sf001}/tickets.parquet")))
    rows = split.where("part <> 'train'").where(F.col("violation_precinct").isin(model.stages[-1].getLabels()))
    hit = F.avg((F.col("violation_precinct") == F.col("predicted_label")).cast("int"))
    found = {r["feature"]: r for r in tickets.ticket_feature_importance(spark, sf001).collect()}
    assert list(sorted(found)) == sorted(tickets.TICKET_FEATURES)
    for name in ("violation_county", "plate_type"):
        without = model.transform(rows.withColumn(name, F.lit("never seen"))).agg(hit).first()[0]
        assert found[name]["accuracy_without"] == pytest.approx(without)
        assert found[name]["accuracy"] == pytest.approx(model.transform(rows).agg(hit).first()[0])
        assert found[name]["rows"] == rows.count()
