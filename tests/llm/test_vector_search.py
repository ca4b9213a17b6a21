"""Nearest neighbours against the inner products of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.vector_search import best_places, cells_by_nearness, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(vectors: dict, queries: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    matrix = np.stack([vectors[i] for i in ids]).astype("float64")
    out = {}
    for query in queries:
        scores = (matrix * vectors[query].astype("float64")).sum(axis=1)
        order = np.lexsort((ids, -np.round(scores, 12)))
        out[query] = [(int(ids[i]), scores[i]) for i in order if ids[i] != query][:k]
    return out


def test_cells_come_in_the_order_of_their_sums():
    draw = np.random.default_rng(1)
    for shape in [(1, 1), (1, 7), (6, 1), (8, 9)]:
        first, second = draw.random(shape[0]), draw.random(shape[1])
        cells = list(cells_by_nearness(first, second))
        assert sorted(cells) == [(i, j) for i in range(shape[0]) for j in range(shape[1])]
        sums = [first[i] + second[j] for i, j in cells]
        assert sums == sorted(sums, reverse=True)


def test_equal_scores_at_the_cut_go_to_the_smallest_entries():
    draw = np.random.default_rng(6)
    scores = draw.integers(0, 4, (50, 40)).astype("float64")
    scores[:5, 3:] = -np.inf
    entries = np.stack([draw.permutation(1000)[:40] for _ in scores])
    keep = best_places(scores, entries, 7)
    for score, entry, own in zip(scores, entries, keep):
        expected = [i for i in np.lexsort((entry, -score))[:7] if np.isfinite(score[i])]
        assert {i for i in own if np.isfinite(score[i])} == set(expected)


def test_recall_on_vectors_without_structure(spark):
    draw = np.random.default_rng(8)
    points = draw.normal(size=(6000, 32)).astype("float32")
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    embeddings = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0, k=20, query_block=50).collect()
    expected = brute_force(dict(enumerate(points)), list(range(0, 6000, 50)), 20)
    assert len(found) == 120 * 20
    hits = sum((r.vec_id in dict(expected[r.query_id])) for r in found)
    assert hits / len(found) >= 0.9
    for r in found:
        assert abs(r.score - points[r.query_id].astype("float64") @ points[r.vec_id].astype("float64")) < 1e-9


def test_copies_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(9)
    points = {i: draw.normal(size=5).astype("float32") for i in range(0, 90)}
    points |= {i: points[3] * 2 for i in range(100, 200)}  # a large group of equal vectors
    bad = [None, [], [0.0] * 5, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [1.0] * 4, [1.0, 2.0]]
    rows = [(i, p.tolist(), 1) for i, p in points.items()] + [(1000 + 10 * i, v, 1) for i, v in enumerate(bad)]
    rows.append((None, [1.0] * 5, 1))
    embeddings = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nearest_neighbours(embeddings, F.col("vec_id") % 10 == 0, k=20).orderBy("query_id", "rank").collect()
    expected = brute_force(points, sorted(i for i in points if i % 10 == 0), 20)
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q, own in expected.items() for i, _ in own]
    assert [r["rank"] for r in found] == [*range(1, 21)] * len(expected)


def test_fewer_rows_than_places(spark):
    embeddings = spark.createDataFrame([(0, [1.0, 0.5], 1), (1, [0.5, 1.0], 1), (2, [-1.0, 0.0], 1)], SCHEMA)
    found = nearest_neighbours(embeddings, F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 1.0), (2, 2, -1.0)]
    assert nearest_neighbours(embeddings.limit(0), F.lit(True)).collect() == []
    assert nearest_neighbours(embeddings, F.lit(False)).collect() == []
