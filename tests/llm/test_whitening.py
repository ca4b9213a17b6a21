"""Whitened components against numpy's eigenvectors of the same covariance."""

import math

import numpy as np
import pytest

from quarry.llm.whitening import polar_factor, principal_components, whiten


def test_same_as_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 12)) * np.linspace(0.05, 0.6, 12)).astype("float32").tolist()
    usable = [*vectors, vectors[0]]
    odd = [None, [*vectors[0][:-1], None], [*vectors[0][:-1], math.nan], [*vectors[0][:-1], math.inf], [], [1.0]]
    rows = [(i, v, i) for i, v in enumerate([*usable, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(5)
    found = whiten(table).toPandas()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in usable], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == 8 * n and set(found["vec_id"]) == set(range(n)) and set(found["n"]) == {n}
    deviation = {i: sum(int(n * c - s) ** 2 for c, s in zip(own, sums)) for i, own in enumerate(x)}
    assert dict(zip(found["vec_id"], found["deviation"])) == deviation
    centred = ((n * x - sums) / n).astype("float64")
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    whitened = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(n, 8)
    expected = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    explained = found.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(explained, values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    again = whiten(table.repartition(2)).toPandas().sort_values(["vec_id", "component"])["whitened"]
    assert np.allclose(again.to_numpy().reshape(n, 8), whitened, atol=1e-12)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    rows = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0])], schema)).collect()
    assert {(r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in rows} == {
        (i, c, 0, None, 0.0) for i in (1, None) for c in (1, 2)
    }
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    assert whiten(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 1], [1e6, 1, 1e-3, 0, 0], [3, 3, 3, 3, 3], [0, 0, 0, 0, 0]])
def test_components_of_equal_and_missing_variances(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    matrix = turn @ np.diag(np.array(values, "float64")) @ turn.T
    found, vectors = principal_components((matrix + matrix.T) / 2)
    assert np.allclose(found, values, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))


def test_polar_factor_is_the_sign_of_the_matrix():
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(4, 4)))
    signs = polar_factor(turn @ np.diag([9, 1e-9, -1e-3, -4.0]) @ turn.T)
    assert np.allclose(signs, turn @ np.diag([1, 1, -1, -1]) @ turn.T, atol=1e-6)
