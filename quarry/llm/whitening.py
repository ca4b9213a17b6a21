"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance matrix is added up by the executors; it has one row per dimension, whatever the size of
the table. Its eigenvectors are found by spectral divide-and-conquer: the polar factor of the
shifted matrix, computed by the dynamically weighted Halley iteration with QR factorisations, has the
eigenvalue 1 where the matrix lies above the shift and -1 below it. That splits the space into two
invariant subspaces, which are split in the same way until each has one dimension. The resulting
projection is sent to the executors, which whiten the vectors.

Vectors are turned into whole numbers first, and sums of whole numbers don't depend on their order. So
a lost executor or another partitioning gives the same components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, new_work_dir

_EPS = np.finfo("float64").eps
_LARGEST = 2.0**63


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; on a singular one, some singular values stay below 1."""
    size = len(matrix)
    x = matrix / max(np.linalg.norm(matrix), np.finfo("float64").tiny)
    low = _EPS / np.sqrt(size)  # a bound for the singular values that matter
    for _ in range(12):
        # Weights that bring singular values from [low, 1] as near to 1 as one rational step can.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        done = np.linalg.norm(new - x) <= _EPS ** (1 / 3) and 1 - low < 10 * _EPS
        x, low = (new + new.T) / 2, min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if done:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if the matrix is a multiple of one."""
    size, scale = len(matrix), np.linalg.norm(matrix)
    mean = np.trace(matrix) / size
    if np.linalg.norm(matrix - mean * np.eye(size)) <= _EPS * size * scale:
        return None
    best, least = None, np.inf
    shifts = [np.median(np.diag(matrix)), mean, *np.quantile(np.diag(matrix), [0.35, 0.65, 0.2, 0.8])]
    for shift in shifts:
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(np.rint(np.trace(projector)))
        if not 0 < rank < size:
            continue
        # The columns of the projector span the upper subspace; those with the largest norms come first.
        order = np.argsort(-np.diag(projector), kind="stable")
        start, _ = np.linalg.qr(projector[:, order[:rank]])
        basis, _ = np.linalg.qr(np.hstack([projector @ start, np.eye(size)[:, order[::-1]]]))
        above, below = basis[:, :rank], basis[:, rank:size]
        error = np.linalg.norm(below.T @ matrix @ above)
        if error < least:
            best, least = (above, below), error
        if error <= 10 * _EPS * scale:
            break
    return best


def _components(matrix: np.ndarray) -> np.ndarray:
    parts = _split(matrix) if len(matrix) > 1 else None
    if parts is None:
        return np.eye(len(matrix))
    return np.hstack([own @ _components((own.T @ matrix @ own + (own.T @ matrix @ own).T) / 2) for own in parts])


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One correction of nearly right eigenvectors, which squares their error."""
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    lacking = np.eye(len(matrix)) - vectors.T @ vectors
    coupled = vectors.T @ matrix @ vectors
    values = values / (1 - np.diag(lacking))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > 2 * (np.linalg.norm(coupled - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(lacking))
    turned = np.where(apart, (coupled + values[None, :] * lacking) / np.where(apart, gaps, 1), lacking / 2)
    return vectors + vectors @ turned


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors (columns); the largest entry of each is positive."""
    vectors = _components(covariance)
    for _ in range(2):
        vectors = _refined(covariance, vectors)
    order = np.argsort(-np.einsum("ij,ij->j", vectors, covariance @ vectors), kind="stable")
    vectors, _ = np.linalg.qr(vectors[:, order])
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return np.maximum(values, 0), vectors * signs


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vectors as whole numbers: 1024 times each entry, rounded down, plus 100,000.

    Vectors that are null or hold null or non-finite entries are left out.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    return embeddings.where(usable).select("vec_id", x.alias("x"))


def covariance(rows: DataFrame, column: str, sums: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix (divisor ``n``) of a column of vectors with the given sums, centred before multiplying.

    Each task sends one row per pair of dimensions, and the driver receives one matrix. Vectors are centred at
    the whole number nearest to the mean, which keeps products of whole vectors exact.
    """
    centre = np.rint(sums / n)
    rest = (sums - n * centre) / n
    size = len(sums)

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                apart = np.stack(batch[column].to_numpy()).astype("float64") - centre
                own += apart.T @ apart
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i, "j": j, "v": own[i, j]})

    cells = rows.select(column).mapInPandas(scatter, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((size, size))
    out[cells["i"], cells["j"]] = out[cells["j"], cells["i"]] = cells["v"]
    return out / n - np.outer(rest, rest)


def vector_sums(rows: DataFrame, column: str) -> np.ndarray:
    """The sum of a column of vectors, entry by entry."""
    entries = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos")
    return np.array([row.total for row in entries.collect()])


def whiten(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """Up to ``most`` whitened components of every usable vector of ``embeddings`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``component`` (from 1 by falling variance), ``n`` (the usable vectors), ``deviation``
    (``n`` squared times the vector's squared distance from the mean, exact), ``whitened`` (the component,
    scaled to a variance of 1), ``explained`` (its share of all variance) and ``identity_error`` (how far the
    covariance of the results is from the identity, measured on them).

    Vectors that are null or hold null or non-finite entries are left out, as are those without entries or of
    another length than most. Repeated rows each count and give rows. A component without variance has
    null in ``whitened``, and a ``deviation`` beyond 64 bits is null. Without usable vectors the result is
    empty. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    work = new_work_dir(spark, "whitening")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = materialize(whole_vectors(embeddings), f"{work}/whole")
    lengths = whole.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.col("n").desc(), F.col("size").desc()).first()
    if common is None:
        return spark.createDataFrame([], schema)
    n, whole = common.n, whole.where(F.size("x") == common["size"])

    sums = vector_sums(whole, "x").astype("int64")
    matrix = covariance(whole, "x", sums, n)
    values, vectors = principal_components(matrix)
    most = min(most, len(values))
    varying = values[:most] > _EPS * len(values) * values[0]
    scaled = np.where(varying, vectors[:, :most] / np.sqrt(np.where(varying, values[:most], 1)), np.nan)
    sent = spark.sparkContext.broadcast(scaled)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = n * np.stack(batch["x"].to_numpy()) - sums
                fits = (apart.astype("float64") ** 2).sum(axis=1) < _LARGEST * (1 - 1e-9)
                deviation = pd.Series((apart * apart).sum(axis=1)).astype("Int64").where(fits)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": list(apart / n @ sent.value)})

    projected = materialize(whole.mapInPandas(project, "vec_id long, deviation long, whitened array<double>"), f"{work}/whitened")
    places = np.flatnonzero(varying)
    error = 0.0
    if len(places):
        used = projected.select(F.array(*[F.col("whitened")[int(i)] for i in places]).alias("own"))
        error = float(np.abs(covariance(used, "own", vector_sums(used, "own"), n) - np.eye(len(places))).max())
    explained = F.array(*map(F.lit, (values[:most] / max(np.trace(matrix), np.finfo("float64").tiny)).tolist()))
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "own")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.nanvl("own", F.lit(None).cast("double")).alias("whitened"), explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
