"""Nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, and the pair of codes is the vector's
cell. A query visits the cells by the summed nearness of their two centroids, best first, until
they hold a given share of the index; the vectors in them are ranked by their exact inner product.

Equal vectors are indexed once, with the smallest of their ids: no result can need more of them
than it has places. The queries are a stated set and go through the index in blocks of a fixed
size, so neither they nor the index have to fit in one machine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group
from quarry.session import materialize, new_work_dir


def is_usable(vector: Column | str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """``size`` centroids (fewer for fewer points) of ``points`` by k-means."""
    draw = np.random.default_rng(seed)
    centroids = points[draw.choice(len(points), min(size, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centroids))
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def cells_by_nearness(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their nearness to a query's halves, largest first."""
    i_order, j_order = np.argsort(-first).tolist(), np.argsort(-second).tolist()
    a, b = (-first[i_order]).tolist(), (-second[j_order]).tolist()
    heap, reached = [(a[0] + b[0], 0, 0)], [0] * len(a)
    while heap:
        _, i, j = heapq.heappop(heap)
        yield i_order[i], j_order[j]
        # A pair is due once its neighbours before it, in both orders, are out.
        reached[i] = j + 1
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))


class MultiIndex:
    """Two codebooks and the number of vectors in each cell."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = max(sample.shape[1] // 2, 1)
        self.books = [fit_codebook(sample[:, : self.half], centroids), fit_codebook(sample[:, self.half :], centroids)]
        self.sizes = np.zeros(len(self.books[0]) * len(self.books[1]), "int64")

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first = nearest_centroid(vectors[:, : self.half], self.books[0])
        return first * len(self.books[1]) + nearest_centroid(vectors[:, self.half :], self.books[1])

    def visited(self, vectors: np.ndarray, wanted: int) -> np.ndarray:
        """Per vector, which cells it visits until they hold ``wanted`` entries."""
        out = np.zeros((len(vectors), len(self.sizes)), bool)
        first, second = vectors[:, : self.half] @ self.books[0].T, vectors[:, self.half :] @ self.books[1].T
        sizes, width = self.sizes.tolist(), len(self.books[1])
        for row, a, b in zip(out, first, second):
            held = 0
            for i, j in cells_by_nearness(a, b):
                cell = i * width + j
                row[cell] = True
                held += sizes[cell]
                if held >= wanted:
                    break
        return out


def _matrix(vectors: pd.Series, dimension: int) -> np.ndarray:
    return np.stack(vectors.to_list()).astype("float64") if len(vectors) else np.empty((0, dimension))


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 20, centroids: int = 32, searched_share: float = 0.6,
    sample_size: int = 16_384, query_block: int = 4096,
) -> DataFrame:
    """The ``k`` nearest other rows found for every query row of ``embeddings`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller ``vec_id``. Rows without an id and vectors that are null, empty,
    zero, or hold null or non-finite components take no part, nor do those whose length isn't the
    commonest. With fewer than ``k`` other rows a query gets all of them. ``vec_id`` has to be unique.

    The codebooks are fitted on ``sample_size`` vectors; every vector is indexed. ``searched_share`` is the
    part of the index whose vectors are ranked. Vectors without any structure need over half for a
    recall of 0.9; clustered ones need far less.
    """
    spark = embeddings.sparkSession
    work = new_work_dir(spark, "vector-search")
    result = "query_id long, rank int, vec_id long, score double"
    usable = embeddings.where(is_usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    commonest = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if commonest is None:
        return spark.createDataFrame([], result)
    dimension = commonest["n"]
    usable = usable.where(F.size("vector") == dimension)

    distinct = materialize(
        top_n_per_group(usable, ["vector"], ["vec_id"], k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("entry", F.col("ids")[0]),
        f"{work}/distinct",
    )
    sample = distinct.orderBy(F.xxhash64("entry"), "entry").limit(sample_size).select("vector").toPandas()
    index = MultiIndex(_matrix(sample["vector"], dimension), centroids)
    sent = spark.sparkContext.broadcast(index)

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(sent.value.cells(_matrix(vectors, dimension)), dtype="int32")

    entries = materialize(
        distinct.select("entry", "vector", cell_of("vector").alias("cell"))
        .repartitionByRange("cell", "entry").sortWithinPartitions("cell", "entry"),
        f"{work}/entries",
    )
    for row in entries.groupBy("cell").count().toLocalIterator():  # a row per cell
        index.sizes[row["cell"]] = row["count"]
    wanted = max(int(searched_share * index.sizes.sum()), 50 * (k + 1))

    queries = materialize(
        usable.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
        .join(distinct.select("vector", "entry"), "vector").select("query_id", F.col("entry").alias("query"), "vector"),
        f"{work}/queries",
    )
    sought = queries.select("query", "vector").dropDuplicates(["query"])
    blocks = -(-sought.count() // query_block)
    found = spark.createDataFrame([], "query long, entry long, score double")
    for block in range(blocks):
        own = sought.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toPandas()
        found = found.union(_search(entries, own, index, wanted, k + 1, dimension))

    best = top_n_per_group(found, ["query"], [F.desc("score"), F.col("entry")], k + 1).drop("rank")
    with_ids = best.join(distinct.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    pairs = queries.select("query_id", "query").join(with_ids, "query").where("query_id <> vec_id")
    ranked = top_n_per_group(pairs, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def best_places(scores: np.ndarray, entries: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` largest scores of each row are, in any order; of equal ones, those of the smallest entries."""
    keep = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    cut = np.take_along_axis(scores, keep, axis=1).min(axis=1)
    tied = np.isfinite(cut) & ((scores >= cut[:, None]).sum(axis=1) > k)
    for row in np.flatnonzero(tied):
        at = np.flatnonzero(scores[row] >= cut[row])
        keep[row] = at[np.lexsort((entries[row, at], -scores[row, at]))[:k]]
    return keep


def _search(entries: DataFrame, queries: pd.DataFrame, index: MultiIndex, wanted: int, k: int, dimension: int) -> DataFrame:
    """The ``k`` best entries of each task for a block of queries, among the cells that each query visits."""
    vectors = _matrix(queries["vector"], dimension)
    visited = np.packbits(index.visited(vectors, wanted), axis=1)
    sent = entries.sparkSession.sparkContext.broadcast((queries["query"].to_numpy("int64"), vectors, visited))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, own, packed = sent.value
        visits = np.unpackbits(packed, axis=1).astype(bool)
        best = np.full((len(ids), k), -np.inf)
        entry = np.full((len(ids), k), -1, "int64")
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start : start + 1024]
                points, cells = _matrix(part["vector"], dimension), part["cell"].to_numpy()
                scores = np.full((len(ids), k + len(part)), -np.inf)
                scores[:, :k] = best
                for cell in np.unique(cells):
                    rows, columns = np.flatnonzero(visits[:, cell]), np.flatnonzero(cells == cell)
                    scores[np.ix_(rows, k + columns)] = own[rows] @ points[columns].T
                part_ids = np.broadcast_to(part["entry"].to_numpy("int64"), (len(ids), len(part)))
                entries_met = np.concatenate([entry, part_ids], axis=1)
                keep = best_places(scores, entries_met, k)
                best, entry = np.take_along_axis(scores, keep, axis=1), np.take_along_axis(entries_met, keep, axis=1)
        found = np.isfinite(best)
        rows = np.nonzero(found)[0]
        yield pd.DataFrame({"query": ids[rows], "entry": entry[found], "score": best[found]})

    return entries.mapInPandas(search, "query long, entry long, score double")
