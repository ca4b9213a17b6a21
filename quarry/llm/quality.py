"""Scoring the quality of texts with a linear model over hashed word n-grams.

Words and runs of punctuation are tokens; single tokens and pairs of neighbours are hashed into a
fixed number of features. A pair of equal words is one feature, whatever the word, so that texts
that repeat rare words are recognised too. A logistic regression over the features is trained with
follow-the-regularised-leader updates, and a text's score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import text_slices

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def spaced_tokens(text: str) -> str:
    """The tokens of a text with spaces between them, some of which may follow each other.

    Zero characters are put around each punctuation mark, and those between two marks are taken out again: a
    fourth of the time that the regular expression takes. A text with very many different marks is left to that.
    """
    marks = [char for char in set(text) if not (char.isalnum() or char in "_ ")]
    if "\0" in marks or len(marks) > 100:
        return " ".join(_TOKENS.findall(text))
    for mark in marks:
        text = text.replace(mark, " " if mark.isspace() else f"\0{mark}\0")
    return text.replace("\0\0", "").replace("\0", " ")


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and where each text starts among them, with the end of the last.

    Only the distinct tokens of the texts become Python objects.
    """
    encoded = pa.array([spaced_tokens(text).encode("utf-8", "surrogatepass") for text in texts], pa.large_binary())
    split = pc.split_pattern(encoded, " ")
    tokens = split.flatten().dictionary_encode()
    distinct = [zlib.crc32(token) + 1 if token else 0 for token in tokens.dictionary.to_numpy(zero_copy_only=False)]
    hashes = np.array(distinct, "uint64")[tokens.indices.to_numpy()]
    found = hashes > 0  # there is nothing between two spaces
    return hashes[found], np.append(0, found.cumsum())[split.offsets.to_numpy()]


def ngram_features(texts: list[str], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, its features (below ``2 ** bits``) and their values, a vector of length 1.

    A value is the square root of the feature's share in the text's n-grams, so neither long texts
    nor frequent words outweigh the rest.
    """
    hashes, starts = token_hashes(texts)
    shift = np.uint64(64 - bits)
    single = (hashes * _MIX) >> shift
    first, second = hashes[:-1], hashes[1:]
    pairs = ((first * np.uint64(0x5851F42D4C957F2D) + second) * _MIX) >> shift
    pairs[first == second] = 0
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        found = np.concatenate([single[start:end], pairs[start : max(end - 1, start)]])
        features, counts = np.unique(found, return_counts=True)
        yield features.astype("int64"), np.sqrt(counts / max(len(found), 1))


def _probability(z: float) -> float:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def ftrl_weights(
    texts: list[str], labels: np.ndarray, bits: int, passes: int = 2, alpha: float = 0.5, beta: float = 1.0,
    l1: float = 0.02, l2: float = 0.02,
) -> np.ndarray:
    """Weights of a logistic regression after ``passes`` over the examples; the last one is the intercept.

    Every feature has its own learning rate, which falls with the gradients it has seen; ``l1``
    keeps the weights of rare features at zero.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    examples = [(np.append(f, size), np.append(v, 1.0)) for f, v in ngram_features(texts, bits)]

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    for _ in range(passes):
        for (features, values), label in zip(examples, labels):
            zs, ns = z[features], n[features]
            own = weights(zs, ns)
            gradient = (_probability(own @ values) - label) * values
            squares = ns + gradient * gradient
            z[features] = zs + gradient - (np.sqrt(squares) - np.sqrt(ns)) / alpha * own
            n[features] = squares
    return weights(z, n).astype("float32")


def train_quality_model(examples: DataFrame, bits: int = 18, max_examples: int = 8_000) -> np.ndarray:
    """Weights learned from ``examples`` (``doc_id``, ``text``, ``label`` 0 or 1) in one task.

    Pass at most ``max_examples`` rows; ``sample_labels`` picks them. Rows without a label are left
    out. Without any example every text scores 0.5.
    """

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"text": [], "label": []})])
        weights = ftrl_weights(rows["text"].fillna("").tolist(), rows["label"].to_numpy("float64"), bits)
        yield pd.DataFrame({"weights": [weights.tobytes()]})

    usable = examples.where(F.col("label").isNotNull()).limit(max_examples)
    in_order = usable.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    trained = in_order.select("text", F.col("label").cast("double")).mapInPandas(train, "weights binary").first()
    return np.frombuffer(trained["weights"], "float32") if trained else np.zeros((1 << bits) + 1, "float32")


def sample_labels(labels: DataFrame, max_examples: int = 8_000) -> DataFrame:
    """A repeatable random choice of at most ``max_examples`` rows of ``labels``, by a hash of ``doc_id``."""
    return labels.orderBy(F.xxhash64(F.lit("labels"), F.col("doc_id")), "doc_id").limit(max_examples)


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is good; a null or empty text gets the intercept's."""
    bits = (len(weights) - 1).bit_length() - 1
    sent = SparkSession.active().sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = sent.value
        for texts in batches:
            sums = [own[f] @ v for part in text_slices(texts) for f, v in ngram_features(part, bits)]
            yield pd.Series(_probability(np.array(sums, "float64") + own[-1]))

    return score(text)


def in_held_out_fold(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learned from (one without an id does)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))


def train_on_labels(documents: DataFrame, labels: DataFrame, max_examples: int = 8_000) -> np.ndarray:
    """A quality model from the labelled ``documents`` outside the held-out fold.

    Only the chosen labels, at most ``max_examples`` small rows, are sent to the scan of the texts.
    """
    known = labels.where(~in_held_out_fold("doc_id") & F.col("quality").isNotNull())
    chosen = sample_labels(known.select("doc_id", F.col("quality").alias("label")), max_examples)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return train_quality_model(examples, max_examples=max_examples)


def score_documents(documents: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``) of every row of ``documents``.

    Only the text decides the score. Repeated rows each give a row, an empty table an empty one.
    """
    scored = documents.select(
        "doc_id", in_held_out_fold("doc_id").alias("held_out"), quality_score("text", weights).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(documents: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """The documents whose score is ``threshold`` or more, with all their columns.

    A null or empty text is judged by the intercept alone. Repeated rows are judged alike, and an empty table stays
    empty.
    """
    return documents.where(quality_score("text", weights) >= threshold)
