"""Feature vocabularies, one-hot positions and min-max scaling.

Vocabularies order values by count descending, ties by value ascending (code-point order), the
same order Spark ML's ``StringIndexer`` uses with ``frequencyDesc``; a value outside the
vocabulary, or null, gets index k, the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import MinMaxScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.profile import column_value_counts
from quarry.operators.ranking import ordered_positions, positions_within


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, value, n``: rows per distinct text value of each column (one shuffle)."""
    return column_value_counts(df, columns).withColumnRenamed("column", "feature")


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, value, n, value_index``: per column, its values from commonest to rarest."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    ranked = positions_within(counts, ["feature"], [F.col("n").desc(), F.col("value").asc()], "pos")
    return ranked.select("feature", "value", "n", (F.col("pos") - 1).cast("int").alias("value_index"))


def class_index(df: DataFrame, column: str, out: str = "label_index") -> DataFrame:
    """``<column>, n, <out>``: distinct values of one column indexed from the commonest (0)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_positions(counts, [F.col("n").desc(), F.col(column).asc()], "pos")
    return ranked.select(column, "n", (F.col("pos") - 1).cast("int").alias(out))


def fit_indexers(df: DataFrame, columns: Sequence[str], handle_invalid: str = "keep") -> StringIndexerModel:
    """One multi-column ``StringIndexer`` fitted in a single pass (frequency order, ties by value)."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_index" for c in columns],
        handleInvalid=handle_invalid,
        stringOrderType="frequencyDesc",
    ).fit(df)


def one_hot_positions(indexed: DataFrame, model: StringIndexerModel, out: str = "active") -> tuple[DataFrame, int]:
    """Ascending positions set by the concatenated one-hot blocks, and the total width.

    Block j has width k_j (the size of vocabulary j) and starts after the earlier blocks; a value
    with index i sets position offset_j + i, and an unseen value (index k_j) sets nothing. This
    is the index set of the sparse vector ``OneHotEncoder`` + ``VectorAssembler`` would build,
    computed with native array expressions.
    """
    sizes = [len(labels) for labels in model.labelsArray]
    offsets = [sum(sizes[:j]) for j in range(len(sizes))]
    set_positions = []
    for col, k, off in zip(model.getOutputCols(), sizes, offsets):
        idx = F.col(col).cast("int")
        set_positions.append(F.when(idx < k, idx + off))
    active = F.array_sort(F.filter(F.array(*set_positions), lambda x: x.isNotNull()))
    return indexed.withColumn(out, active), sum(sizes)


def min_max_scaled(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``key`` and each column rescaled by its minimum and maximum to [0, 1], as doubles.

    A constant column gives 0.5. Uses Spark ML's ``MinMaxScaler``, whose fit is one aggregate.
    """
    assembled = VectorAssembler(inputCols=list(columns), outputCol="_raw").transform(df)
    model = MinMaxScaler(inputCol="_raw", outputCol="_scaled").fit(assembled)
    arr = vector_to_array(F.col("_scaled"))
    return model.transform(assembled).select(key, *[arr[i].alias(c) for i, c in enumerate(columns)])
