"""Classifier pipelines built from Spark ML stages.

The served model never contains the label indexer: it turns features into a predicted class
index and maps that index back to the class text with ``IndexToString``. Scoring therefore works
on tables without a target column, and a true label never seen in training simply counts as a
miss instead of stopping a stream or being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_INDEX = "label_index"
PREDICTED = "predicted_label"
#: Seed of the tree models; without one it would differ between Python processes.
SEED = 42


def fit_label_index(train: DataFrame, target: str):
    """Index of the target classes seen in training, commonest first."""
    return StringIndexer(inputCol=target, outputCol=LABEL_INDEX, stringOrderType="frequencyDesc", handleInvalid="error").fit(train)


def fit_classifier(train: DataFrame, target: str, feature_stages: list, classifier) -> PipelineModel:
    """Fit ``feature_stages + classifier`` on ``train`` and return a model that outputs class text.

    The label indexer is fitted on the training rows only and used to train; the returned
    pipeline ends with ``IndexToString`` carrying the class names, so the saved model knows them.
    """
    labels = fit_label_index(train, target)
    indexed = labels.transform(train)
    classifier = classifier.setLabelCol(LABEL_INDEX).setPredictionCol("prediction")
    fitted = Pipeline(stages=[*feature_stages, classifier]).fit(indexed)
    to_text = IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=labels.labels)
    return PipelineModel(stages=[*fitted.stages, to_text])


def numeric_features(columns: Sequence[str], scaled: bool) -> list:
    """Assemble numeric columns into ``features`` (min-max scaled into ``features`` when asked)."""
    if not scaled:
        return [VectorAssembler(inputCols=list(columns), outputCol="features")]
    return [
        VectorAssembler(inputCols=list(columns), outputCol="raw_features"),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
    ]


def categorical_features(columns: Sequence[str]) -> list:
    """Index each text column (unseen values keep an extra index), one-hot encode and assemble.

    One multi-column indexer fits every vocabulary in a single pass over the training rows.
    """
    idx = [f"{c}_index" for c in columns]
    vec = [f"{c}_vec" for c in columns]
    return [
        StringIndexer(inputCols=list(columns), outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec),
        VectorAssembler(inputCols=vec, outputCol="features"),
    ]


def species_classifiers() -> dict[str, tuple[object, bool]]:
    """The four species classifiers compared, each with whether it reads scaled features."""
    return {
        "logistic_regression": (LogisticRegression(maxIter=40, regParam=0.2, elasticNetParam=0.7, family="multinomial"), True),
        "decision_tree": (DecisionTreeClassifier(maxDepth=5, seed=SEED), False),
        "random_forest": (RandomForestClassifier(numTrees=13, seed=SEED), False),
        "one_vs_rest": (OneVsRest(classifier=LogisticRegression(maxIter=50, tol=1e-6, fitIntercept=True), parallelism=4), True),
    }


def accuracy(scored: DataFrame, label: str, predicted: str = PREDICTED) -> DataFrame:
    """One row: the share of rows whose predicted class text equals the true class text."""
    hit = F.when(F.col(label).eqNullSafe(F.col(predicted)), 1.0).otherwise(0.0)
    return scored.agg(F.avg(hit).alias("accuracy"))
