"""Classification quality from a confusion table.

Every metric is derived from one table of ``(label, prediction, n)`` rows, so scoring a large
table costs one aggregation; the metrics themselves work on a table whose size is bounded by the
number of classes squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", n: str = "n") -> DataFrame:
    """``label, prediction, n``: rows per pair of true and predicted class."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias(n))


def metrics_from_confusion(confusion: DataFrame, label: str = "label", prediction: str = "prediction", n: str = "n") -> DataFrame:
    """One row: ``rows, accuracy, f1_by_true, f1_by_predicted``.

    For each class c of the union of labels and predictions, F1(c) = 2 tp(c) / (true(c) +
    predicted(c)); ``f1_by_true`` averages it weighted by true counts (the usual weighted F1),
    ``f1_by_predicted`` weighted by predicted counts. Metrics of an empty table are null.
    """
    hits = F.when(F.col(label).eqNullSafe(F.col(prediction)), F.col(n)).otherwise(F.lit(0))
    per_true = confusion.groupBy(F.col(label).alias("c")).agg(F.sum(n).alias("t"), F.sum(hits).alias("tp"))
    per_pred = confusion.groupBy(F.col(prediction).alias("c")).agg(F.sum(n).alias("p"))
    classes = per_true.join(per_pred, per_true["c"].eqNullSafe(per_pred["c"]), "full").select(
        F.coalesce(per_true["t"], F.lit(0)).alias("t"),
        F.coalesce(per_pred["p"], F.lit(0)).alias("p"),
        F.coalesce(per_true["tp"], F.lit(0)).alias("tp"),
    )
    f1 = F.try_divide(2.0 * F.col("tp"), (F.col("t") + F.col("p")).cast("double"))
    total_true = F.sum("t")
    return classes.agg(
        F.coalesce(total_true, F.lit(0)).cast("bigint").alias("rows"),
        F.try_divide(F.sum("tp").cast("double"), total_true.cast("double")).alias("accuracy"),
        F.try_divide(F.sum(F.col("t") * f1), total_true.cast("double")).alias("f1_by_true"),
        F.try_divide(F.sum(F.col("p") * f1), F.sum("p").cast("double")).alias("f1_by_predicted"),
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Metrics of scored rows, through their confusion table."""
    return metrics_from_confusion(confusion_counts(scored, label, prediction), label, prediction)


METRICS_FROM_PAIRS_SQL = """
WITH conf AS (SELECT {label} AS label, {prediction} AS prediction, count(*) AS n FROM ({source}) GROUP BY ALL),
t AS (SELECT label AS c, sum(n) AS t, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp FROM conf GROUP BY label),
p AS (SELECT prediction AS c, sum(n) AS p FROM conf GROUP BY prediction),
k AS (SELECT coalesce(t.t, 0) AS t, coalesce(p.p, 0) AS p, coalesce(t.tp, 0) AS tp
      FROM t FULL OUTER JOIN p ON t.c = p.c)
SELECT CAST(sum(t) AS BIGINT) AS rows,
       sum(tp) / sum(t) AS accuracy,
       sum(t * 2.0 * tp / (t + p)) / sum(t) AS f1_by_true,
       sum(p * 2.0 * tp / (t + p)) / sum(p) AS f1_by_predicted
FROM k
"""
