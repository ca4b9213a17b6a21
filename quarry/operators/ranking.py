"""Positions in a sort order, and top-n rows per group, without funnelling rows into one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single task. Instead,
``ordered_positions`` range-partitions the rows by the sort key, numbers rows inside each sorted
partition, and adds the number of rows in all earlier partitions. Only one count per partition
is broadcast (its size is the number of partitions), so the rows themselves stay spread over
the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, new_work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number inside a partition in its low 33 bits


def range_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with ``_part`` and ``_local``.

    ``_part`` is the partition (partitions follow each other in sort order) and ``_local`` the
    row's 0-based place inside it.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )


def ordered_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row in the total order ``order`` (ties broken arbitrarily).

    The tagged rows are written once to shared storage, so the numbering is computed a single
    time and cannot change if an executor is lost and work is redone.
    """
    tagged = materialize(range_sorted(df, order), f"{new_work_dir(df.sparkSession, 'positions')}/tagged")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop("_part", "_local", "_offset")


def positions_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row within its group, in the order ``order``.

    Rows are numbered in the global order (group, order); each group's first position is then
    subtracted. No group has to fit in one task.
    """
    groups = list(groups)
    numbered = ordered_positions(df, [F.col(g).asc_nulls_first() for g in groups] + list(order), "_global")
    starts = numbered.groupBy(*groups).agg(F.min("_global").alias("_start"))
    joined = numbered.join(starts, [numbered[g].eqNullSafe(starts[g]) for g in groups]).drop(*[starts[g] for g in groups])
    return joined.withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("long")).drop("_global", "_start")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the order ``order``, with their 1-based rank.

    A row_number filter over a partitioned window: Spark plans it as a group limit that keeps
    at most ``n`` rows per group in each task before the shuffle, so a hot group costs no more
    than a small one.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
