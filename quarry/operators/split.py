"""Repeatable splits of a table by a hash of its key.

``randomSplit`` depends on how rows are partitioned, so the same table read with a different
layout splits differently. Here a row's part depends only on its key and a seed: the first 32
bits of ``md5("<seed>:<key>")`` taken modulo 10,000 pick a bucket, and consecutive ranges of
buckets form the parts. Equal keys always land in the same part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def hash_bucket(key: Column, seed: int = 42) -> Column:
    """A bucket in [0, 10000) that depends only on the key and the seed."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def assign_parts(df: DataFrame, key: str, parts: Sequence[tuple[str, float]], seed: int = 42, name: str = "part") -> DataFrame:
    """Add a ``part`` column: ``parts`` lists (name, share) in order; the last part takes the rest."""
    bucket = hash_bucket(F.col(key), seed)
    expr = None
    upper = 0
    for part_name, share in parts[:-1]:
        upper += round(share * BUCKETS)
        expr = F.when(bucket < upper, F.lit(part_name)) if expr is None else expr.when(bucket < upper, F.lit(part_name))
    last = F.lit(parts[-1][0])
    return df.withColumn(name, last if expr is None else expr.otherwise(last))


def split_sql(key_sql: str, seed: int = 42) -> str:
    """The same bucket as DuckDB SQL over a key expression."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT % {BUCKETS})"
