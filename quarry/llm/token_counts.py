"""Token counts of documents, without the token ids.

Every distinct pre-token of a task is counted once. The counts are joined to the pre-tokens of
each document and summed, so the cost follows the distinct words, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import piece_counter, text_slices


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Tokens of a text as the tokenizer file gives them, without added special tokens (null: 0)."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([n for part in text_slices(texts) for n in counter(part)], dtype="int64")

    return count(text)


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``documents``.

    A null or empty text has no bytes and no tokens. Repeated rows each give a row; an empty table
    gives an empty one. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
