"""Token files: documents as ids of a fixed number of bits, with random access.

A token dataset is a Parquet table of blocks, so it can live in any store that Spark writes to
and a lost task is simply written again. Each block holds whole documents in ascending
``doc_id`` order:

======== ================= ==========================================================
shard    int               part of the dataset; shards follow each other in order
block    int               number of the block within its shard
offset   long              tokens of the shard before the block
doc_ids  array<long>       the block's documents
lengths  array<int>        their numbers of tokens, end ids included
bits     binary            all ids, ``width`` bits each, lowest bit first, without gaps
======== ================= ==========================================================

``width`` is the smallest number of bits that holds every id of the vocabulary. As it is fixed,
id ``i`` of a block starts at bit ``i * width``, and numpy unpacks any span at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.pieces import ID_TYPE, id_bytes, piece_encoder, text_slices

_BLOCK_SCHEMA = "shard int, block int, offset long, doc_ids array<long>, lengths array<int>, width int, bits binary"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` as consecutive ``width``-bit numbers, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype(ID_TYPE).view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(bits: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from number ``start`` of packed ids; only their own bytes are touched."""
    if width in (8, 16, 32):
        return np.frombuffer(bits, f"<u{width // 8}", count, start * width // 8).astype(ID_TYPE)
    first, skip = divmod(start * width, 8)
    own = np.frombuffer(bits, np.uint8)[first : -(-(start + count) * width // 8)]
    flat = np.unpackbits(own, bitorder="little")[skip : skip + count * width].reshape(count, width)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = flat
    return np.packbits(wide, axis=1, bitorder="little").view(ID_TYPE).ravel()


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, block_tokens: int = 1 << 18
) -> None:
    """Encode every text of ``documents``, each followed by ``end_id``, as a new token dataset at ``path``.

    Documents are sorted by ``doc_id`` across the shards (null first; repeated rows follow each
    other by text). A null or empty text is the end id alone. A block is closed once it holds
    ``block_tokens`` ids. An empty table gives a dataset without blocks.
    """
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values(), default=0)
    width = max(largest, end_id, 1).bit_length()
    end = id_bytes([end_id])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = piece_encoder(tokenizer_path), TaskContext.get().partitionId()
        block = offset = held = 0
        doc_ids: list = []
        ids: list[bytes] = []

        def closed() -> pd.DataFrame:
            lengths = [len(own) // ID_TYPE.itemsize for own in ids]
            bits = pack_ids(np.frombuffer(b"".join(ids), ID_TYPE), width)
            return pd.DataFrame({
                "shard": [shard], "block": [block], "offset": [offset], "doc_ids": [doc_ids], "lengths": [lengths],
                "width": [width], "bits": [bits],
            })

        for batch in batches:
            keys = iter(batch["doc_id"].astype("object").where(batch["doc_id"].notna(), None))
            for texts in text_slices(batch["text"]):
                for own in encoder(texts):
                    ids.append(own + end)
                    doc_ids.append(next(keys))
                    held += len(ids[-1]) // ID_TYPE.itemsize
                    if held >= block_tokens:
                        yield closed()
                        offset += held
                        block, held, doc_ids, ids = block + 1, 0, [], []
        if ids:
            yield closed()

    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInPandas(encode, _BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token dataset with ``start``, the number of ids in the whole dataset before each.

    Only one row per shard is summed up in order and sent to the executors.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    n_tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.sum(n_tokens).alias("_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("_before") + F.col("offset")).drop("_before")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token dataset: ``doc_id``, ``start``, ``n_tokens`` and its ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.asarray(row.lengths, "int64")
                ends = lengths.cumsum()
                ids = unpack_ids(row.bits, row.width, 0, int(ends[-1])).tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + ends - lengths, "n_tokens": lengths,
                    "ids": [ids[(e - n) * ID_TYPE.itemsize : e * ID_TYPE.itemsize] for e, n in zip(ends, lengths)],
                })

    blocks = token_blocks(spark, path).select("start", "doc_ids", "lengths", "width", "bits")
    return blocks.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_token_span(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start`` of the whole dataset; only the blocks that hold them are unpacked."""
    blocks = token_blocks(spark, path)
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    held = blocks.where((F.col("start") < start + count) & (F.col("start") + tokens > start)).orderBy("start")
    parts = []
    for row in held.select("start", tokens.alias("n"), "width", "bits").toLocalIterator():
        first = max(start - row.start, 0)
        parts.append(unpack_ids(bytes(row.bits), row.width, first, min(row.n, start + count - row.start) - first))
    return np.concatenate(parts) if parts else np.empty(0, ID_TYPE)
