"""From raw documents to token files for training, in five stages.

Documents of low quality go, one document of each group of near-duplicates stays, documents that
hold benchmark items go, the sources are mixed to their target weights, and the mix is written as
packed token files. Every stage but the last returns the columns of ``documents``; its result is
written as Parquet in shared storage and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.jobs import source_weights, token_file_digest
from quarry.llm.mixing import mix_sources, repeat_documents
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.quality import keep_good_documents, train_on_labels
from quarry.llm.rows import packed_rows
from quarry.session import materialize, new_work_dir
from quarry.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return keep_good_documents(docs, train_on_labels(docs, read_table(spark, sf_dir, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    packed = packed_rows(docs, "mixed-sources")
    own = packed.select("row_key", "row.doc_id", "row.source", "row.text")
    return repeat_documents(packed, mix_sources(own, source_weights(own))).select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place and checksum of every document in the packed token files."""
    return token_file_digest(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents`` of the folder."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
