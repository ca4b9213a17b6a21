"""Corpus jobs over a folder of tables.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). The folder of tokenizer files is taken from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark_leaks
from quarry.llm.licenses import find_licenses
from quarry.llm.main_text import extract_main_text, train_node_model
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicate_classes
from quarry.llm.quality import score_documents, train_on_labels
from quarry.llm.simhash import simhash_components
from quarry.llm.source_audit import audit_sources
from quarry.llm.token_counts import token_counts
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.url_rules import judge_urls
from quarry.llm.vector_search import nearest_neighbours
from quarry.llm.whitening import whiten
from quarry.operators.ranking import ordered_positions
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Weights of the sources in the order of their names; they repeat.
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weights(documents: DataFrame) -> DataFrame:
    """``SOURCE_WEIGHTS`` dealt to the sources in code point order, null last."""
    named = ordered_positions(documents.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return named.select("source", weights[(F.col("position") - 1) % len(SOURCE_WEIGHTS)].cast("double").alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes; one and a half times the corpus in all."""
    documents = read_table(spark, tables_dir, "documents")
    return mix_sources(documents, source_weights(documents)).drop("passes")


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token files and report each document's place and checksum in them."""
    return token_file_digest(read_table(spark, tables_dir, "documents"))


def token_file_digest(documents: DataFrame) -> DataFrame:
    """Token files of ``documents`` in a new folder, read back as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'token-files')}/documents"
    write_token_files(documents, path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 2,048 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(pages, train_node_model(pages))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in each document, also with a few edits."""
    return find_benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return score_documents(documents, train_on_labels(documents, read_table(spark, tables_dir, "labels")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and of equal variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from the other sources of its language, and its most typical terms."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def document_fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents that it is linked to."""
    return simhash_components(read_table(spark, tables_dir, "documents"))
