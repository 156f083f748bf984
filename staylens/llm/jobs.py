"""Text jobs over the tables of one folder; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import (
    contamination,
    exact_duplicates,
    language_model,
    license_notices,
    main_text,
    near_duplicates,
    nearest_vectors,
    packing,
    source_divergence,
    token_alignment,
    token_counts,
    token_files,
    toxic_passages,
)
from staylens.llm.frames import shared_folder
from staylens.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return contamination.contamination_report(docs, benchmark)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return license_notices.license_notices(read_table(spark, tables_dir, "documents"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), 85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.main_text(read_table(spark, tables_dir, "pages"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of most of them."""
    return language_model.language_model_scores(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document."""
    return token_counts.token_count_report(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxic_passages.toxicity_report(docs, labels)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as read back from binary token files."""
    return token_files.token_file_round_trip(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth vector."""
    return nearest_vectors.nearest_of_every_hundredth(read_table(spark, tables_dir, "embeddings"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of those with the same text; starts a new state."""
    table = f"{tables_dir.rstrip('/')}/documents.parquet"
    return exact_duplicates.exact_duplicates(spark, table, shared_folder(spark, "seen-state"))


def vocabulary_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    return token_alignment.byte_and_piece_alignment(read_table(spark, tables_dir, "documents"))


def source_vocabulary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source are from those of other sources of its language."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
