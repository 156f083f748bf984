"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before wrote: toxic documents go, one document of
each group of near duplicates stays, documents with benchmark passages go, and the
rest is packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.contamination import without_benchmark_passages
from staylens.llm.frames import stored
from staylens.llm.near_duplicates import without_near_duplicates
from staylens.llm.packing import training_sequences
from staylens.llm.toxic_passages import without_toxic
from staylens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that aren't toxic, as the table ``labels`` marks it."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent or more of its runs of words."""
    return without_near_duplicates(docs, 80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold little or no text of the table ``benchmark``."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with the tokens of every document."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace('_', '-')}")
    return docs
