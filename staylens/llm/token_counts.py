"""Count the tokens of documents, each distinct text once and for all.

Counts live in a cache: a Parquet table of (tokenizer digest, content digest,
number of tokens). A run looks its texts up by digest, encodes only those that
are missing, each once, and appends their counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import shared_folder
from staylens.llm.tokenizing import default_tokenizer, encoder, read_tokenizer

CACHE = "content string, n_tokens long, tokenizer string"


def _counts(texts: pd.Series, tokenizer_json: str) -> pd.Series:
    found = encoder(tokenizer_json).encode(texts, want_ids=False)
    return pd.Series(np.concatenate([np.zeros(0, np.int64), *(count for count, _ in found)]))


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Per document (doc_id, text): its UTF-8 bytes and number of tokens.

    ``cache_path`` is a folder that all executors reach; it is created if need
    be, and counts already there are used. A null text is an empty one, with no
    tokens. Repeated texts and documents each get their row.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(spark, tokenizer_path)
    tokenizer = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("ignore").partitionBy("tokenizer").parquet(cache_path)

    def known() -> DataFrame:
        cache = spark.read.schema(CACHE).parquet(cache_path)
        return cache.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens")

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_tokens = _counts(batch.text, tokenizer_json)
            yield pd.DataFrame({"content": batch.content, "n_tokens": n_tokens})

    distinct = texts.groupBy("content").agg(F.first("text").alias("text"))
    missing = distinct.join(known(), "content", "left_anti")
    new = missing.mapInPandas(count, "content string, n_tokens long")
    new = new.withColumn("tokenizer", F.lit(tokenizer))
    new.write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    counts = known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sizes.join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens")


def token_count_report(docs: DataFrame, token_limit: int = 512) -> DataFrame:
    """Token counts of all documents from a new cache, and whether each is over the limit."""
    cache = shared_folder(docs.sparkSession, "token-counts")
    counts = token_counts(docs, default_tokenizer("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)
