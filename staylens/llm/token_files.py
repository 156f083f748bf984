"""Write a corpus as binary token files and read it back.

Documents go to files in ascending order of their id. A file holds the ids and
token counts of its documents and one wavelet matrix over all their tokens, each
document ending with an end token, so single tokens, counts of a token and its
places can be read without unpacking the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import shared_folder, stored
from staylens.llm.shared_files import read_file, write_file
from staylens.llm.tokenizing import default_tokenizer, encoder, read_tokenizer
from staylens.llm.wavelet_matrix import WaveletMatrix, pack

END_ID = 0
#: A file is closed once it holds so many tokens.
FILE_TOKENS = 8_000_000
#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min


def with_ends(counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Put the end token after the tokens of each document."""
    return np.insert(ids, np.cumsum(counts), END_ID)


class TokenFile:
    """One token file: documents, their token counts, and the tokens."""

    def __init__(self, data: np.ndarray):
        n_docs = int(data[:8].view("<i8")[0])
        self.doc_ids, self.n_tokens = data[8 : 8 + 16 * n_docs].view("<i8").reshape(2, n_docs)
        self.tokens = WaveletMatrix(data[8 + 16 * n_docs :])

    @staticmethod
    def to_bytes(doc_ids: np.ndarray, n_tokens: np.ndarray, tokens: np.ndarray, planes: int) -> bytes:
        head = np.concatenate([[len(doc_ids)], doc_ids, n_tokens]).astype("<i8")
        return head.tobytes() + pack(tokens, planes)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Tokenize documents (doc_id, text) into files under ``folder``.

    Returns one row per file: its path, first document id, number of tokens, and
    ``start``, the tokens of all files before it. Null ids come first; documents
    with the same id are in order of their texts.
    """
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json)
        planes = int(encode.tokenizer.get_vocab_size() - 1).bit_length()
        doc_ids, counts, tokens = [], [], []

        def close() -> pd.DataFrame:
            own = np.concatenate(doc_ids)
            everything = np.concatenate(tokens)
            data = TokenFile.to_bytes(own, np.concatenate(counts), everything, planes)
            for part in (doc_ids, counts, tokens):
                part.clear()
            file = write_file(folder, data)
            return pd.DataFrame({"file": [file], "first_doc": own[:1], "n_tokens": len(everything)})

        for batch in batches:
            own, done = batch.doc_id.fillna(NO_ID).to_numpy(np.int64), 0
            for count, ids in encode.encode(batch.text):
                doc_ids.append(own[done : done + len(count)])
                counts.append(count + 1)
                tokens.append(with_ends(count, ids).astype(np.uint16 if planes <= 16 else np.uint32))
                done += len(count)
                if sum(map(len, tokens)) >= FILE_TOKENS:
                    yield close()
        if doc_ids:
            yield close()

    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    in_order = in_order.sortWithinPartitions("doc_id", "text")
    numbered = in_order.withColumn("doc_id", F.coalesce("doc_id", F.lit(int(NO_ID))))
    files = stored(numbered.mapInPandas(write, "file string, first_doc long, n_tokens long"), "files")
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document in the given files: where its tokens start, how many, and their CRC-32."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch.file, batch.start, strict=True):
                found = TokenFile(read_file(file))
                tokens = found.tokens.unpack().astype("<u4")
                ends = np.cumsum(found.n_tokens)
                starts = ends - found.n_tokens
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends, strict=True)]
                doc_ids = pd.Series(found.doc_ids, dtype="Int64")
                yield pd.DataFrame({
                    "doc_id": doc_ids.mask(doc_ids == NO_ID),
                    "start": start + starts,
                    "n_tokens": found.n_tokens,
                    "ids_crc32": np.array(sums, np.int64),
                })

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame) -> DataFrame:
    """Write all documents to token files of the byte-level vocabulary and read them back."""
    folder = shared_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, default_tokenizer("byte_bpe_50k.json"), folder))
