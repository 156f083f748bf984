"""Align the tokens that two tokenizers make of the same texts.

Tokens of one text overlap where their byte ranges do. The one that starts later
starts within the other, so an as-of merge of the starts finds every overlap: once
with the tokens of the first tokenizer looking for the token of the second that
covers their start, and once the other way round. Where both end a token at the same
byte, the text falls into groups that correspond exactly.

How often two ids overlap in the whole corpus tells which id of one vocabulary best
stands for an id of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.byte_text import column_bytes, distinct, slices, span_hashes
from staylens.llm.frames import stored
from staylens.llm.tokenizing import PieceEncoder, default_tokenizer, read_binary, read_tokenizer

#: Bytes of text aligned at a time.
PORTION_BYTES = 2 << 20
#: Bytes split into words at a time.
SLICE_BYTES = 1 << 20
#: Words whose pieces a worker remembers; beyond it starts afresh.
REMEMBERED_WORDS = 500_000

_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_level_bytes(entries: list[str]) -> list[bytes]:
    """Bytes of a byte-level vocabulary's entries, which show every byte as a printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in shown}
    code |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
    return [bytes(code.get(c, 63) for c in entry) for entry in entries]


def piece_bytes(entries: list[str]) -> list[bytes]:
    """Bytes of a sentence-piece vocabulary's entries: U+2581 is a space, <0xHH> a single byte."""
    return [
        bytes([int(x[3:5], 16)]) if len(x) == 6 and x.startswith("<0x") else x.replace("▁", " ").encode()
        for x in entries
    ]


class Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, entries: list[bytes]):
        self.length = np.fromiter(map(len, entries), np.int64, len(entries))
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def spells(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text, joined, are the bytes of the text."""
        length = self.length[ids]
        ends = np.append(0, np.cumsum(length))
        shift = np.repeat(self.start[ids] - ends[:-1], length)
        joined = self.data[shift + np.arange(len(shift))]
        own = ends[np.append(0, np.cumsum(counts))]
        return np.array([
            np.array_equal(joined[a:b], data[c:d])
            for a, b, c, d in zip(own[:-1], own[1:], offsets[:-1], offsets[1:], strict=True)
        ], bool)


class WordPieces:
    """Sentence pieces of texts; remembers those of the words it has met.

    No piece of the vocabulary has a space after another character, so words with the
    spaces before them are encoded independently of one another.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.entries = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in self.entries):
            raise ValueError("The vocabulary has pieces that span several words.")
        self.known: dict[int, list[int]] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces per text, and all ids in a row. Every text begins with a space."""
        space = data == 32
        space[1:] &= ~space[:-1]
        space[offsets[:-1]] = True
        starts = np.flatnonzero(space)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = distinct(span_hashes(data, starts, ends))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        raw, hashes = data.tobytes(), hashes.tolist()
        new = [k for k, x in enumerate(hashes) if x not in self.known]
        # The model puts a space before each text by itself, but not before nothing.
        words = [raw[starts[first[k]] + 1 : ends[first[k]]].decode() for k in new]
        for k, word, ids in zip(new, words, self.model.encode(words, num_threads=1), strict=True):
            self.known[hashes[k]] = ids if word else [self.model.piece_to_id("▁")]
        pieces = [self.known[x] for x in hashes]
        count = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter(chain.from_iterable(pieces), np.int64, count.sum())
        where, count = (np.cumsum(count) - count)[which], count[which]
        ends_at = np.append(0, np.cumsum(count))
        shift = np.repeat(where - ends_at[:-1], count)
        return np.diff(ends_at[np.searchsorted(starts, offsets)]), ids[shift + np.arange(len(shift))]


def covering_links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All overlapping tokens of two tokenizations, as pairs of their numbers ``a`` and ``b``.

    The frames hold ``document``, ``start`` and the token's number. Starts count on
    through all documents, whose tokens have no gaps on either side.
    """
    within_b = pd.merge_asof(a, b, on="start", by="document")
    # A token of b that starts where one of a does has been found already.
    later = b[~np.isin(b["start"], a["start"], assume_unique=True)]
    within_a = pd.merge_asof(later, a, on="start", by="document")
    return pd.concat([within_b[["a", "b"]], within_a[["a", "b"]]], ignore_index=True)


class Aligner:
    """Aligns the tokens of two vocabularies; a worker keeps it for its later tasks."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.first = PieceEncoder(tokenizer_json, special_as_text=True)
        entries = {k: x for x, k in self.first.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.a = Vocabulary(byte_level_bytes([entries.get(k, "") for k in range(max(entries) + 1)]))
        self.second = WordPieces(model)
        self.b = Vocabulary(piece_bytes(self.second.entries))
        size = max(len(self.a.length), len(self.b.length))
        self.written = np.array([[f"{k}{mark}" for k in range(size)] for mark in ",|;"], object)

    def _digests(self, ids_a, ids_b, common_a, common_b, n_a, n_b) -> list[str]:
        """Per text, the SHA-256 of its groups written as ``a,a|b;a|b,b``."""
        starts_a, starts_b = np.flatnonzero(common_a), np.flatnonzero(common_b)
        ends_a = np.append(starts_a[1:], len(ids_a))
        written = np.empty(len(ids_a) + len(ids_b), object)
        for ids, common, other, mark in ((ids_a, common_a, starts_b, 1), (ids_b, common_b, ends_a, 2)):
            last = np.append(common[1:], True)[: len(ids)]
            place = np.arange(len(ids)) + other[np.cumsum(common) - 1]
            written[place] = self.written[last * mark, ids]
        ends = np.cumsum(n_a + n_b)
        texts = ("".join(written[a:b].tolist())[:-1] for a, b in zip(ends - n_a - n_b, ends, strict=True))
        return [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]

    def align(self, texts: pd.Series) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Columns with one value per text, then the id pairs (first id shifted by 32 bits)
        that overlap somewhere in these texts, and how often each does.

        The column ``links`` holds the place of each link's pair, in two or four bytes.
        """
        spaced = texts.where(texts.isna() | (texts == ""), " " + texts)
        data, offsets = column_bytes(spaced)
        full = np.flatnonzero(np.diff(offsets))
        offsets = np.append(offsets[full], len(data))
        n_a, n_b = np.zeros((2, len(texts)), np.int64)
        ids_a, ids_b = np.zeros((2, 0), np.int64)
        if len(full):
            runs = list(self.first.encode(spaced.iloc[full]))
            count_a, ids_a = (np.concatenate(x).astype(np.int64) for x in zip(*runs, strict=True))
            runs = [
                self.second.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for a, b in slices(offsets, SLICE_BYTES)
            ]
            count_b, ids_b = (np.concatenate(x) for x in zip(*runs, strict=True))
            whole = self.a.spells(ids_a, count_a, data, offsets) & self.b.spells(ids_b, count_b, data, offsets)
            ids_a, ids_b = ids_a[np.repeat(whole, count_a)], ids_b[np.repeat(whole, count_b)]
            n_a[full], n_b[full] = count_a * whole, count_b * whole
        document = np.arange(len(texts))
        a, b = (
            pd.DataFrame({
                "document": np.repeat(document, count),
                "start": np.cumsum(vocabulary.length[ids]) - vocabulary.length[ids],
                name: np.arange(len(ids)),
            })
            for name, vocabulary, count, ids in (("a", self.a, n_a, ids_a), ("b", self.b, n_b, ids_b))
        )
        links = covering_links(a, b)
        owner = a["document"].to_numpy()[links["a"]]
        pairs = (ids_a[links["a"]] << 32 | ids_b[links["b"]])[np.argsort(owner, kind="stable")]
        places, pairs = pd.factorize(pairs)
        n_links = np.bincount(owner, minlength=len(texts))
        width = 2 if len(pairs) <= 1 << 16 else 4
        ends = np.cumsum(n_links) * width
        raw = places.astype(f"<u{width}").tobytes()
        common_a = np.isin(a["start"], b["start"], assume_unique=True)
        common_b = np.isin(b["start"], a["start"], assume_unique=True)
        columns = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(a["document"][common_a], minlength=len(texts)),
            "n_links": n_links,
            "groups_sha256": self._digests(ids_a, ids_b, common_a, common_b, n_a, n_b),
            "links": [raw[x:y] for x, y in zip(ends - n_links * width, ends, strict=True)],
        }
        return columns, pairs, np.bincount(places, minlength=len(pairs))


_aligners: dict[int, Aligner] = {}


def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The worker's aligner of these vocabularies."""
    key = hash((tokenizer_json, model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokenizer_json, model)
    return _aligners[key]


def aligned_documents(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Alignment of each document (doc_id, text), in numbered portions.

    A portion's distinct id pairs and how often each overlaps there are with its first
    document; ``links`` of every document refers to them.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pandas()
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            sizes = np.append(0, np.cumsum(sizes, dtype=np.int64))
            for a, b in slices(sizes, PORTION_BYTES):
                columns, pairs, counts = aligner(tokenizer_json, model).align(texts.iloc[a:b])
                rest = [None] * (b - a - 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, b - a),
                    "portion": np.full(b - a, portion),
                    **columns,
                    "pairs": pa.array([pairs, *rest], pa.list_(pa.int64())),
                    "pair_links": pa.array([counts, *rest], pa.list_(pa.int64())),
                })
                portion += 1

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rest = "links binary, pairs array<long>, pair_links array<long>"
    return docs.mapInArrow(align, f"doc_id {id_type}, portion long, {_COUNTS}, {rest}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per id pair: its links in the whole corpus, and whether no other first id has more
    with the pair's second id."""
    entries = aligned.select(F.inline(F.arrays_zip("pairs", "pair_links")))
    counts = entries.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_links").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("count") == most)


def token_alignment(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document (doc_id, text).

    The first vocabulary is a byte-level one (.json), the second one of sentence pieces
    (.model). Both encode the text with a space before it; special strings are plain text.
    Returns per document: tokens of both sides (n_a, n_b), groups that end together,
    overlapping pairs of tokens (n_links), those of them whose id pair is the most frequent
    of its second id in all documents (n_best), the sum of the links' counts over all
    documents (count_sum), and a digest of the groups.

    Null and empty texts, and texts that either side can't spell exactly, have no tokens:
    zeros and an empty digest. Repeated documents count each time.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(spark, tokenizer_path)
    model = read_binary(spark, model_path)
    aligned = stored(aligned_documents(docs, tokenizer_json, model), "aligned-tokens")
    places = aligned.where("pairs is not null").select("portion", F.posexplode("pairs").alias("place", "pair"))
    known = places.join(pair_counts(aligned).hint("merge"), "pair").select(
        F.col("portion").alias("of_portion"), "place", "count", "best"
    )

    def look_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["place"].to_numpy())
        count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order]
        own = [
            np.frombuffer(x, f"<u{len(x) // n}") if n else np.zeros(0, np.int64)
            for x, n in zip(documents["links"].to_pylist(), documents["n_links"].to_pylist(), strict=True)
        ]
        columns = {
            "n_best": pa.array([int(best[x].sum()) for x in own], pa.int64()),
            "count_sum": pa.array([int(count[x].sum()) for x in own], pa.int64()),
        }
        out = documents.drop_columns(["portion", "links"])
        for name, values in columns.items():
            out = out.append_column(name, values)
        return out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = (
        aligned.drop("pairs", "pair_links")
        .groupBy("portion")
        .cogroup(known.groupBy("of_portion"))
        .applyInArrow(look_up, f"doc_id {id_type}, {_COUNTS}, n_best long, count_sum long")
    )
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def byte_and_piece_alignment(docs: DataFrame) -> DataFrame:
    """Alignment of the byte-level vocabulary with the one of sentence pieces."""
    return token_alignment(docs, default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))
