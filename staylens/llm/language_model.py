"""A bigram language model of a corpus, in compact files that tasks map into memory.

Every word is known by a 64-bit hash. The trie's first level holds the hashes in
order, their counts, and pointers to where the words that follow each begin; the
second level holds those successors. Hashes, counts and pointers only ascend (counts
as running totals, successors after their context's place), so all are kept as
Elias-Fano sequences. Probabilities are absolutely discounted and take one byte;
what is discounted goes to the single-word model. All pairs are kept, also those seen
only once.

The trie is split by hash into files of even size. Tasks count their own documents
and send each file's share as such sequences too, which is far less than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_text import IS_SPACE, distinct, hashed_words, portions
from staylens.llm.elias_fano import EliasFano, encode, from_bytes, to_bytes
from staylens.llm.frames import shared_folder, stored
from staylens.llm.shared_files import read_file, write_file

#: Stands for the end of a text, and before its first word.
END = np.uint64(1)
DISCOUNT = 0.75
#: Text that a task counts at a time; more merges more repeats but takes more memory.
COUNTED_CHARACTERS = 16_000_000
#: One step of a stored logarithm (base 10); two bytes reach to 10**-16.
LOG_STEP = 1 / 4096

_LOW = np.uint64(0xFFFFFFFF)
_UP = np.uint64(32)


def tokens_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text's begin."""
    hashes, firsts = hashed_words(texts, ~IS_SPACE)
    return np.insert(hashes, firsts[1:], END), firsts + np.arange(len(firsts))


def _before(tokens: np.ndarray) -> np.ndarray:
    """What stands before each token; texts in a row each end with END."""
    return np.concatenate([[END], tokens[:-1]]).astype(np.uint64)


def _totals(counts: np.ndarray) -> list[np.ndarray]:
    return encode(np.concatenate([[0], np.cumsum(counts)]))


def _counts(parts: list[np.ndarray]) -> np.ndarray:
    totals = EliasFano(*parts)
    return np.diff(totals[np.arange(len(totals))].astype(np.int64))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of counts of each."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _share_counts(tokens: np.ndarray, file_bits: int) -> Iterator[tuple[int, bytes]]:
    """Counts of words and pairs, by the file that their (first) word belongs to."""
    if not len(tokens):
        return
    words, _, which = distinct(tokens)
    counts = np.bincount(which)
    before = np.searchsorted(words, END) if words[0] <= END else 0
    context = np.concatenate([[before], which[:-1]]).astype(np.uint64)
    pairs, pair_counts = _summed(context << _UP | tokens & _LOW, np.ones(len(tokens), np.int64))
    edges = np.arange(1, 1 << file_bits).astype(np.uint64) << np.uint64(64 - file_bits)
    word_cuts = np.concatenate([[0], np.searchsorted(words, edges), [len(words)]])
    pair_cuts = np.searchsorted(pairs, word_cuts.astype(np.uint64) << _UP)
    for k in range(1 << file_bits):
        a, b, c, d = *word_cuts[k : k + 2], *pair_cuts[k : k + 2]
        if a < b:
            local = pairs[c:d] - (np.uint64(a) << _UP)
            parts = [encode(words[a:b]), _totals(counts[a:b]), encode(local)]
            yield k, to_bytes([x for p in (*parts, _totals(pair_counts[c:d])) for x in p])


def _quantised(shares: np.ndarray) -> np.ndarray:
    """Probabilities above 0 in two bytes each, rounded down so that none add up to more than 1."""
    steps = -np.log10(shares.clip(1e-30)) / LOG_STEP
    return np.ceil(steps - 1e-9).clip(0, 65535).astype("<u2").view(np.uint8)


_SHARE_OF = 10.0 ** (-LOG_STEP * np.arange(65536))


def build_trie(shares: list[np.ndarray]) -> tuple[bytes, int, int]:
    """One file of the trie from the counts of many tasks; with its tokens and distinct words."""
    parts = [from_bytes(x) for x in shares]
    own_words = [EliasFano(*p[:3]) for p in parts]
    own_words = [w[np.arange(len(w))] for w in own_words]
    words, counts = _summed(
        np.concatenate(own_words), np.concatenate([_counts(p[3:6]) for p in parts])
    )
    keys = []
    for mine, p in zip(own_words, parts, strict=True):
        pairs = EliasFano(*p[6:9])
        pairs = pairs[np.arange(len(pairs))]
        at = np.searchsorted(words, mine)[(pairs >> _UP).astype(np.int64)]
        keys.append(at.astype(np.uint64) << _UP | pairs & _LOW)
    pairs, pair_counts = _summed(
        np.concatenate(keys), np.concatenate([_counts(p[9:12]) for p in parts])
    )
    context = (pairs >> _UP).astype(np.int64)
    share = (pair_counts - DISCOUNT) / counts[context]
    # Every known pair leaves its discount to unknown ones.
    left = DISCOUNT * np.bincount(context, minlength=len(words)) / counts
    pointers = np.searchsorted(context, np.arange(len(words) + 1))
    trie = [*encode(words), *_totals(counts), *encode(pointers), *encode(pairs)]
    return to_bytes([*trie, _quantised(share), _quantised(left)]), int(counts.sum()), len(words)


class TrieFile:
    """One mapped file of the trie."""

    def __init__(self, data: np.ndarray):
        parts = from_bytes(data)
        self.words, self.totals, self.pointers, self.pairs = (
            EliasFano(*parts[k : k + 3]) for k in (0, 3, 6, 9)
        )
        self.shares, self.left = (x.view("<u2") for x in parts[12:])

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of words in the first level, -1 for unknown ones."""
        at = self.words.successor(words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        return np.where(known, at, -1)

    def counts(self, at: np.ndarray) -> np.ndarray:
        return (self.totals[at + 1] - self.totals[at]).astype(np.int64)

    def share(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Discounted probability of words after known contexts; 0 for unknown pairs."""
        key = context.astype(np.uint64) << _UP | word & _LOW
        start, end = (self.pointers[context + k].astype(np.int64) for k in (0, 1))
        at = self.pairs.successor(key, start, end)
        found = at < end
        found[found] = self.pairs[at[found]] == key[found]
        out = np.zeros(len(at))
        out[found] = _SHARE_OF[self.shares[at[found]]]
        return out


@dataclass(frozen=True)
class LanguageModel:
    """Files of the trie by the highest bits of a word's hash, and the corpus's size."""

    files: dict[int, str]
    file_bits: int
    tokens: int
    words: int

    def score(self, tries: dict[int, TrieFile], texts: pd.Series) -> pd.DataFrame:
        """Logarithms (base 10) of each text's probability, alone by words and by the model."""
        tokens, firsts = tokens_of(texts)
        words, _, which = distinct(tokens)
        file_of = (words >> np.uint64(64 - self.file_bits)).astype(np.int64)
        place = np.full(len(words), -1)
        counts = np.zeros(len(words), np.int64)
        left = np.ones(len(words))
        cuts = np.searchsorted(file_of, np.arange((1 << self.file_bits) + 1))
        before = np.concatenate([np.searchsorted(words, [END]), which[:-1]])[: len(tokens)]
        by_context = np.argsort(before, kind="stable")
        token_cuts = np.searchsorted(before[by_context], cuts)
        pair_share = np.zeros(len(tokens))
        for k, trie in tries.items():
            own = slice(cuts[k], cuts[k + 1])
            at = place[own] = trie.find(words[own])
            known = at >= 0
            counts[own][known] = trie.counts(at[known])
            left[own][known] = _SHARE_OF[trie.left[at[known]]]
            asked = by_context[token_cuts[k] : token_cuts[k + 1]]
            asked = asked[place[before[asked]] >= 0]
            pair_share[asked] = trie.share(place[before[asked]], tokens[asked])
        alone = (counts + 1) / (self.tokens + self.words + 1)
        both = pair_share + left[before] * alone[which]
        total = lambda x: np.add.reduceat(x, firsts[:-1]) if len(texts) else x
        return pd.DataFrame({
            "n_tokens": np.diff(firsts),
            "n_known": total((counts > 0).astype(np.int64)[which]),
            "base_score": total(np.log10(alone)[which]),
            "score": total(np.log10(both)),
        })


def learn_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words and pairs of the documents' texts and write the trie."""
    spark = docs.sparkSession
    folder = shared_folder(spark, "language-model")
    file_bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in portions(batch.text, COUNTED_CHARACTERS):
                shares = list(_share_counts(tokens_of(batch.text[rows])[0], file_bits))
                yield pd.DataFrame(shares, columns=["part", "share"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        data, tokens, words = build_trie([np.frombuffer(x, np.uint8) for x in rows.share])
        return pd.DataFrame([[rows.part[0], write_file(folder, data), tokens, words]])

    shares = docs.select("text").mapInPandas(count, "part long, share binary")
    built = shares.groupBy("part").applyInPandas(build, "part long, file string, n long, v long")
    files = stored(built, "language-model-files").collect()
    return LanguageModel(
        {r.part: r.file for r in files}, file_bits, sum(r.n for r in files), sum(r.v for r in files)
    )


SCORES = "n_tokens long, n_known long, base_score double, score double"


def text_score(model: LanguageModel, text: str = "text") -> Column:
    """Probability of a text under the model; a null text is an empty one, just its end."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tries = {k: TrieFile(read_file(file)) for k, file in model.files.items()}
        for texts in batches:
            for rows in portions(texts):
                yield model.score(tries, texts[rows])

    return F.pandas_udf(score, SCORES)(text)


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score all documents by a model learned from six sevenths of them.

    Documents whose id has a CRC-32 of remainder 2 by seven are held out; those
    with a null id are learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = learn_language_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_score(model).alias("s"))
    return scored.select(
        "doc_id",
        "held_out",
        "s.n_tokens",
        "s.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score",
        "s.score",
    )
