"""Token ids of many texts from a public tokenizer, each distinct piece encoded once.

Byte-pair tokenizers first cut a text into pieces (words with their leading
space, runs of punctuation) and then encode each piece by itself. Cutting a
text only where such a border is certain therefore changes no id, and most
pieces recur, so the tokenizer itself runs once per distinct piece that a
worker meets.

A border is certain before a space next to a visible ASCII character, and
between an ASCII letter or digit and a following mark such as a full stop.
Texts that hold one of the tokenizer's special strings go to it whole.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from staylens.llm.byte_text import column_bytes, distinct, slices, span_hashes

#: Pieces that a worker remembers; beyond it starts afresh.
REMEMBERED_PIECES = 1_500_000
#: Pieces encoded in one call; the tokenizer's answer takes far more memory than the ids.
PIECES_AT_A_TIME = 5_000
#: Bytes of text that are split at a time.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_ALNUM = np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])
_MARK = np.isin(_BYTES, list(b'.,;:!?"%*&$#()|'))


class PieceEncoder:
    """Encodes columns of text; remembers the ids of the pieces it has met.

    With ``special_as_text`` the tokenizer's special strings are plain text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        #: A special token that no piece holds, and which parts pieces encoded together.
        self.border_id, self.border = next(((k, t.content) for k, t in added.items() if t.special), (None, None))
        self.whole = Tokenizer.from_str(self.tokenizer.to_str()) if special_as_text else self.tokenizer
        self.whole.encode_special_tokens = special_as_text
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of pieces, ascending
        self.where = np.zeros(0, np.int32)  # where the ids of each begin in `ids`
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, hashes)
        at[at == len(self.known)] = 0
        return self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids per piece, and all ids in a row."""
        if self.border is None:
            found = self.encode_whole(pieces)
            return np.fromiter(map(len, found), np.int32, len(found)), np.concatenate(found)
        (found,) = self.tokenizer.encode_batch_fast([self.border.join(pieces)], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        border = ids == self.border_id
        ends = np.append(np.flatnonzero(border), len(ids))
        return np.diff(ends, prepend=-1).astype(np.int32) - 1, ids[~border]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        new = [
            self._encode_pieces(pieces[k : k + PIECES_AT_A_TIME])
            for k in range(0, len(pieces), PIECES_AT_A_TIME)
        ]
        count = np.concatenate([x for x, _ in new])
        where = (len(self.ids) + np.cumsum(count) - count).astype(np.int32)
        self.ids = np.concatenate([self.ids, *(ids for _, ids in new)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.where = np.concatenate([self.where, where])[order]
        self.count = np.concatenate([self.count, count])[order]

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin."""
        before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
        before[1:], after[:-1] = data[:-1], data[1:]
        cut = (data == 32) & (_VISIBLE[before] | _VISIBLE[after])
        cut |= _MARK[data] & _ALNUM[before]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _slice(self, data: np.ndarray, offsets: np.ndarray, want_ids: bool):
        starts = self._pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = distinct(span_hashes(data, starts, ends))
        missing = np.flatnonzero(~self._knows(hashes))
        if len(self.known) + len(missing) > REMEMBERED_PIECES:
            self.forget()
            missing = np.arange(len(hashes))
        if len(missing):
            raw, at = data.tobytes(), first[missing]
            pieces = [raw[a:b].decode() for a, b in zip(starts[at], ends[at], strict=True)]
            self._learn(hashes[missing], pieces)
        found = np.searchsorted(self.known, hashes)
        count = self.count[found][which].astype(np.int64)
        ends_at = np.append(0, np.cumsum(count))
        borders = ends_at[np.searchsorted(starts, offsets)]
        if not want_ids:
            return np.diff(borders), None
        where = self.where[found][which]
        ids = self.ids[np.repeat(where - ends_at[:-1], count) + np.arange(ends_at[-1])]
        return np.diff(borders), ids

    def encode(self, texts: pd.Series, want_ids: bool = True):
        """Yield (number of tokens per text, all ids in a row) for runs of the given texts.

        Without ``want_ids`` the ids are None. A null is an empty text.
        """
        data, offsets = column_bytes(texts)
        for a, b in slices(offsets, SLICE_BYTES):
            part = data[offsets[a] : offsets[b]]
            raw = part.tobytes()
            if not any(x.encode() in raw for x in self.special):
                yield self._slice(part, offsets[a : b + 1] - offsets[a], want_ids)
                continue
            for i in range(a, b):
                text = data[offsets[i] : offsets[i + 1]]
                raw = text.tobytes()
                if any(x.encode() in raw for x in self.special):
                    (ids,) = self.encode_whole([raw.decode()])
                    yield np.array([len(ids)]), ids if want_ids else None
                else:
                    yield self._slice(text, np.array([0, len(text)]), want_ids)


_encoders: dict[int, PieceEncoder] = {}


def encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for this vocabulary; it lives on between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text, read through Spark so that any store will do."""
    return spark.read.text(_with_scheme(path), wholetext=True).first()[0]


def read_binary(spark: SparkSession, path: str) -> bytes:
    """The bytes of a vocabulary file, read through Spark too."""
    return bytes(spark.read.format("binaryFile").load(_with_scheme(path)).first().content)


def _with_scheme(path: str) -> str:
    return path if ":" in path else f"file://{os.path.abspath(path)}"


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
