"""Whole columns of text as one byte array, split and hashed with numpy.

Arrow keeps a column of strings as one run of UTF-8 bytes plus offsets. The
helpers here work on that run directly, so a batch of documents is split into
words and hashed without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z
#: Space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
#: Powers kept between calls; longer texts work out theirs anew.
_KEPT_POWERS = 2 << 20
#: Bytes of text that are split into words at a time.
SLICE_BYTES = 1 << 20


def _power(name: str, base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    have = _powers[name]
    while len(have) < count:
        step = np.uint64(pow(int(base), len(have), 2**64))
        have = np.concatenate([have, have * step])
    _powers[name] = have if len(have) <= _KEPT_POWERS else have[:_KEPT_POWERS].copy()
    return have[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def column_bytes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts (one offset more than texts).

    A null counts as an empty text.
    """
    column = pa.array(texts.fillna(""), type=pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[: len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def portions(texts: pd.Series, characters: int = 6_000_000) -> Iterator[slice]:
    """Cut a batch of texts into rows of about so many characters, to bound what they take."""
    # Not texts.str: that accessor and its column refer to each other, so both would stay in memory.
    lengths = texts.fillna("").map(len).to_numpy(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return (slice(a, b) for a, b in slices(offsets, characters))


def slices(offsets: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``limit`` bytes, so that memory stays bounded."""
    cuts, start = [], 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        cuts.append((start, end))
        start = end
    return cuts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, len(data)), out=total[1:])
    down = _power("down", _BASE_INVERSE, len(data) + 1)
    return mix((total[ends] - total[starts]) * down[starts])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct values, a position of each, and for every value which one it is."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], order[new], which


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of every word, and how many words stand before each text.

    ``in_word`` tells for each byte value whether it belongs to words. A word
    never runs over the border between two texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] = inside[borders]
    last = inside[:-1] & ~inside[1:]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_words(texts: pd.Series, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-case word of all texts, and how many words stand before each text."""
    data, offsets = column_bytes(texts)
    hashes, firsts, seen = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for a, b in slices(offsets, SLICE_BYTES):
        part = LOWER[data[offsets[a] : offsets[b]]]
        starts, ends, first = words(part, offsets[a : b + 1] - offsets[a], in_word)
        hashes.append(span_hashes(part, starts, ends))
        firsts.append(first[1:] + seen)
        seen += len(starts)
    return np.concatenate(hashes), np.concatenate(firsts)
