"""Ascending numbers in little more than two bits above their spacing each.

The low bits of every number stand in a packed array. The high bits are written
as a bit row: for each number a one, and a zero whenever the high part steps up by
one. The place of a number's one then gives its high part.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _pack_low(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of each value, back to back in 64-bit words."""
    words = np.zeros(len(values) * bits // 64 + 2, np.uint64)
    if not bits or not len(values):
        return words
    low = values & np.uint64((1 << bits) - 1)
    at = np.arange(len(values), dtype=np.uint64) * np.uint64(bits)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    over = np.where(shift > 0, low >> (np.uint64(64) - np.maximum(shift, _ONE)), np.uint64(0))
    for where, part in ((word, low << shift), (word + 1, over)):
        first = np.flatnonzero(np.diff(where, prepend=-1))
        words[where[first]] |= np.bitwise_or.reduceat(part, first)
    return words


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Ascending 64-bit numbers as three arrays: sizes, low bits and high bits."""
    values = values.astype(np.uint64)
    top = int(values[-1]) if len(values) else 0
    bits = max(0, (top // max(len(values), 1)).bit_length() - 1)
    high = (values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
    row = np.zeros((int(high[-1]) + 1 if len(values) else 0) // 64 * 64 + 64, np.uint8)
    row[high] = 1
    row = np.packbits(row, bitorder="little").view(np.uint64)
    return [np.array([len(values), bits], np.uint64), _pack_low(values, bits), row]


class EliasFano:
    """Reads what ``encode`` made; finds numbers and their places in bulk."""

    def __init__(self, sizes: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.length, self.bits = int(sizes[0]), int(sizes[1])
        self.low, self.high = low, high
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def __len__(self) -> int:
        return self.length

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), np.uint64)
        bit = at.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        rest = self.low[word + 1] << (np.uint64(63) - shift) << _ONE
        return (self.low[word] >> shift | rest) & np.uint64((1 << self.bits) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        word = np.searchsorted(self.ones, at, "right") - 1
        place = word * 64 + _nth_one(self.high[word], at - self.ones[word])
        return (place - at).astype(np.uint64) << np.uint64(self.bits) | self._low(at)

    def _before_high(self, part: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below the given one."""
        zero = np.minimum(part - 1, self.zeros[-1] - 1)
        word = np.searchsorted(self.zeros, zero, "right") - 1
        place = word * 64 + _nth_one(~self.high[word], np.maximum(zero - self.zeros[word], 0))
        return np.where(part <= 0, 0, np.minimum(place - zero, self.length))

    def successor(self, values: np.ndarray, start=0, end=None) -> np.ndarray:
        """First place in [start, end) whose number is not below the value, else ``end``."""
        part = np.minimum(values >> np.uint64(self.bits), np.uint64(2**62)).astype(np.int64)
        end = np.maximum(self.length if end is None else end, start)
        start = np.clip(self._before_high(part), start, end)
        end = np.clip(self._before_high(part + 1), start, end)
        asked = np.flatnonzero(start < end)
        while len(asked):
            middle = (start[asked] + end[asked]) >> 1
            below = self[middle] < values[asked]
            start[asked[below]] = middle[below] + 1
            end[asked[~below]] = middle[~below]
            asked = asked[start[asked] < end[asked]]
        return start


def _nth_one(words: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Place of the nth one (from 0) in each 64-bit word."""
    place, nth = np.zeros(len(words), np.int64), nth.copy()
    for width in (32, 16, 8, 4, 2, 1):
        part = words >> place.astype(np.uint64) & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(part).astype(np.int64)
        beyond = nth >= ones
        nth -= np.where(beyond, ones, 0)
        place += np.where(beyond, width, 0)
    return place


def to_bytes(parts: list[np.ndarray]) -> bytes:
    """Several arrays of 64-bit or 8-bit numbers as one run of bytes."""
    sizes = [x.nbytes if x.itemsize == 8 else -x.nbytes for x in parts]
    padded = [x.tobytes() + bytes(-x.nbytes % 8) for x in parts]
    return np.array([len(parts), *sizes], "<i8").tobytes() + b"".join(padded)


def from_bytes(data: np.ndarray) -> list[np.ndarray]:
    """The arrays that ``to_bytes`` joined, as views of the data."""
    count = int(data[:8].view("<i8")[0])
    parts, at = [], 8 * (1 + count)
    for size in data[8:at].view("<i8"):
        part = data[at : at + abs(int(size))]
        parts.append(part.view(np.uint64) if size >= 0 else part)
        at += len(part) + -len(part) % 8
    return parts
