"""A sequence of small numbers as compressed bit planes that can be searched.

A wavelet matrix keeps the highest bit of every number in the first plane, then
orders the numbers stably by that bit, keeps the next bit in the second plane,
and so on. Counting the ones before a position leads from one plane to the next;
that yields the number at a position, how often a number occurs up to a position,
and where, without unpacking the sequence. Planes are compressed in blocks, with
the number of ones before each.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard

BLOCK_BITS = 1 << 16


def pack(values: np.ndarray, planes: int) -> bytes:
    """The wavelet matrix of ``values``, all of them below ``2**planes``, as bytes."""
    order = values.astype(np.uint16 if planes <= 16 else np.uint32)
    compressor = zstandard.ZstdCompressor(level=1)
    zeros, ones_before, sizes, blocks = [], [], [], []
    for plane in reversed(range(planes)):
        bit = (order >> plane & 1).astype(bool)
        ones = 0
        for start in range(0, len(bit), BLOCK_BITS):
            block = bit[start : start + BLOCK_BITS]
            blocks.append(compressor.compress(np.packbits(block).tobytes()))
            sizes.append(len(blocks[-1]))
            ones_before.append(ones)
            ones += int(np.count_nonzero(block))
        zeros.append(len(bit) - ones)
        order = np.concatenate([order[~bit], order[bit]])
    head = np.array([len(values), planes, *zeros, *ones_before, *sizes], "<i8")
    return head.tobytes() + b"".join(blocks)


class WaveletMatrix:
    """Reads what ``pack`` wrote, from memory or a mapped file."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.length, self.planes = (int(x) for x in data[:16].view("<i8"))
        per_plane = -(-self.length // BLOCK_BITS)
        numbers = self.planes * (1 + 2 * per_plane)
        head = data[16 : 16 + 8 * numbers].view("<i8")
        self.zeros, rest = head[: self.planes], head[self.planes :].reshape(2, self.planes, -1)
        self.ones_before = rest[0]
        ends = 16 + 8 * numbers + np.cumsum(rest[1])
        self.ends = ends.reshape(self.planes, -1)
        self.starts = self.ends - rest[1]
        self._bits = lru_cache(256)(self._unpack)

    def _unpack(self, level: int, block: int) -> np.ndarray:
        raw = self.data[self.starts[level, block] : self.ends[level, block]].tobytes()
        size = min(BLOCK_BITS, self.length - block * BLOCK_BITS)
        packed = np.frombuffer(zstandard.decompress(raw), np.uint8)
        return np.unpackbits(packed, count=size).astype(bool)

    def _ones(self, level: int, position: int) -> int:
        """Ones in a plane before a position."""
        if position >= self.length:
            return self.length - int(self.zeros[level])
        block, inside = divmod(position, BLOCK_BITS)
        ones = np.count_nonzero(self._bits(level, block)[:inside])
        return int(self.ones_before[level, block]) + int(ones)

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, position: int) -> int:
        value = 0
        for level in range(self.planes):
            bit = bool(self._bits(level, position // BLOCK_BITS)[position % BLOCK_BITS])
            ones = self._ones(level, position)
            position = int(self.zeros[level]) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``end`` lie after the last plane."""
        start = 0
        for level in range(self.planes):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (self.planes - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before a position."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def locate(self, value: int, nth: int) -> int:
        """Position of the nth occurrence (from 0) of a value; IndexError if there are fewer."""
        start, stop = self._range(value, self.length)
        if not 0 <= nth < stop - start:
            raise IndexError(f"{value} occurs {stop - start} times")
        low, high = 0, self.length  # the smallest end with more than nth occurrences before it
        while low < high:
            middle = (low + high) // 2
            if self.count(value, middle) > nth:
                high = middle
            else:
                low = middle + 1
        return low - 1

    def unpack(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.length, np.uint16 if self.planes <= 16 else np.uint32)
        for level in reversed(range(self.planes)):
            blocks = [self._unpack(level, k) for k in range(self.ends.shape[1])]
            bit = np.concatenate(blocks) if blocks else np.zeros(0, bool)
            zeros, order = int(self.zeros[level]), values
            values = np.empty_like(order)
            values[~bit] = order[:zeros]
            values[bit] = order[zeros:] | 1 << (self.planes - 1 - level)
        return values
