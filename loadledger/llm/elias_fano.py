"""Elias-Fano encoding of a non-decreasing sequence, with vectorized random access and successor search.

Each of n values below u is split in two. Its low log2(u / n) bits are stored verbatim. Its high part is stored in
unary: the i-th value sets bit (high part + i). This takes about 2 + log2(u / n) bits per value, and the sequence can be
searched without decoding it.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from loadledger.llm import ragged

# Lookup table of the set bit positions in each byte value, least significant first.
SET_BIT_POSITIONS = (
    np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable")
    .astype(np.uint8)
    .ravel()
)
# Each low part must fit in a single eight-byte read, which may start up to seven bits before it.
MAX_LOW_BITS = 56
HEADER_DTYPE = np.dtype([("size", "<i8"), ("low_bits", "<i8")])


@dataclass(frozen=True)
class _SelectIndex:
    """Index for select queries, which find the position of the k-th set bit in a bit vector."""

    bits: np.ndarray

    @cached_property
    def before(self) -> np.ndarray:
        return ragged.sizes_to_offsets(np.bitwise_count(self.bits).astype(np.int64))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self.before, ranks, side="right") - 1
        return (
            8 * byte_idx
            + SET_BIT_POSITIONS[
                8 * self.bits[byte_idx].astype(np.int64) + ranks - self.before[byte_idx]
            ]
        )


class EliasFano:
    """A view of an encoded sequence. `data` holds the header, low parts and high parts, and may be memory-mapped."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self._size, self._low_bits = (
            data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item()
        )
        low_bytes = (self._size * self._low_bits + 7) // 8
        self._low_words = np.ndarray(
            low_bytes + 1, "<i8", data, HEADER_DTYPE.itemsize, strides=1
        )
        high = data[HEADER_DTYPE.itemsize + low_bytes :]
        self._ones = _SelectIndex(high)
        self._zeros = _SelectIndex(~high)

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of non-negative integers."""
        values, size = values.astype("<i8"), len(values)
        max_value = int(values[-1]) if size else 0
        low_bits = min(
            max((max_value // max(size, 1)).bit_length() - 1, 0), MAX_LOW_BITS
        )
        low = np.unpackbits(
            values.view(np.uint8).reshape(size, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        # Zero padding terminates the last bucket and keeps reads of the last low parts in bounds.
        high = np.zeros((max_value >> low_bits) + size + 64, bool)
        high[(values >> low_bits) + np.arange(size)] = True
        header = np.array([(size, low_bits)], HEADER_DTYPE).view(np.uint8)
        return cls(
            np.concatenate(
                [
                    header,
                    *(np.packbits(bits, bitorder="little") for bits in (low, high)),
                ]
            )
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (self._ones(indexes) - indexes) << self._low_bits | self._low(indexes)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the index of the first value >= the target and whether it is an exact match."""
        # Values with the same high part form a bucket, delimited by zero bits. The last bucket is always empty.
        buckets = np.minimum(targets >> self._low_bits, self._zeros.before[-1] - 1)
        target_lows = targets & (1 << self._low_bits) - 1
        bucket_ends = self._zeros(buckets) - buckets
        positions = np.where(
            buckets > 0, self._zeros(np.maximum(buckets - 1, 0)) + 1 - buckets, 0
        )
        active = np.flatnonzero(positions < bucket_ends)
        left = positions[active]
        right = bucket_ends[active]
        active_lows = target_lows[active]
        while len(active):
            middle = (left + right) >> 1
            is_below = self._low(middle) < active_lows
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            positions[active] = left
            pending = np.flatnonzero(left < right)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            active_lows = active_lows[pending]
        return positions, (positions < bucket_ends) & (
            self._low(positions) == target_lows
        )

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._low_bits
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )
