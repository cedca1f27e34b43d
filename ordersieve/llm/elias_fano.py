"""Elias-Fano encoding: stores n sorted integers up to u in about n * (2 + log2(u / n)) bits, with random access.

The low bits of each value are stored verbatim. Its high bits plus its index give the position of a set bit in a bit
vector, so locating the i-th set bit (*select*) recovers the i-th value. A rank directory with one 32-bit count per
block of that vector lets each lookup read a single block.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IIB")
"""Value count, block count and number of low bits per value."""

_BLOCK_BITS = 512


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    values = values.astype(np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must not descend")
    count = len(values)
    low_bits = max(int(values.max(initial=0)) // max(count, 1), 1).bit_length() - 1
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(bool)

    set_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
    num_blocks = int(set_positions.max(initial=0)) // _BLOCK_BITS + 1
    high = np.zeros(num_blocks * _BLOCK_BITS, bool)
    high[set_positions] = True
    ones_before = np.searchsorted(
        set_positions, np.arange(num_blocks) * _BLOCK_BITS
    ).astype("<u4")
    packed_bits = (np.packbits(part, bitorder="little") for part in (high, low))
    return b"".join(
        (_HEADER.pack(count, num_blocks, low_bits), ones_before, *packed_bits)
    )


class EliasFano:
    """Zero-copy, random-access reader for an Elias-Fano encoded sequence."""

    def __init__(self, encoded: bytes):
        self._count, num_blocks, self._low_bits = _HEADER.unpack_from(encoded)
        body = np.frombuffer(encoded, np.uint8, offset=_HEADER.size)
        directory, high, self._low = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BITS // 8) * num_blocks]
        )
        self._ones_before = directory.view("<u4")
        self._high = high.reshape(num_blocks, -1)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices as unsigned 64-bit integers."""
        blocks = (
            np.searchsorted(self._ones_before, indices.astype(np.uint32), side="right")
            - 1
        )
        cumulative_ones = np.unpackbits(
            self._high[blocks], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        rank_in_block = (indices - self._ones_before[blocks]).astype(np.int16)
        high = (
            blocks * _BLOCK_BITS
            + (cumulative_ones > rank_in_block[:, None]).argmax(axis=1)
            - indices
        )

        shifts = np.arange(self._low_bits)
        bit_positions = indices[:, None] * self._low_bits + shifts
        low = (
            (self._low[bit_positions >> 3] >> (bit_positions & 7) & 1) << shifts
        ).sum(axis=1)
        return high.astype(np.uint64) << self._low_bits | low.astype(np.uint64)
