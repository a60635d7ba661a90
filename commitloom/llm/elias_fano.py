"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

Each value takes about 2 + log2(mean gap) bits. The low bits are stored verbatim. The high bits are
stored in unary: value ``i`` sets bit ``i + high``.
"""

from functools import cached_property

import numpy as np

from commitloom.llm.arrays import sliding_uint64_view

HEADER_BYTES = 16
# A single 64-bit load can read this many bits from any bit offset within a byte.
MAX_LOW_BITS = 56
# Searches start from skip pointers sampled every 2 ** SKIP_BITS values.
SKIP_BITS = 3


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers as bytes."""
    values = values.astype("<i8")
    max_value = int(values.max(initial=0))
    n_low = min(MAX_LOW_BITS, (max_value // max(1, 2 * len(values))).bit_length())
    high_bits = np.zeros(len(values) + (max_value >> n_low) + 2, bool)
    high_bits[(values >> n_low) + np.arange(len(values))] = True
    low_bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, n_low, "little")
    high, low = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (high_bits, low_bits)
    )
    return b"".join(
        (np.array([n_low, len(high)], "<i8").tobytes(), high, low, bytes(8))
    )


class EliasFano:
    """A view over an Elias-Fano encoded buffer, such as a slice of a memory-mapped file.

    The low bits are read in place. The select directory and skip pointers are built lazily.
    """

    def __init__(self, buffer: memoryview | bytes):
        data = np.frombuffer(buffer, np.uint8)
        self._n_low, n_high_bytes = data[:HEADER_BYTES].view("<i8").tolist()
        self._high = data[HEADER_BYTES:][:n_high_bytes]
        self._low = sliding_uint64_view(data[HEADER_BYTES + n_high_bytes :]).view("<i8")
        self._mask = (1 << self._n_low) - 1

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._n_low | self._low_bits(indices)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if none."""
        n_skips = self._skips.searchsorted(values)
        last_idx = len(self._ones) - 1
        if last_idx < 0:
            return n_skips
        lo = np.maximum(n_skips - 1, 0) << SKIP_BITS
        for bit in reversed(range(SKIP_BITS)):
            lo += (self[np.minimum(lo + (1 << bit), last_idx)] < values) * (1 << bit)
        return np.minimum(lo, last_idx) + (n_skips > 0)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._n_low
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & self._mask

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _skips(self) -> np.ndarray:
        return self[np.arange(0, len(self._ones), 1 << SKIP_BITS)]
