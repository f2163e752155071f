"""Compressed integer sequences with vectorized, in-place random access."""

import numpy as np

from shelfwise.llm.support.arrays import sliding_uint64_view, lengths_to_offsets

# Lookup table of the set bit positions for every byte value.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class PackedInts:
    """Integers bit-packed as fixed-width offsets from the minimum (frame-of-reference encoding)."""

    def __init__(self, buffer: np.ndarray):
        self._width, self._base = buffer[:16].view("<i8").tolist()
        self._lanes = sliding_uint64_view(buffer[16:]).view("<i8")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Serialize integers, which must lie within 2**56 of each other."""
        base = int(values.min()) if len(values) else 0
        deltas = (values - base).astype("<u8")
        bit_width = int(deltas.max(initial=0)).bit_length()
        delta_bytes = deltas.view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(delta_bytes, axis=1, count=bit_width, bitorder="little")
        return np.array([bit_width, base], "<i8").tobytes() + _pack_bits(bits.ravel())

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        return (
            self._lanes[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        ) + self._base


class EliasFano:
    """A sorted sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: each possible high
    part is written as a 0, followed by a 1 for every value with that high part.
    """

    def __init__(self, buffer: np.ndarray):
        self._low_bits, self._last, low_nbytes = buffer[:24].view("<i8").tolist()
        self._low = PackedInts(buffer[24 : 24 + low_nbytes])
        high = buffer[24 + low_nbytes :].view("<u8")
        self._ones = _SelectIndex(high, 0)
        self._zeros = _SelectIndex(high, 2**64 - 1)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Serialize a non-empty, sorted sequence of non-negative integers."""
        max_value = int(values[-1])
        low_bits = max((max_value // len(values)).bit_length() - 1, 0)
        high = np.zeros(len(values) + (max_value >> low_bits) + 2, np.uint8)
        high[(values >> low_bits) + np.arange(1, len(values) + 1)] = 1
        low = PackedInts.encode(values & (1 << low_bits) - 1)
        return (
            np.array([low_bits, max_value, len(low)], "<i8").tobytes()
            + low
            + _pack_bits(high)
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones.select(places) - places - 1) << self._low_bits | self._low[
            places
        ]

    def successors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values, self._last) >> self._low_bits
        low = values - (high << self._low_bits)
        lower_bound = self._zeros.select(high) - high
        bucket_end = self._zeros.select(high + 1) - high - 1

        pending = np.flatnonzero(lower_bound < bucket_end)
        left = lower_bound[pending]
        right = bucket_end[pending]
        while pending.size:
            middle = (left + right) >> 1
            is_less = self._low[middle] < low[pending]
            left = np.where(is_less, middle + 1, left)
            right = np.where(is_less, right, middle)
            lower_bound[pending] = left
            active = np.flatnonzero(left < right)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return lower_bound, (lower_bound < bucket_end) & (self._low[lower_bound] == low)


class _SelectIndex:
    """Finds the n-th set bit in an array of 64-bit words, after XORing each with ``xor_mask``."""

    def __init__(self, words: np.ndarray, xor_mask: int):
        self._words = words
        self._flip = np.uint64(xor_mask)
        self._before = lengths_to_offsets(np.bitwise_count(words ^ self._flip))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        words = self._words[word_indices] ^ self._flip
        ranks = (ranks - self._before[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(words.astype(dtype))
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            ranks -= lower_popcount * in_upper_half
            bit_offsets += half_width * in_upper_half
            words >>= half_width * in_upper_half
        return (
            64 * word_indices
            + bit_offsets
            + _SELECT_IN_BYTE_TABLE[(words.view(np.int64) & 255) * 8 + ranks]
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    """Pack bits into 64-bit words, plus one padding word so a read can start at any byte."""
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed + bytes(8 + -len(packed) % 8)
