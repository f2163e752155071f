"""Pack rows of small integers into binary payloads to avoid the cost of one Spark row per token."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfwise.llm.support.arrays import lengths_to_offsets, segment_sums
from shelfwise.llm.support.batches import to_binary_array, unpack_binary_array


def encode_varints(columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints (7 bits per byte), one payload per range of rows."""
    values = np.column_stack(columns).ravel()
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return to_binary_array(data, byte_offsets[offsets * len(columns)])


def decode_varints(
    payloads: pa.Array, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into columns and the row offsets of the payloads."""
    data, byte_offsets = unpack_binary_array(payloads)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    # Index -1 wraps around to the last byte, which never has its continuation bit set.
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while pending.size:
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return (
        values.reshape(-1, num_columns).T,
        np.searchsorted(ends, byte_offsets) // num_columns,
    )


def delta_encode(sorted_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode ascending values within each segment. Segments must be non-empty."""
    deltas = np.diff(sorted_values, prepend=0)
    deltas[offsets[:-1]] = sorted_values[offsets[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the output of ``delta_encode``."""
    prefix_sums = lengths_to_offsets(segment_sums(deltas, offsets))[:-1]
    return np.cumsum(deltas) - np.repeat(prefix_sums, np.diff(offsets))


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative ones so that small magnitudes stay small."""
    return values << 1 ^ values >> 63


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    """Decode the output of ``zigzag_encode``."""
    return values >> 1 ^ -(values & 1)
