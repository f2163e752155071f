"""Removal of byte ranges from texts."""

import numpy as np
import pyarrow as pa

from shelfwise.llm.support.batches import gather_byte_ranges, unpack_binary_array


def remove_ranges(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from each text. Ranges must be sorted and non-overlapping."""
    data, offsets = unpack_binary_array(texts)
    keep_starts = np.sort(np.concatenate([offsets[:-1], offsets[rows] + ends]))
    keep_ends = np.sort(np.concatenate([offsets[1:], offsets[rows] + starts]))
    return gather_byte_ranges(
        data, keep_starts, keep_ends, np.bincount(rows, minlength=len(texts)) + 1
    )
