"""NumPy helpers for ragged arrays: variable-length segments concatenated into one flat array."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=values.dtype
    )
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals within each group. Values must be below 2**31."""
    group_base = groups.astype(np.int64) << 32
    order = np.argsort(group_base + starts)
    group_base = group_base[order]
    groups = groups[order]
    starts = starts[order]
    max_end = np.maximum.accumulate(group_base + ends[order])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (group_base + starts)[1:] > max_end[:-1]
    return (
        groups[is_run_start],
        starts[is_run_start],
        (max_end - group_base)[run_offsets(is_run_start)[1:] - 1],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed *= GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(32)
    return mixed


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum (by upper 32 bits) per ``width``-hash window."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View ``data`` as one little-endian uint64 per byte offset, except the last seven offsets."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
