"""Suffix array construction for one shard, using the difference cover {1, 2} modulo 3 (DC3).

This is a vectorized implementation of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array
Construction" (2006).
"""

import numpy as np

from shelfwise.llm.support.arrays import concat_ranges, mark_run_starts

_COMPARE_CHUNK_BYTES = 1 << 18


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be > 0."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.append(symbols, np.zeros(4, np.int64))
    alphabet_size = int(text.max()) + 1
    radix = max(alphabet_size, size + 2)
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * radix >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at the sample positions. The mod-1 half may end with an empty suffix.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * radix + text[sample + 2]
    order = np.argsort(triples)

    # If the triples are not unique, sort the sample suffixes by recursing on the triples' ranks.
    if not (is_run_start := mark_run_starts(triples[order])).all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge in the mod-0 suffixes. Any two suffixes can be compared by their first one or two
    # symbols followed by the rank of a sample suffix.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * radix + ranks[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * radix + ranks[starts + 2]

    mod0 = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(mod0)
    )
    insert_positions += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(mod0)
    )
    return np.insert(sample, insert_positions, mod0)


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows of ``length`` symbols, ignoring those that cross a text boundary.

    Returns:
        Two boolean masks by start position: whether the window also occurs elsewhere, and whether
        it is the representative of its group of identical windows.
    """
    in_bounds = np.zeros(len(data), bool)
    in_bounds[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[in_bounds[suffixes]]

    # Suffixes with equal prefixes are adjacent. Comparing the last byte prunes most other pairs.
    last_bytes = data[suffixes + length - 1]
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    is_repeated = np.zeros(len(data), bool)
    is_representative = in_bounds
    chunk_size = max(_COMPARE_CHUNK_BYTES // length, 1)
    for start in range(0, len(candidates), chunk_size):
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        chunk = candidates[start : start + chunk_size]
        left, right = suffixes[chunk], suffixes[chunk + 1]
        is_equal = (windows[left] == windows[right]).all(axis=1)
        is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
        is_representative[right[is_equal]] = False
    return is_repeated, is_representative
