"""Search all earlier occurrences of a seed for sources that a text copies, using context words.

An aligned passage begins and ends with a run of unchanged words, and one of its ends is at least
half a passage away from any seed in it. Occurrences are therefore indexed by every k-mer that far
from the seed. An edit invalidates only a few of these keys, and texts that merely share a phrase
have none in common. Counts of shared words and bigrams then prune the sources that can't reach the
identity threshold.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.llm.dedup.chaining import Fragment
from shelfwise.llm.support import arrays

_PADDING = 0
_POSITION_BITS = np.uint64(26)
_POSITION_MASK = np.uint64((1 << 26) - 1)
# Keys with more sources than this are skipped when other keys can find the same matches.
_FREQUENT_KEY_THRESHOLD = 16
_ZONE_WORDS = 16
_SOURCE_BATCH_SIZE = 256
# Up to this many columns, cumulative sums are faster than summing windows of doubling length.
_SMALL_COLUMN_COUNT = 24


def build_context_sketches(
    hashes: np.ndarray,
    word_counts: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return one-byte hashes of the ``width`` words at each start, which may precede its text."""
    padded = np.full(len(hashes) + width * (len(word_counts) + 1), _PADDING, np.uint8)
    text_offsets = arrays.lengths_to_offsets(word_counts + width)[:-1] + width
    padded[arrays.concat_ranges(text_offsets, word_counts)] = np.maximum(
        hashes >> np.uint64(56), 1
    )
    return sliding_window_view(padded, width)[text_offsets[rows] + starts]


class ContextSketchIndex:
    """Inverted index of sketches centred on a seed. Only sketches in the same group are compared."""

    def __init__(
        self,
        groups: np.ndarray,
        sketches: np.ndarray,
        k: int,
        min_words: int,
        min_identity: float,
    ):
        self._groups = groups.astype(np.uint64)
        self._sketches = sketches
        self._k = k
        self._width = sketches.shape[1] - k + 1
        self._end_distance = max(min_words - k, 0)
        self._min_words = min_words
        self._max_edits = int(round(min_words * (1 - min_identity), 6))
        self._max_shift = int(min_words / max(min_identity, 0.1)) - min_words
        self._zones = np.arange(sketches.shape[1]) // _ZONE_WORDS

    def candidates(self, limits: np.ndarray) -> Iterator[tuple[int, Iterator[int]]]:
        """Yield each row with all its distinct candidate source rows below its limit, in order."""
        limits = limits * (np.count_nonzero(self._sketches, axis=1) >= self._min_words)
        entries, hashes = self._entries()
        is_distinct = np.zeros(len(hashes), bool)
        is_distinct[np.unique(hashes, return_index=True)[1]] = True
        sources, rows, columns, starts, ends = self._postings(
            entries, is_distinct, limits
        )
        group_offsets = arrays.run_offsets(
            arrays.mark_run_starts(self._groups)
        ).tolist()
        row_offsets = arrays.run_offsets(arrays.mark_run_starts(rows)).tolist()
        group_end = 0
        for row_slice in map(slice, row_offsets, row_offsets[1:]):
            row = int(rows[row_slice.start])
            posting_sizes = ends[row_slice] - starts[row_slice]
            posting_sizes *= self._needed(columns[row_slice], posting_sizes)
            if not (num_postings := posting_sizes.sum()):
                continue
            if row >= group_end:
                group = bisect_right(group_offsets, row)
                group_start = group_offsets[group - 1]
                group_end = group_offsets[group]
                word_table = None
                members = group_start + np.flatnonzero(
                    is_distinct[group_start:group_end]
                )
            num_eligible = members.searchsorted(limits[row])
            # When the posting lists cover most of the group, scanning the whole group is faster.
            if num_postings < num_eligible:
                candidate_rows = np.unique(
                    sources[arrays.concat_ranges(starts[row_slice], posting_sizes)]
                )
            elif num_eligible <= _FREQUENT_KEY_THRESHOLD:
                candidate_rows = members[:num_eligible]
            else:
                word_table = (
                    self._word_table(members) if word_table is None else word_table
                )
                has_word = word_table[self._zones, self._sketches[row], :num_eligible]
                max_matches = _max_rolling_count(has_word, self._min_words)
                candidate_rows = members[:num_eligible][
                    max_matches >= self._min_words - self._max_edits
                ]
            yield row, self._close_enough(row, candidate_rows)

    def fragments(self, row: int, source: int) -> list[Fragment]:
        """Return runs of k-mers shared by two rows, matching repeats in order of occurrence."""
        row_sketch = self._sketches[row].tobytes()
        source_sketch = self._sketches[source].tobytes()
        search_offsets: dict[bytes, int] = {}
        runs = []
        k = self._k
        prev_start = -2
        prev_source_start = -2
        for start in range(self._width):
            kmer = row_sketch[start : start + k]
            source_start = source_sketch.find(kmer, search_offsets.get(kmer, 0))
            if source_start >= 0 and _PADDING not in kmer:
                search_offsets[kmer] = source_start + 1
                if start - prev_start == source_start - prev_source_start == 1:
                    runs[-1][2] += 1
                else:
                    runs.append([start, source_start, 1])
                prev_start = start
                prev_source_start = source_start
        return list(map(Fragment._make, runs))

    def words(self, row: int) -> list[int]:
        """Return a row's word hashes for alignment. Padding never matches that of another row."""
        return [word or -1 - row for word in self._sketches[row].tolist()]

    def _kmers(self, sketches: np.ndarray) -> np.ndarray:
        kmers = np.zeros((len(sketches), self._width), np.uint64)
        for offset in range(self._k):
            kmers *= np.uint64(257)
            kmers += sketches[:, offset : offset + self._width]
        kmers *= (
            np.minimum(sketches[:, : self._width], sketches[:, -self._width :])
            != _PADDING
        )
        return kmers

    def _entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys, with positions packed into the low bits, and a hash per row."""
        distances = abs(np.arange(self._width) - self._width // 2)
        key_columns = np.flatnonzero(2 * distances >= self._end_distance)
        multipliers = arrays.mix64(np.arange(1, self._width + 1)) | np.uint64(1)
        entries, hashes = [], []
        for rows in np.array_split(
            np.arange(len(self._groups)), len(self._groups) // 512 + 1
        ):
            kmers = self._kmers(self._sketches[rows])
            hashes.append(kmers @ multipliers + self._groups[rows])
            kmers = kmers.take(key_columns, axis=1)
            keys = (
                kmers + self._groups[rows, None]
            ) * arrays.GOLDEN_RATIO & ~_POSITION_MASK
            keys |= (rows[:, None] * self._width + key_columns).view(np.uint64)
            entries.append(keys[kmers != _PADDING])
        return np.sort(np.concatenate(entries)), np.concatenate(hashes)

    def _postings(
        self, entries: np.ndarray, is_distinct: np.ndarray, limits: np.ndarray
    ) -> list[np.ndarray]:
        """Return the posting lists, then the row, column and posting range of each matched key."""
        is_key_start = arrays.mark_run_starts(entries >> _POSITION_BITS)
        is_shared = ~(is_key_start & np.roll(is_key_start, -1))
        keys = np.cumsum(is_key_start[is_shared]) << 32
        rows, columns = np.divmod(
            (entries[is_shared] & _POSITION_MASK).astype(np.int32), self._width
        )

        is_indexed = is_distinct[rows] & arrays.mark_run_starts(keys, rows)
        sources = rows[is_indexed]
        index = keys[is_indexed] + rows[is_indexed]

        is_query = limits[rows] > 0
        keys, rows, columns = keys[is_query], rows[is_query], columns[is_query]
        starts = np.searchsorted(index, keys)
        ends = np.searchsorted(index, keys + limits[rows])
        order = np.flatnonzero(ends > starts)
        order = order[np.argsort(rows[order])]
        return [sources, *(values[order] for values in (rows, columns, starts, ends))]

    def _needed(self, columns: np.ndarray, posting_sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the keys to look up for a row.

        No passage fits in a window one word shorter than the minimum, so the frequent keys in one
        such window can be skipped. This avoids comparing all texts that share the same boilerplate.
        """
        is_frequent = posting_sizes > _FREQUENT_KEY_THRESHOLD
        if not is_frequent.any():
            return ~is_frequent
        totals = arrays.lengths_to_offsets(
            np.bincount(columns, posting_sizes * is_frequent, self._width).astype(int)
        )
        skip_start = np.argmax(
            totals[self._end_distance :] - totals[: len(totals) - self._end_distance]
        )
        return (
            ~is_frequent
            | (columns < skip_start)
            | (columns >= skip_start + self._end_distance)
        )

    def _word_table(self, members: np.ndarray) -> np.ndarray:
        """Build a (zone, word, member) table of whether the member has the word in or near the zone."""
        table = np.zeros((self._zones[-1] + 1, 256, len(members)), bool)
        sketches = self._sketches[members].T
        for zone, zone_table in enumerate(table):
            start = max(zone * _ZONE_WORDS - self._max_shift, 0)
            nearby_words = sketches[start : (zone + 1) * _ZONE_WORDS + self._max_shift]
            zone_table[nearby_words, np.arange(len(members))] = True
        table[:, _PADDING] = False
        return table

    def _close_enough(self, row: int, candidate_rows: np.ndarray) -> Iterator[int]:
        """Lazily yield candidates that may reach the identity threshold, as one often suffices."""
        for start in range(0, len(candidate_rows), _SOURCE_BATCH_SIZE):
            batch = candidate_rows[start : start + _SOURCE_BATCH_SIZE]
            if (batch := batch[self._has_enough_pairs(row, batch)]).size:
                yield from batch[self._has_enough_words(row, batch)].tolist()

    def _has_enough_words(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        query = self._sketches[row]
        words = self._sketches[candidate_rows].T
        indices = np.arange(len(candidate_rows))
        counts = np.bincount(
            (words + indices * 256).ravel(), minlength=256 * len(candidate_rows)
        )
        shared_counts = np.minimum(
            counts.reshape(-1, 256), np.bincount(query, minlength=256)
        ).T
        shared_counts[_PADDING] = 0
        is_shared = np.hstack([shared_counts[query], shared_counts[words, indices]]) > 0
        max_matches = (
            _max_rolling_count(is_shared, self._min_words).reshape(2, -1).min(axis=0)
        )
        return (
            np.minimum(max_matches, shared_counts.sum(axis=0))
            >= self._min_words - self._max_edits
        )

    def _has_enough_pairs(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        words = self._sketches[np.append(row, candidate_rows)].T.astype(np.uint16)
        bigrams = words[:-1] << 8 | words[1:]
        in_query = np.zeros(1 << 16, bool)
        in_query[bigrams[:, 0]] = True
        in_query[_PADDING] = False
        # An edit breaks at most two bigrams.
        max_matches = _max_rolling_count(in_query[bigrams[:, 1:]], self._min_words - 1)
        return max_matches >= self._min_words - 1 - 2 * self._max_edits


def _max_rolling_count(mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return each column's maximum count of true values in ``window_size`` consecutive rows."""
    if mask.shape[1] <= _SMALL_COLUMN_COUNT:
        sums = np.zeros((mask.shape[1], len(mask) + 1), np.int32)
        mask.T.cumsum(axis=1, out=sums[:, 1:])
        return (sums[:, window_size:] - sums[:, : len(mask) + 1 - window_size]).max(
            axis=1
        )
    sums = mask.astype(np.min_scalar_type(window_size))
    totals = np.zeros((len(mask) - window_size + 1, mask.shape[1]), sums.dtype)
    offset, step = 0, 1
    while offset < window_size:
        if window_size & step:
            totals += sums[offset : offset + len(totals)]
            offset += step
        sums, step = sums[:-step] + sums[step:], 2 * step
    return totals.max(axis=0)
