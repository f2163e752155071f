"""Word-level checks for whether a text span copies or paraphrases a benchmark item."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfwise.llm.support.arrays import (
    GOLDEN_RATIO,
    segment_ids,
    concat_ranges,
    mark_run_starts,
    run_offsets,
)

_SLOT_BITS = 20
_SLOT_MASK = (1 << _SLOT_BITS) - 1
# Larger than any increase in an overlap score caused by rounding.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for leak detection.

    The *overlap* between an item and a text span is the fraction of the item's words in their
    longest common subsequence (LCS). It is capped at the fraction of the item's IDF weight found in
    the span, so that stop words alone cannot produce a match.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a passage to become a candidate.
        min_overlap: Minimum overlap to report a leak without further evidence.
        min_overlap_with_answer: Minimum overlap to report a leak if the span also has the answer.
        min_run: Number of consecutive matching words that is a leak regardless of item length.
        min_loose_words: Minimum item length for fuzzy matching. Shorter items must match exactly.
        min_item_words: Minimum item length. Shorter items are inconclusive and are skipped.
        closing_words: Number of trailing words used as the answer when an item has none.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_run: int = 13
    min_loose_words: int = 8
    min_item_words: int = 4
    closing_words: int = 5


class Item:
    """A benchmark item, represented by its word hashes, IDF weights and answer word hashes."""

    def __init__(
        self, words: Sequence[int], weights: Sequence[float], answer: Sequence[int]
    ):
        self.words = np.array(words, np.uint64)
        self.size = len(words)
        self.answer_size = len(answer)
        self._places = _places(words)
        self._answer_places = _places(answer)
        self._weights = dict(zip(words, weights))
        self._total_weight = sum(self._weights.values())

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word hashes and their weights, normalized to sum to 1."""
        weights = np.fromiter(self._weights.values(), np.float64)
        return np.fromiter(self._weights, np.uint64), weights / self._total_weight

    def check(
        self, span: Sequence[int], rules: LeakDetectionConfig
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if ``span`` leaks the item, otherwise ``None``."""
        match_masks = [self._places.get(word, 0) for word in span]
        matched_weight = sum(
            self._weights[word] for word in self._weights.keys() & span
        )
        lcs_len = lcs_length(match_masks, self.size)
        overlap = round(
            min(lcs_len / self.size, matched_weight / self._total_weight), 6
        )
        min_run = min(rules.min_run, self.size)
        is_verbatim = (
            lcs_len >= min_run and longest_common_run_length(match_masks) >= min_run
        )
        allow_fuzzy = self.size >= rules.min_loose_words
        if not is_verbatim and not (
            allow_fuzzy and overlap >= rules.min_overlap_with_answer
        ):
            return None
        answer_run = longest_common_run_length(
            [self._answer_places.get(word, 0) for word in span]
        )
        has_answer = answer_run == self.answer_size
        return (
            (overlap, has_answer)
            if is_verbatim or has_answer or overlap >= rules.min_overlap
            else None
        )


class CandidatePrefilter:
    """Vectorized prefilter that discards spans ``Item.check`` is guaranteed to reject.

    A leak must contain enough of the item's IDF weight or a long enough run of its bigrams.
    Hash collisions between words or bigrams can only cause false positives.
    """

    def __init__(self, items: Sequence[Item]):
        self.sizes = np.array([item.size for item in items])
        self.answer_sizes = np.array([item.answer_size for item in items])
        self._shares = np.zeros(1 << _SLOT_BITS, np.float32)
        self._has_pair = np.zeros(1 << _SLOT_BITS, bool)
        for item_idx, item in enumerate(items):
            words, weights = item.shares()
            np.add.at(self._shares, _compute_slots(words, item_idx), weights)
            self._has_pair[_compute_slots(_hash_bigrams(item.words), item_idx)] = True

    def may_leak(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        item_indices: np.ndarray,
        rules: LeakDetectionConfig,
    ) -> np.ndarray:
        """Return a mask of the spans ``hashes[start:start + length]`` that may leak their item."""
        span_ids = segment_ids(lengths)
        words = hashes.take(concat_ranges(starts, lengths))
        item_per_word = np.repeat(item_indices, lengths)

        slots = _compute_slots(words, item_per_word)
        positions = np.flatnonzero(self._shares.take(slots) > 0)
        match_keys = np.sort(span_ids[positions] << _SLOT_BITS | slots[positions])
        match_keys = match_keys[mark_run_starts(match_keys)]
        matched_weight = np.bincount(
            match_keys >> _SLOT_BITS, self._shares[match_keys & _SLOT_MASK], len(starts)
        )

        positions = np.flatnonzero(
            self._has_pair.take(
                _compute_slots(_hash_bigrams(words), item_per_word[:-1])
            )
        )
        run_bounds = run_offsets(
            mark_run_starts(span_ids[positions], positions - np.arange(len(positions)))
        )
        longest_run = (matched_weight > 0).astype(np.int64)
        np.maximum.at(
            longest_run, span_ids[positions[run_bounds[:-1]]], np.diff(run_bounds) + 1
        )

        has_run = longest_run >= np.minimum(self.sizes[item_indices], rules.min_run)
        return has_run | (matched_weight + _TOLERANCE >= rules.min_overlap_with_answer)


def lcs_length(match_masks: Sequence[int], num_words: int) -> int:
    """Return the LCS length using a bit-parallel algorithm (Crochemore et al., 2001).

    Args:
        match_masks: For each word of the first text, a bitmask of its positions in the second.
        num_words: Number of words in the second text.
    """
    full_mask = unmatched = (1 << num_words) - 1
    for mask in filter(None, match_masks):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return num_words - unmatched.bit_count()


def longest_common_run_length(match_masks: Sequence[int]) -> int:
    """Return the length of the longest common run of words. See ``lcs_length`` for the input."""
    longest, end_masks = 0, []
    for mask in match_masks:
        # end_masks[n] marks the positions where a run of more than n words ends with this word.
        end_masks = (
            [mask, *filter(None, (end_mask << 1 & mask for end_mask in end_masks))]
            if mask
            else []
        )
        longest = max(longest, len(end_masks))
    return longest


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * GOLDEN_RATIO + hashes[1:]


def _compute_slots(hashes: np.ndarray, item_indices: np.ndarray | int) -> np.ndarray:
    return (
        (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64) + item_indices
    ) & _SLOT_MASK


def _places(words: Sequence[int]) -> dict[int, int]:
    position_masks: dict[int, int] = {}
    for position, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    return position_masks
