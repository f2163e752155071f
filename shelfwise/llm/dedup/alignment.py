"""Word-level alignment of two texts along a chain of seed matches.

Each match is extended in both directions with the greedy X-drop algorithm (Zhang et al., "A Greedy
Algorithm for Aligning DNA Sequences", 2000). The edit penalty is chosen so that an extension scores
zero at exactly the minimum identity, so no extension falls below that threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from shelfwise.llm.dedup.chaining import Fragment

# Stop extending once the score drops this many edit penalties below the best score.
_X_DROP_EDITS = 4


class Alignment(NamedTuple):
    """Aligned word ranges of a text and its source, with match and edit counts."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int

    @property
    def identity(self) -> float:
        """The fraction of alignment columns that are matches."""
        return self.matches / (self.matches + self.edits)

    def through(self, other: "Alignment") -> "Alignment":
        """Merge with a subsequent alignment, counting the gap between them as edits."""
        gap = max(other.start - self.end, other.source_start - self.source_end)
        return self._replace(
            end=other.end,
            source_end=other.source_end,
            matches=self.matches + other.matches,
            edits=self.edits + gap + other.edits,
        )


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Fragment],
    min_identity: float,
    max_gap: int,
) -> list[Alignment]:
    """Extend a chain's fragments into alignments and return them in order.

    Adjacent alignments are merged if they are at most ``max_gap`` words apart and the result meets
    ``min_identity``.
    """
    penalty = min_identity / max(1 - min_identity, 1e-9)
    alignments: list[Alignment] = []
    end = source_end = 0
    for start, source_start, span in chain:
        shift, pos = source_start - start, start
        while (pos := max(pos, end, source_end - shift)) < start + span:
            source_pos = pos + shift
            if words[pos] != source[source_pos]:
                pos += 1
                continue
            backward = range(pos - 1, end - 1, -1), range(
                source_pos - 1, source_end - 1, -1
            )
            forward = range(pos, len(words)), range(source_pos, len(source))
            left, source_left, *counts = _extend_alignment(
                words, source, *backward, penalty
            )
            current = Alignment(
                pos - left, pos, source_pos - source_left, source_pos, *counts
            )
            right, source_right, *counts = _extend_alignment(
                words, source, *forward, penalty
            )
            end = pos + right
            source_end = source_pos + source_right
            current = current.through(
                Alignment(pos, end, source_pos, source_end, *counts)
            )
            while alignments and _can_merge(
                alignments[-1], current, min_identity, max_gap
            ):
                current = alignments.pop().through(current)
            alignments.append(current)
    return alignments


def _can_merge(
    first: Alignment, second: Alignment, min_identity: float, max_gap: int
) -> bool:
    merged = first.through(second)
    return (
        merged.edits - first.edits - second.edits <= max_gap
        and merged.identity >= min_identity
    )


def _extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    indices: range,
    source_indices: range,
    penalty: float,
) -> tuple[int, int, int, int]:
    """Return the best X-drop extension as ``(length, source length, matches, edits)``."""
    best, best_score, edits = (0, 0, 0, 0), 0.0, 0
    start = indices.start
    step = indices.step
    offset = source_indices.start - indices.start
    max_len = len(indices)
    source_max_len = len(source_indices)
    x_drop = _X_DROP_EDITS * penalty
    # Maps each diagonal to the furthest (length, matches) reachable with the current edit count.
    frontier = {0: (0, 0)}
    while frontier:
        next_frontier: dict[int, tuple[int, int]] = {}
        cost = penalty * edits
        for diagonal, (length, matches) in frontier.items():
            pos = start + step * length
            shift = offset - step * diagonal
            limit = (
                max_len
                if max_len < source_max_len + diagonal
                else source_max_len + diagonal
            )
            while length < limit and words[pos] == source[pos + shift]:
                pos = pos + step
                length = length + 1
                matches = matches + 1
            score = matches - cost
            if score > best_score:
                best = (length, length - diagonal, matches, edits)
                best_score = score
            if length < limit and score > best_score - x_drop:
                current = (length, matches)
                advanced = (length + 1, matches)
                if (
                    diagonal - 1 not in next_frontier
                    or current > next_frontier[diagonal - 1]
                ):
                    next_frontier[diagonal - 1] = current
                if diagonal not in next_frontier or advanced > next_frontier[diagonal]:
                    next_frontier[diagonal] = advanced
                if (
                    diagonal + 1 not in next_frontier
                    or advanced > next_frontier[diagonal + 1]
                ):
                    next_frontier[diagonal + 1] = advanced
        frontier, edits = next_frontier, edits + 1
    return best
