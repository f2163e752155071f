"""Collinear chaining of matches between two texts, with gap costs, in O(n log n).

The gap cost is linear in the words skipped in either text. The best predecessor of a match thus
maximizes its score plus its weighted end coordinates, which is a prefix maximum query on a Fenwick
tree (Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison", 2005).
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Fragment(NamedTuple):
    """Seed matches on one diagonal. The last seed starts ``span - 1`` words after the first."""

    start: int
    source_start: int
    span: int


class MaxFenwickTree:
    """Fenwick tree for prefix maxima over ``(value, id)`` entries that can only increase."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the zero-based ``index`` to the maximum of its current entry and ``entry``."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best_before(self, end: int) -> tuple[float, int]:
        """Return the maximum entry in the index range ``[0, end)``."""
        best = self._nodes[0]
        while end:
            best = max(best, self._nodes[end])
            end &= end - 1
        return best


def find_collinear_chains(
    fragments: Sequence[Fragment], seed_words: int, gap_cost: float
) -> Iterator[tuple[float, list[Fragment]]]:
    """Yield disjoint collinear chains as ``(score, chain)`` pairs, starting with the best.

    The score is the number of words covered by the fragments, minus ``gap_cost`` per skipped word.
    """
    fragments = sorted(fragments)
    if len(fragments) == 1:
        yield _score_chain(fragments, seed_words, gap_cost), fragments
        return
    ends = [
        (frag.start + frag.span, frag.source_start + frag.span) for frag in fragments
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(fragments)), key=ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    parents = []
    for start, source_start, span in fragments:
        while ends[pending[-1]][0] <= start:
            index = pending.pop()
            entry = (scores[index] + gap_cost * sum(ends[index]), index)
            tree.offer(bisect_left(source_ends, ends[index][1]), entry)
        best, parent = tree.best_before(bisect_right(source_ends, source_start))
        prefix_score = best - gap_cost * (start + source_start)
        scores.append(span + seed_words - 1 + max(prefix_score, 0))
        parents.append(parent if prefix_score > 0 else None)

    visited = {None}
    for tail in sorted(range(len(fragments)), key=scores.__getitem__, reverse=True):
        chain, node = [], tail
        while node not in visited:
            visited.add(node)
            chain.append(fragments[node])
            node = parents[node]
        if chain:
            yield _score_chain(chain[::-1], seed_words, gap_cost), chain[::-1]


def _score_chain(chain: Sequence[Fragment], seed_words: int, gap_cost: float) -> float:
    gap_words = sum(
        curr.start + curr.source_start - prev.start - prev.source_start - 2 * prev.span
        for prev, curr in zip(chain, chain[1:])
    )
    return sum(frag.span + seed_words - 1 for frag in chain) - gap_cost * gap_words
