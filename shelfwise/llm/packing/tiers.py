"""Bin-pack a pool of documents into windows of several sizes."""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence

# A piece is (length, document index, start). Length comes first so that pieces sort by it.
Piece = tuple[int, int, int]
Window = list[Piece]


def pack_pool(lengths: Sequence[int], tiers: Sequence[int]) -> Iterator[Window]:
    """Split and pack documents so that all but at most one window fill a tier exactly.

    Each document is split into pieces of the largest tier size plus a remainder, and each piece is
    assigned to the smallest tier that fits it. Tiers are packed from largest to smallest using
    best-fit decreasing, and remaining gaps are filled with pieces from smaller tiers.

    Args:
        lengths: Token count of each document.
        tiers: Window sizes in ascending order.
    """
    max_size = tiers[-1]
    pending = sorted(
        (min(max_size, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_size)
    )
    for lower_size, size in reversed(list(zip((0, *tiers), tiers))):
        split_index = bisect_left(pending, (lower_size + 1,))
        tier_pieces = pending[split_index:]
        pending = pending[:split_index]
        yield from _fill_gaps(_best_fit_decreasing(tier_pieces, size), pending)


def _best_fit_decreasing(pieces: list[Piece], size: int) -> list[tuple[int, Window]]:
    """Pack pieces using best-fit decreasing and return (gap, window) pairs, fullest first."""
    windows: list[Window] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(pieces):
        fit_index = bisect_left(gaps, (piece[0],))
        if fit_index == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(fit_index)
        windows[window_index].append(piece)
        insort(gaps, (gap - piece[0], window_index))
    return [(gap, windows[window_index]) for gap, window_index in gaps]


def _fill_gaps(
    packed_windows: list[tuple[int, Window]], filler_pieces: list[Piece]
) -> Iterator[Window]:
    """Fill gaps from ``filler_pieces``, then with pieces reclaimed from the emptiest windows."""
    queue = deque(packed_windows)
    reclaimed_pieces = []
    while queue:
        gap, window = queue.popleft()
        while gap and (filler_pieces or reclaimed_pieces or queue):
            if not filler_pieces and not reclaimed_pieces:
                reclaimed_pieces = sorted(queue.pop()[1])
            window.append(_pop_piece(filler_pieces or reclaimed_pieces, gap))
            gap -= window[-1][0]
        yield window
    if reclaimed_pieces:
        yield reclaimed_pieces


def _pop_piece(pieces: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits ``gap``, or split a prefix off the shortest if none fits."""
    if num_fitting := bisect_left(pieces, (gap + 1,)):
        return pieces.pop(num_fitting - 1)
    length, doc_index, start = pieces[0]
    pieces[0] = (length - gap, doc_index, start + gap)
    return gap, doc_index, start
