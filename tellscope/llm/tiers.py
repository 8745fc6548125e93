"""Task-local packing of documents into sequences of multiple context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

_size = itemgetter(0)


class Piece(NamedTuple):
    """A slice of `length` tokens from document `row`, beginning at offset `start`."""

    length: int
    row: int
    start: int

    def cut(self, max_length: int) -> list["Piece"]:
        """Split this piece into chunks of `max_length` tokens; the last may be shorter."""
        offsets = range(0, self.length, max_length)
        return [
            Piece(min(max_length, self.length - offset), self.row, self.start + offset)
            for offset in offsets
        ]


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents into sequences by tier. At most one sequence is left partially filled.

    Each document is assigned to the smallest tier it fits in. A document longer than the largest
    tier fills whole sequences there, and its remainder is assigned like a separate document. Tiers
    are packed largest first, and each fills its gaps with documents pending for smaller tiers.
    """
    pending = [Piece(length, row, 0) for row, length in enumerate(lengths)]
    tier_sizes = sorted(set(tiers), reverse=True)
    packed = {}
    for tier, next_tier in zip(tier_sizes, [*tier_sizes[1:], 0]):
        pending = sorted(chunk for piece in pending for chunk in piece.cut(tier))
        split_index = bisect_right(pending, next_tier, key=_size)
        sequences = _pack_best_fit(pending[split_index:], tier)
        del pending[split_index:]
        packed[tier] = _fill_gaps(sequences, pending)
    if pending:
        packed[tier_sizes[-1]].append(pending)
    return packed


def balance_steps(
    sequences: list[list[Piece]], num_replicas: int
) -> Iterator[list[list[Piece]]]:
    """Group one tier's sequences by similar attention cost to minimize replica idle time."""
    sorted_by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    for start in range(0, len(sorted_by_cost), num_replicas):
        yield sorted_by_cost[start : start + num_replicas]


def _pack_best_fit(
    sorted_pieces: list[Piece], capacity: int
) -> list[tuple[int, list[Piece]]]:
    """Pack with best-fit decreasing and return (gap, pieces) pairs, smallest gap first.

    `sorted_pieces` must be in ascending order of length.
    """
    sequences = []
    for piece in reversed(sorted_pieces):
        index = bisect_left(sequences, piece.length, key=_size)
        gap, pieces = sequences.pop(index) if index < len(sequences) else (capacity, [])
        pieces.append(piece)
        insort(sequences, (gap - piece.length, pieces), key=_size)
    return sequences


def _fill_gaps(
    sequences: list[tuple[int, list[Piece]]], pending: list[Piece]
) -> list[list[Piece]]:
    """Fill gaps with the longest pending pieces that fit, splitting a piece only if none fits.

    When no pieces are pending, the least-filled sequence is unpacked to fill the others.
    """
    unfinished, finished = deque(sequences), []
    while unfinished:
        gap, pieces = unfinished.popleft()
        while gap and (pending or unfinished):
            if not pending:
                pending.extend(sorted(unfinished.pop()[1]))
            piece = pending.pop(max(bisect_right(pending, gap, key=_size) - 1, 0))
            if piece.length > gap:
                insort(pending, Piece(piece.length - gap, piece.row, piece.start))
                piece = Piece(gap, piece.row, piece.start + piece.length - gap)
            pieces.append(piece)
            gap -= piece.length
        finished.append(pieces)
    return finished
