"""Task-local Jaccard similarity join with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Each set is represented by its size and the tokens it shares with other sets, rarest
first; tokens unique to the set implicitly sort before them. Texts built from the same passages can
share prefix tokens without being similar, so candidates must also pass a filter (see `bitmaps`).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tellscope.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from tellscope.llm.bitmaps import (
    Bitmaps,
    build_bitmaps,
    min_required_overlap,
    required_pair_overlap,
)


class SetOverlaps(NamedTuple):
    """Overlap sizes between set `row` and each set in `others` (sorted ascending)."""

    row: int
    others: np.ndarray
    overlaps: np.ndarray


class SetIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position.

    `counted` tracks how many overlaps were computed from scratch rather than incrementally.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray,
        threshold: Fraction,
    ):
        self.sizes = sizes
        self.counts = counts
        self.threshold = threshold
        self.offsets = sizes_to_offsets(counts)
        self.counted = 0
        bitmap_arrays = build_bitmaps(sizes, tokens, counts, threshold)
        self.bitmaps = Bitmaps(sizes, counts, *bitmap_arrays, threshold)
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.width = len(vocabulary)
        self.members = np.sort(sizes_to_segment_ids(counts) * self.width + self.tokens)

        self.prefixes = counts - min_required_overlap(sizes, threshold) + 1
        set_ids = sizes_to_segment_ids(self.prefixes)
        token_ids = self.tokens[ranges(self.offsets[:-1], self.prefixes)]
        positions = ranges(sizes - counts, self.prefixes)
        order = np.lexsort((positions, sizes[set_ids], token_ids))
        self.entries = set_ids[order]
        token_ids = token_ids[order]
        positions = positions[order]

        is_block_start = run_start_mask(token_ids) | run_start_mask(sizes[self.entries])
        self.block_starts = np.flatnonzero(is_block_start)
        self.block_sizes = sizes[self.entries[self.block_starts]]
        self.first_block = np.searchsorted(
            token_ids[self.block_starts], np.arange(self.width + 1)
        )
        self.stride = int(sizes.max()) + 1
        self.entry_keys = (np.cumsum(is_block_start) - 1) * self.stride + positions

    def tokens_of(self, row: int) -> np.ndarray:
        return self.tokens[self.offsets[row] : self.offsets[row + 1]]

    def needed(self, row: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for set `row` to match sets of the given sizes."""
        return required_pair_overlap(self.sizes[row] + other_sizes, self.threshold)

    def alike_order(self) -> np.ndarray:
        """Return row indices sorted by smallest token (a MinHash) to group similar sets."""
        return np.argsort(
            np.minimum.reduceat(self.tokens, self.offsets[:-1]), kind="stable"
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the sets that pass the prefix and positional filters for `row`.

        All sets in a block require the same overlap, so once an entry's position leaves too few
        tokens to reach it, the rest of the block is skipped.
        """
        prefix = self.tokens_of(row)[: self.prefixes[row]]
        block_counts = self.first_block[prefix + 1] - self.first_block[prefix]
        blocks = ranges(self.first_block[prefix], block_counts)
        min_overlaps = self.needed(row, self.block_sizes[blocks])
        can_match = (
            self.counts[row] - sizes_to_segment_ids(block_counts) >= min_overlaps
        )
        blocks = blocks[can_match]
        min_overlaps = min_overlaps[can_match]
        last_key = blocks * self.stride + self.block_sizes[blocks] - min_overlaps
        starts = self.block_starts[blocks]
        entry_counts = np.maximum(
            np.searchsorted(self.entry_keys, last_key, "right") - starts, 0
        )
        return np.unique(self.entries[ranges(starts, entry_counts)])

    def in_reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the bitmap filter for `row`."""
        return (
            candidates[self.bitmaps.in_reach(np.array([row]), candidates)[0]]
            if len(candidates)
            else candidates
        )

    def answer(
        self, row: int, candidates: np.ndarray, previous: SetOverlaps | None
    ) -> SetOverlaps:
        """Compute the overlap between `row` and each candidate.

        If `previous` holds the overlaps of a very similar set, they are reused and only the
        tokens that differ between the two sets are looked up.
        """
        tokens = self.tokens_of(row)
        overlaps = np.full(len(candidates), -1)
        if previous is not None:
            _, current_idx, previous_idx = np.intersect1d(
                candidates, previous.others, True, return_indices=True
            )
            if len(current_idx):
                previous_tokens = self.tokens_of(previous.row)
                added = np.setdiff1d(tokens, previous_tokens, assume_unique=True)
                removed = np.setdiff1d(previous_tokens, tokens, assume_unique=True)
                if len(added) + len(removed) < len(tokens):
                    delta = self._count(added, candidates[current_idx]) - self._count(
                        removed, candidates[current_idx]
                    )
                    overlaps[current_idx] = previous.overlaps[previous_idx] + delta
        needs_count = overlaps < 0
        self.counted += int(needs_count.sum())
        overlaps[needs_count] = self._count(tokens, candidates[needs_count])
        return SetOverlaps(row, candidates, overlaps)

    def _count(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        lookup_keys = rows[:, None] * self.width + np.sort(tokens)
        found_keys = self.members.take(
            np.searchsorted(self.members, lookup_keys), mode="clip"
        )
        return (found_keys == lookup_keys).sum(axis=1)


def find_all_edges(
    index: SetIndex, labels: np.ndarray, probe_mask: np.ndarray
) -> Iterator[SetOverlaps]:
    """Yield the similarity edges from each probe set to non-probe sets with a larger label."""
    order, result = index.alike_order(), None
    for row in order[probe_mask[order]]:
        candidates = index.candidates(row)
        candidates = index.in_reach(
            row,
            candidates[~probe_mask[candidates] & (labels[candidates] > labels[row])],
        )
        if len(candidates):
            result = index.answer(row, candidates, result)
            is_match = result.overlaps >= index.needed(row, index.sizes[candidates])
            yield SetOverlaps(row, candidates[is_match], result.overlaps[is_match])


def propagate_labels(
    index: SetIndex, labels: np.ndarray, probe_mask: np.ndarray
) -> np.ndarray:
    """Merge components along the probe sets' edges and return each set's minimum component label.

    Sets with equal labels are already connected, so they are never compared.
    """
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    parents = np.arange(len(unique_labels))

    def find_roots(rows):
        nodes = label_indices[rows]
        while (parents[nodes] != nodes).any():
            nodes = parents[nodes]
        parents[label_indices[rows]] = nodes
        return nodes

    order, result = index.alike_order(), None
    for row in order[probe_mask[order]]:
        candidates = index.candidates(row)
        candidates = index.in_reach(
            row, candidates[find_roots(candidates) != find_roots(row)]
        )
        if len(candidates):
            result = index.answer(row, candidates, result)
            matches = candidates[
                result.overlaps >= index.needed(row, index.sizes[candidates])
            ]
            roots = find_roots(np.append(matches, row))
            parents[roots] = roots.min()
    return unique_labels[find_roots(np.arange(len(labels)))]
