"""Bitmap filter that gives an upper bound on the overlap of two sets, using a few bits per token.

Based on Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with
bitwise operations" (2020). Each token flips one bit. Shared tokens cancel out, so the Hamming
distance between two bitmaps is at most the size of the sets' symmetric difference. Widths are
powers of two, so a bitmap can be XOR-folded to a narrower width.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tellscope.llm.arrays import run_start_mask, sizes_to_offsets, ranges, mix64

# Minimum number of bitmap bits for each token by which two matching sets may differ.
_BITS_PER_DIFFERENCE = 5

_PAIR_BATCH_SIZE = 1 << 16


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set must share with any set it matches."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def required_pair_overlap(total_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap two sets need to meet the Jaccard threshold, given their total size."""
    return min_required_overlap(total_sizes, threshold / (1 + threshold))


def build_bitmaps(
    sizes: np.ndarray, tokens: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit words of all bitmaps, and each bitmap's width in words.

    `tokens` holds only the tokens that also occur in other sets, and `counts` gives their number
    per set. A set with no shared tokens gets no bitmap.
    """
    max_differences = 2 * (sizes - required_pair_overlap(2 * sizes, threshold))
    exponents = np.ceil(
        np.log2(np.maximum(_BITS_PER_DIFFERENCE * max_differences / 64, 1))
    )
    widths = (1 << exponents.astype(np.int64)) * (counts > 0)
    bit_indices = mix64(tokens.view(np.uint64)).view(np.int64) & np.repeat(
        64 * widths - 1, counts
    )
    bit_indices += np.repeat(64 * sizes_to_offsets(widths)[:-1], counts)
    words = np.zeros(widths.sum(), np.int64)
    np.bitwise_xor.at(words, bit_indices >> 6, 1 << (bit_indices & 63))
    return words, widths


class Bitmaps:
    """Bitmaps for a collection of sets, each built from `counts` of the set's `sizes` tokens."""

    def __init__(
        self,
        sizes: np.ndarray,
        counts: np.ndarray,
        words: np.ndarray,
        widths: np.ndarray,
        threshold: Fraction,
    ):
        self.sizes, self.threshold = sizes, threshold
        self.words = words.view(np.uint64)
        self.widths = widths
        self.offsets = sizes_to_offsets(widths)
        # Two sets can match only if `unit` * Hamming distance <= the sum of their allowances.
        self.unit = threshold.numerator + threshold.denominator
        self.allowances = counts * self.unit - 2 * threshold.numerator * sizes

    def in_reach(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a `rows` by `candidates` mask of the pairs that may meet the threshold."""
        width = min(self.widths[rows].min(), self.widths[candidates].min())
        return self._compare(
            rows, self._fold(rows, width), candidates, self._fold(candidates, width)
        )

    def screen(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Evaluate `in_reach` in tiles of bounded size, yielding (rows, candidates, mask).

        A length filter skips sets whose sizes differ too much to match, without reading bitmaps.
        """
        rows, candidates = (
            ids[np.argsort(self.sizes[ids])] for ids in (rows, candidates)
        )
        for width_group in np.split(
            rows, np.flatnonzero(run_start_mask(self.widths[rows]))
        )[1:]:
            eligible = candidates[self._fitting(width_group, candidates)]
            if len(eligible):
                width = min(self.widths[width_group[0]], self.widths[eligible].min())
                folded = self._fold(eligible, width)
                step = max(1, _PAIR_BATCH_SIZE // len(eligible))
                for tile in np.split(width_group, range(step, len(width_group), step)):
                    tile_bitmaps = self._fold(tile, width)
                    span = self._fitting(tile, eligible)
                    yield tile, eligible[span], self._compare(
                        tile, tile_bitmaps, eligible[span], folded[:, span]
                    )

    def _fitting(self, rows: np.ndarray, candidates: np.ndarray) -> slice:
        """Return the slice of `candidates` that passes the length filter for `rows`.

        Both inputs must be sorted by ascending set size.
        """
        min_size = min_required_overlap(self.sizes[rows[0]], self.threshold)
        max_size = (
            self.sizes[rows[-1]]
            * self.threshold.denominator
            // self.threshold.numerator
        )
        return slice(*np.searchsorted(self.sizes[candidates], [min_size, max_size + 1]))

    def _fold(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the bitmaps of `rows` to `width` words, returning one column per bitmap."""
        parts = self.words[ranges(self.offsets[rows], self.widths[rows])].reshape(
            -1, width
        )
        folded = np.bitwise_xor.reduceat(
            parts, sizes_to_offsets(self.widths[rows] // width)[:-1]
        )
        return np.ascontiguousarray(folded.T)

    def _compare(
        self,
        rows: np.ndarray,
        row_bitmaps: np.ndarray,
        candidates: np.ndarray,
        candidate_bitmaps: np.ndarray,
    ) -> np.ndarray:
        distances = np.zeros((len(rows), len(candidates)), np.int64)
        step = max(1, 8 * _PAIR_BATCH_SIZE // max(distances.size, 1))
        for i in range(0, len(row_bitmaps), step):
            diff_bits = (
                row_bitmaps[i : i + step, :, None]
                ^ candidate_bitmaps[i : i + step, None]
            )
            distances += np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
        return (
            distances * self.unit
            <= self.allowances[rows, None] + self.allowances[candidates]
        )
