"""Task-local suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays.

Based on Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications"
(2008): the longest earlier match of a suffix is with one of its two nearest neighbours in suffix
order that start at a smaller position.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PREFIX_BYTES = 8


def build_suffix_array(
    text: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (as indices into `positions`) and its LCP array.

    Suffixes are compared on their first `depth` bytes and must be at least that long. The first
    machine word resolves most comparisons; further bytes are read only to break ties.
    """
    sort_keys = (
        sliding_window_view(text, PREFIX_BYTES)
        .view(">u8")[positions, 0]
        .astype(np.uint64)
    )
    suffixes = np.argsort(sort_keys)
    sort_keys = sort_keys[suffixes]
    byte_weights = np.uint64(1) << np.arange(0, 8 * PREFIX_BYTES, 8, dtype=np.uint64)
    lcp = np.zeros(len(positions), np.int64)
    lcp[1:] = PREFIX_BYTES - np.searchsorted(
        byte_weights, sort_keys[1:] ^ sort_keys[:-1], "right"
    )

    ties_previous = lcp == PREFIX_BYTES
    tied_indices = np.flatnonzero(ties_previous | np.roll(ties_previous, -1))
    prefixes = sliding_window_view(text, depth)[positions[suffixes[tied_indices]]]
    order = np.argsort(prefixes.view(f"S{depth}")[:, 0], kind="stable")
    suffixes[tied_indices], prefixes = suffixes[tied_indices[order]], prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    lcp[ties_previous] = lengths[ties_previous[tied_indices[1:]]]
    return suffixes, lcp


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix order.

    Matches shorter than `min_length` are pruned and reported as 0. Negate the positions to get the
    longest matches at later positions.
    """
    left_lengths = _match_with_previous_smaller(suffixes, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        suffixes[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with its previous smaller entry by vectorized pointer jumping."""
    pointers = np.arange(len(suffixes)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[suffixes[pointers[active]] > suffixes[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
