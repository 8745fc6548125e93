"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's *anchor* is its minimizer: the smallest hash among its k-grams, where k is a quarter of
the window length (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Adjacent windows usually share a minimizer, so a run of them can be shuffled as
a single text segment.
"""

from typing import NamedTuple

import numpy as np

from tellscope.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64

# Number of windows hashed per batch, chosen so that the working set fits in the CPU cache.
_STRIDE = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows, with the start offset, window count and anchor of each run."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def select(self, selector: np.ndarray) -> "Segments":
        return Segments(*(column[selector] for column in self))


def cut_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Return segments covering each window of `window_size` bytes within a text exactly once.

    If a window occurs twice, even within one segment, at least two segments have its anchor.
    """
    runs = [
        _find_minimizer_runs(data, start, window_size)
        for start in range(0, len(data) - window_size + 1, _STRIDE)
    ]
    if not runs:
        return Segments(offsets[:0], offsets[:0], np.zeros(0, np.uint64))
    starts, positions, anchors = map(np.concatenate, zip(*runs))
    position_changed = run_start_mask(positions)
    starts = starts[position_changed]
    anchors = anchors[position_changed]

    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([starts, offsets, stops]))
    boundaries = boundaries[run_start_mask(boundaries)]
    segment_starts = boundaries[:-1]
    anchors = mix64(anchors[np.searchsorted(starts, segment_starts, "right") - 1])
    within_text = (
        segment_starts < stops[np.searchsorted(offsets, segment_starts, "right") - 1]
    )
    return Segments(segment_starts, np.diff(boundaries), anchors).select(within_text)


def _find_minimizer_runs(
    data: np.ndarray, start: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the run starts, minimizer positions and minimizer hashes for one batch of windows."""
    gram_size = window_size // 4
    hashes = data[start : start + _STRIDE + window_size - 1].astype(np.uint64)
    for shift in _doubling_shifts(gram_size):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(GOLDEN_RATIO_64), shift, 1 << 64))
            + hashes[shift:]
        )
    hashes *= GOLDEN_RATIO_64

    position_mask = np.uint64((1 << (_STRIDE + window_size).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_size - gram_size + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    positions = (minimizers[run_starts] & position_mask).astype(np.int64)

    # In periodic text the same minimizer recurs every few bytes. Keep its first two runs and
    # coalesce the rest into longer ones.
    hash_changed = run_start_mask(hashes[positions])
    keep_mask = (
        hash_changed
        | np.roll(hash_changed, 1)
        | run_start_mask(run_starts // window_size)
    )
    return (
        start + run_starts[keep_mask],
        start + positions[keep_mask],
        hashes[positions[keep_mask]],
    )


def _doubling_shifts(span: int) -> list[int]:
    """Return the shifts that widen a sliding-window aggregate from one element to `span`."""
    return [
        min(1 << power, span - (1 << power)) for power in range((span - 1).bit_length())
    ]
