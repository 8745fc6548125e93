"""Antialiased image resizing, implemented as two banded matrix products."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Number of output rows or columns whose weights are computed together.
_BAND_SIZE = 28

# Matmul blocks in a band: small enough to skip most zero weights, large enough for efficient BLAS.
_BLOCK_RANGES = ((0, 16), (16, _BAND_SIZE))

# Training resizes crops with the same few hundred side lengths every epoch, so cache their weights.
_MAX_CACHED_SIDES = 512
_MAX_CACHED_SIDE_LENGTH = 1024


class Box(NamedTuple):
    """A rectangular region in pixel coordinates."""

    left: int
    top: int
    width: int
    height: int


class Kernel(NamedTuple):
    """A resampling filter whose `weight` is zero at distances of `reach` (its support) or more."""

    reach: int
    weight: Callable[[np.ndarray], np.ndarray]


class _WeightCache(dict):
    """A cache that pickles as empty, so sending this module to tasks by value omits the weights."""

    def __reduce__(self):
        return dict, ()


_WEIGHT_CACHE = _WeightCache()


def _cubic(d: np.ndarray) -> np.ndarray:
    """Evaluate Keys' cubic convolution kernel with a = -0.5."""
    return np.where(
        d < 1, (1.5 * d - 2.5) * d * d + 1, ((2.5 - 0.5 * d) * d - 4) * d + 2
    )


BILINEAR = Kernel(1, lambda d: 1 - d)
BICUBIC = Kernel(2, _cubic)


def resize(
    pixels: np.ndarray, size: tuple[int, int], box: Box, kernel: Kernel
) -> np.ndarray:
    """Resize the image to `size`, computing only the output region `box`. Values are unrounded."""
    _, height, width = pixels.shape
    if size == (width, height):
        return pixels[
            :, box.top : box.top + box.height, box.left : box.left + box.width
        ]
    horizontal_blocks = _get_weight_blocks(width, size[0], box.left, box.width, kernel)
    left = min(inputs.start for _, inputs, _ in horizontal_blocks)
    pixels = pixels[:, :, left : max(inputs.stop for _, inputs, _ in horizontal_blocks)]
    rows = np.empty((3, box.height, pixels.shape[2]), np.float32)
    for outputs, inputs, weights in _get_weight_blocks(
        height, size[1], box.top, box.height, kernel
    ):
        np.matmul(
            weights.T,
            pixels[:, inputs].astype(np.float32, order="C"),
            out=rows[:, outputs],
        )
    rows = rows.reshape(3 * box.height, -1)
    result = np.empty((len(rows), box.width), np.float32)
    for outputs, inputs, weights in horizontal_blocks:
        columns = rows[:, inputs.start - left : inputs.stop - left]
        np.matmul(columns, weights, out=result[:, outputs])
    return result.reshape(3, box.height, box.width)


def to_uint8(pixels: np.ndarray) -> np.ndarray:
    """Round and clip pixel values to uint8."""
    if pixels.dtype == np.uint8:
        return pixels
    shifted = pixels + 0.5
    return shifted.clip(0, 255, out=shifted).astype(np.uint8)


def _get_weight_blocks(
    in_size: int, out_size: int, start: int, count: int, kernel: Kernel
) -> list[tuple]:
    key = in_size, out_size, start, count, kernel
    if blocks := _WEIGHT_CACHE.get(key):
        return blocks
    blocks = _compute_weight_bands(*key)
    if count == out_size and max(in_size, count) <= _MAX_CACHED_SIDE_LENGTH:
        if len(_WEIGHT_CACHE) >= _MAX_CACHED_SIDES:
            _WEIGHT_CACHE.clear()
        _WEIGHT_CACHE[key] = blocks
    return blocks


def _compute_weight_bands(
    in_size: int, out_size: int, start: int, count: int, kernel: Kernel
) -> list[tuple[slice, slice, np.ndarray]]:
    """Compute the non-zero blocks of the matrix that resizes an axis from `in_size` to `out_size`.

    Covers `count` outputs beginning at `start`. Each output is a column of weights that sum to 1,
    including at the image edges.
    """
    scale = in_size / out_size
    filter_scale = max(scale, 1.0)
    support = kernel.reach * filter_scale
    outputs = np.arange(0, count, _BAND_SIZE)[:, None] + np.arange(_BAND_SIZE)
    centres = (start + np.minimum(outputs, count - 1) + 0.5) * scale - 0.5

    span = min(in_size, int(_BAND_SIZE * scale + 2 * support) + 2)
    in_starts = np.floor(centres[:, 0] - support).clip(0, in_size - span)
    offsets = (centres - in_starts[:, None]).astype(np.float32)
    distances = (
        abs(np.arange(span, dtype=np.float32) - offsets[:, :, None]) / filter_scale
    )
    weights = kernel.weight(np.minimum(distances, kernel.reach))
    weights /= weights.sum(axis=2, keepdims=True)

    blocks = []
    bands = zip(
        range(0, count, _BAND_SIZE), map(int, in_starts), offsets.tolist(), weights
    )
    for out_start, in_start, band_offsets, band in bands:
        is_full = out_start + _BAND_SIZE <= count
        for top, bottom in _BLOCK_RANGES if is_full else [(0, count - out_start)]:
            low = max(0, math.ceil(band_offsets[top] - support)) if is_full else 0
            high = (
                min(span, math.floor(band_offsets[bottom - 1] + support) + 1)
                if is_full
                else span
            )
            slices = slice(out_start + top, out_start + bottom), slice(
                in_start + low, in_start + high
            )
            blocks.append((*slices, band[top:bottom, low:high].T.copy()))
    return blocks
