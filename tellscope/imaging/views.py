"""Image transforms for standardization, evaluation and training augmentation."""

import math
from collections.abc import Mapping
from random import Random
from typing import NamedTuple

import numpy as np

from tellscope.imaging.resample import BICUBIC, BILINEAR, Box, resize, to_uint8
from tellscope.study import CROP_SIDE, STANDARD_SIDE

# ImageNet channel means and standard deviations, in RGB order.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# Training augmentation ranges. Hue is a fraction of a full rotation of the colour wheel.
CROP_AREA_RANGE = (0.8, 1.0)
CROP_ASPECT_RANGE = (3 / 4, 4 / 3)
MAX_CROP_ATTEMPTS = 10
FLIP_PROBABILITY = 0.5
COLOUR_RANGES = {
    "brightness": (0.9, 1.1),
    "contrast": (0.9, 1.1),
    "saturation": (0.9, 1.1),
    "hue": (-0.02, 0.02),
}

# ITU-R BT.601 luma coefficients for converting RGB to greyscale.
LUMA = np.array([0.299, 0.587, 0.114])


class CropConfig(NamedTuple):
    """Classifier input size (`side`) and shorter-side length before cropping (`resize_side`)."""

    side: int = CROP_SIDE
    resize_side: int = STANDARD_SIDE


class Augmentation(NamedTuple):
    """Sampled training augmentation parameters. The adjustments in `colours` apply in order."""

    box: Box
    flipped: bool
    colours: dict[str, float]


def standardize(pixels: np.ndarray) -> np.ndarray:
    """Resize the shorter side to `STANDARD_SIDE` (bicubic) and centre-crop to a square."""
    _, height, width = pixels.shape
    scale = STANDARD_SIDE / min(width, height)
    size = round(width * scale), round(height * scale)
    left, top = ((side - STANDARD_SIDE) // 2 for side in size)
    return to_uint8(
        resize(pixels, size, Box(left, top, STANDARD_SIDE, STANDARD_SIDE), BICUBIC)
    )


def resized_size(
    pixels: np.ndarray, config: CropConfig = CropConfig()
) -> tuple[int, int]:
    """Return the resized (width, height) before cropping, with the longer side rounded down."""
    _, height, width = pixels.shape
    shorter_side = min(width, height)
    return (
        config.resize_side * width // shorter_side,
        config.resize_side * height // shorter_side,
    )


def center_crop_box(size: tuple[int, int], config: CropConfig = CropConfig()) -> Box:
    """Return the centre crop box for a resized image."""
    left, top = (round((side - config.side) / 2) for side in size)
    return Box(left, top, config.side, config.side)


def evaluation_view(
    pixels: np.ndarray, config: CropConfig = CropConfig()
) -> np.ndarray:
    """Resize and centre-crop an image for validation, testing and inference."""
    return _resize_and_crop(
        pixels, center_crop_box(resized_size(pixels, config), config), config
    )


def make_working_copy(
    pixels: np.ndarray, config: CropConfig = CropConfig()
) -> np.ndarray:
    """Return a resized image that produces the same views as the original.

    Images with an aspect ratio above 2:1 are trimmed, since no crop reaches their ends. Trimming
    an even number of pixels from each end preserves the rounding of centre crop offsets.
    """
    width, height = resized_size(pixels, config)
    left, top = (
        max(0, side - 2 * config.resize_side) // 4 * 2 for side in (width, height)
    )
    return _resize_and_crop(
        pixels, Box(left, top, width - 2 * left, height - 2 * top), config
    )


def sample_augmentation(size: tuple[int, int], seed: int) -> Augmentation:
    """Sample the crop, flip and colour jitter for a resized image from a 64-bit seed."""
    rng = Random(seed % (1 << 64))
    ranges = rng.sample(list(COLOUR_RANGES.items()), len(COLOUR_RANGES))
    adjustments = {name: rng.uniform(*bounds) for name, bounds in ranges}
    flipped = rng.random() < FLIP_PROBABILITY
    return Augmentation(_sample_crop_box(*size, rng), flipped, adjustments)


def crop_and_flip(
    pixels: np.ndarray, augmentation: Augmentation, config: CropConfig = CropConfig()
) -> np.ndarray:
    """Crop the resized image, scale it to the input size and optionally flip it horizontally."""
    size = config.side, config.side
    view = resize(
        _resize_and_crop(pixels, augmentation.box, config),
        size,
        Box(0, 0, *size),
        BILINEAR,
    )
    return view[:, :, ::-1] if augmentation.flipped else view


def apply_colour_jitter(
    view: np.ndarray, adjustments: Mapping[str, float]
) -> np.ndarray:
    """Apply colour adjustments in order, clipping pixel values after each."""
    rgb = view.astype(np.float32, order="C").reshape(3, -1)
    luma = LUMA.astype(np.float32)
    for name, factor in adjustments.items():
        if name == "hue":
            _shift_hue(rgb, factor)
            continue
        if name == "brightness":
            rgb *= factor
        else:
            grey = luma @ (rgb.mean(axis=1) if name == "contrast" else rgb)
            grey *= 1 - factor
            rgb *= factor
            rgb += grey
        rgb.clip(0, 255, out=rgb)
    return rgb.reshape(view.shape)


def training_view(
    pixels: np.ndarray, seed: int, config: CropConfig = CropConfig()
) -> np.ndarray:
    """Apply a seeded random augmentation to an image for one training epoch."""
    augmentation = sample_augmentation(resized_size(pixels, config), seed)
    return apply_colour_jitter(
        crop_and_flip(pixels, augmentation, config), augmentation.colours
    )


def to_tensor(view: np.ndarray) -> np.ndarray:
    """Convert a view to a classifier input by scaling to [0, 1] and normalizing each channel."""
    means, stds = np.float32([CHANNEL_MEANS, CHANNEL_STDS])[:, :, None, None]
    tensor = view.astype(np.float32, order="C")
    tensor -= 255 * means
    tensor *= 1 / (255 * stds)
    return tensor


def _resize_and_crop(pixels: np.ndarray, box: Box, config: CropConfig) -> np.ndarray:
    return to_uint8(resize(pixels, resized_size(pixels, config), box, BILINEAR))


def _sample_crop_box(width: int, height: int, rng: Random) -> Box:
    for _ in range(MAX_CROP_ATTEMPTS):
        area = width * height * rng.uniform(*CROP_AREA_RANGE)
        aspect = math.exp(rng.uniform(*map(math.log, CROP_ASPECT_RANGE)))
        crop_width = round(math.sqrt(area * aspect))
        crop_height = round(math.sqrt(area / aspect))
        if crop_width <= width and crop_height <= height:
            left = rng.randint(0, width - crop_width)
            top = rng.randint(0, height - crop_height)
            return Box(left, top, crop_width, crop_height)
    crop_width = min(width, round(height * CROP_ASPECT_RANGE[1]))
    crop_height = min(height, round(width / CROP_ASPECT_RANGE[0]))
    return Box(
        (width - crop_width) // 2, (height - crop_height) // 2, crop_width, crop_height
    )


def _shift_hue(rgb: np.ndarray, turns: float) -> None:
    """Shift the HSV hue in place, preserving each pixel's minimum and maximum channel values.

    Hue is measured in 60-degree sectors from red: up to 3 via green and down to -3 via blue.
    All steps reuse four buffers, since allocation would cost more than the arithmetic.
    """
    red, green, blue = rgb
    min_value = rgb.min(axis=0)
    chroma = rgb.max(axis=0)
    chroma -= min_value
    # Across each sector of the hue hexagon, exactly one channel changes, by the chroma.
    hue = chroma - red
    scratch = chroma + np.float32(1e-20)
    hue -= min_value
    hue += green
    hue += blue
    hue /= scratch
    np.copysign(hue.clip(0, 3, out=hue), np.subtract(green, blue, out=scratch), out=hue)
    hue += np.float32(6 * turns)
    for channel, channel_hue in zip(rgb, (0, 2, 4)):
        hue_delta = np.subtract(hue, channel_hue, out=channel)
        wrap_offset = np.rint(
            np.multiply(hue_delta, np.float32(1 / 6), out=scratch), out=scratch
        )
        wrap_offset *= 6
        hue_delta -= wrap_offset
        np.subtract(2, np.abs(hue_delta, out=hue_delta), out=hue_delta).clip(
            0, 1, out=channel
        )
        channel *= chroma
        channel += min_value
