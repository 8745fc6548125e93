"""Slow but simple reference implementations for testing the image code. All images are synthetic."""

import struct
import zlib
from pathlib import Path

import numpy as np

from tellscope.functions.jvm import create_java_object


def make_png_chunk(chunk_type: bytes, content: bytes) -> bytes:
    body = chunk_type + content
    return struct.pack(">I", len(content)) + body + struct.pack(">I", zlib.crc32(body))


def encode_png(samples: np.ndarray, filters=(0,), num_chunks: int = 1) -> bytes:
    """Encode (height, width, channels) samples as a PNG, cycling through the scanline filters."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    closest = abs(left + up - upper_left - neighbours).argmin(axis=0)
    paeth = np.take_along_axis(neighbours, closest[None], 0)[0]
    predictions = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines += (
            bytes([filter_type])
            + (samples[y] - predictions[filter_type][y]).astype(np.uint8).tobytes()
        )
    return build_png_from_data(
        width, height, channels, zlib.compress(scanlines), num_chunks
    )


def build_png_from_data(
    width: int, height: int, channels: int, data: bytes, num_chunks: int = 1
) -> bytes:
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunk_size = -(-len(data) // num_chunks)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            make_png_chunk(b"IHDR", header),
            make_png_chunk(b"tEXt", b"Comment\0made up"),
            *[
                make_png_chunk(b"IDAT", data[i : i + chunk_size])
                for i in range(0, len(data), chunk_size)
            ],
            make_png_chunk(b"IEND", b""),
        ]
    )


def encode_custom_png(
    samples,
    colour_type: int,
    bit_depth: int,
    interlaced: bool,
    extra_chunks: bytes = b"",
) -> bytes:
    """Encode an unfiltered PNG of any colour type and bit depth, with `extra_chunks` before IDAT."""
    # Adam7 interlace pass number for each pixel of an 8x8 tile.
    adam7_tile = "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
    (height, width, _), scanlines = samples.shape, b""
    for pass_id in "1234567" if interlaced else [None]:
        for y in range(height):
            scanline = samples[
                y,
                [
                    x
                    for x in range(width)
                    if pass_id in (None, adam7_tile[y % 8][x % 8])
                ],
            ]
            bits = scanline.reshape(-1, 1) >> np.arange(bit_depth)[::-1] & 1
            scanlines += b"\0" + np.packbits(bits).tobytes() if scanline.size else b""
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
    )
    data = make_png_chunk(b"IDAT", zlib.compress(scanlines)) + make_png_chunk(
        b"IEND", b""
    )
    return b"\x89PNG\r\n\x1a\n" + make_png_chunk(b"IHDR", header) + extra_chunks + data


def encode_jpeg_with_jvm(
    spark, samples: np.ndarray, progressive: bool = False
) -> bytes:
    """Encode a 1-, 3- or 4-channel JPEG with the JVM writer. Four-channel data is stored unconverted."""
    writer = create_java_object(
        spark, Path(__file__).with_name("AnyJpeg.java"), "Writer"
    )
    return bytes(
        writer.write(samples.astype(np.uint8).tobytes(), *samples.shape, progressive)
    )


def make_noise_image(
    width: int, height: int, channels: int = 3, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def make_block_image(width: int, height: int, mean_colour, seed: int) -> np.ndarray:
    """Generate a 4x4 grid of blocks with colours normally distributed around `mean_colour`."""
    blocks = np.random.default_rng(seed).normal(mean_colour, 20, (4, 4, 3)).clip(0, 255)
    rows = np.arange(height) * 4 // height
    columns = np.arange(width) * 4 // width
    return blocks[rows][:, columns].astype(np.uint8)


def triangle(x: float) -> float:
    return max(0.0, 1 - abs(x))


def cubic_kernel(x: float, a: float = -0.5) -> float:
    x = abs(x)
    if x <= 1:
        return (a + 2) * x**3 - (a + 3) * x**2 + 1
    return a * (x**3 - 5 * x**2 + 8 * x - 4) if x < 2 else 0.0


def reference_resize(planes: np.ndarray, width: int, height: int, kernel) -> np.ndarray:
    """Resize (3, height, width) planes using dense weight matrices."""

    def build_weight_matrix(old_size: int, new_size: int) -> np.ndarray:
        scale = old_size / new_size
        distances = (
            np.arange(old_size) + 0.5 - (np.arange(new_size)[:, None] + 0.5) * scale
        ) / max(scale, 1)
        weights = np.vectorize(kernel, otypes=[float])(distances)
        return weights / weights.sum(axis=1, keepdims=True)

    return (
        build_weight_matrix(planes.shape[1], height)
        @ planes
        @ build_weight_matrix(planes.shape[2], width).T
    )
