"""Convert between file bytes and pixel arrays. Formats are detected by content, not file name.

The accepted subset of `FORMATS` is configured explicitly, so results never depend on which codecs
are installed. `png` and `jpeg` cover all valid files in those formats. They are decoded in the JVM
into a *raster*: width, height and channels as 32-bit integers, followed by the samples. `plain_png`
covers only non-interlaced 8-bit grey, RGB or RGBA, and is decoded in Python. WebP requires Pillow
on the executors.
"""

import io
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tellscope.imaging import png

FORMATS = ("png", "jpeg", "webp", "plain_png")
DEFAULT_FORMATS = ("plain_png",)
ENCODINGS = ("jpeg", "png")

_RASTER_HEADER = ">III"
_PACKED_SIGNATURE = b"\x28\xb5\x2f\xfd"


def read_shape(
    data: bytes | None, formats: Sequence[str] = DEFAULT_FORMATS
) -> tuple[int, int, int] | None:
    """Return (width, height, channels), or None if `data` is not a complete, valid image."""
    return _decode_image(
        data, formats, png.shape, lambda image: (*image.size, len(image.getbands()))
    )


def read_rgb(
    data: bytes | None,
    raster: bytes | None = None,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> np.ndarray | None:
    """Decode to RGB, expanding greyscale and dropping alpha. Return None for an invalid image."""
    if raster:
        width, height, channels = struct.unpack_from(_RASTER_HEADER, raster)
        samples = np.frombuffer(
            raster, np.uint8, offset=struct.calcsize(_RASTER_HEADER)
        )
        samples = samples.reshape(height, width, channels)
    else:
        samples = _decode_image(
            data, formats, png.decode, lambda image: np.asarray(image.convert("RGB"))
        )
    if samples is None:
        return None
    planes = np.ascontiguousarray(samples.transpose(2, 0, 1)[:3])
    return np.broadcast_to(planes, (3, *planes.shape[1:]))


def to_raster(samples: np.ndarray) -> bytes:
    """Serialize 8-bit (height, width, channels) samples as a raster for the JPEG encoder."""
    height, width, channels = samples.shape
    return struct.pack(_RASTER_HEADER, width, height, channels) + samples.tobytes()


def pack(pixels: np.ndarray) -> bytes:
    """Compress 8-bit pixels losslessly with zstd, which decodes much faster than an image file."""
    return pa.compress(pixels.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, width: int, height: int) -> np.ndarray:
    """Deserialize pixels from the output of `pack` or from a raster."""
    if not packed.startswith(_PACKED_SIGNATURE):
        return read_rgb(None, packed)
    raw = pa.decompress(packed, 3 * width * height, "zstd")
    return np.frombuffer(raw, np.uint8).reshape(3, height, width)


def _decode_image(
    data: bytes | None,
    formats: Sequence[str],
    from_png: Callable,
    from_pillow: Callable,
):
    data = data or b""
    if "webp" in formats and data[:4] + data[8:12] == b"RIFFWEBP":
        return _read_webp(data, from_pillow)
    try:
        return from_png(data) if "plain_png" in formats else None
    except ValueError:
        return None


def _read_webp(data: bytes, from_pillow: Callable):
    from PIL import Image

    try:
        image = Image.open(io.BytesIO(data), formats=["WEBP"])
        image.load()
    except (OSError, SyntaxError, ValueError):
        return None
    return from_pillow(image)
