"""Codec for non-interlaced PNG files with 8-bit grey, RGB or RGBA samples."""

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# `shape` accepts valid files with more samples than this, but decoding one fails the job.
MAX_DECODED_BYTES = 1 << 30

_INFLATE_CHUNK_BYTES = 1 << 20
_HEADER_FORMAT = ">IIBBBBB"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)


def shape(data: bytes) -> tuple[int, int, int]:
    """Return (width, height, channels), raising `ValueError` if any part of the file is invalid.

    Pixel data is validated incrementally, so memory use stays low for images of any size.
    """
    dimensions, compressed = _parse_png(data)
    for _ in _inflate(compressed, *dimensions):
        pass
    return dimensions


def decode(data: bytes) -> np.ndarray:
    """Decode a PNG file into an array of shape (height, width, channels).

    Raises `ValueError` for an invalid file, and `MemoryError` for a valid file that is too large.
    """
    (width, height, channels), compressed = _parse_png(data)
    if width * height * channels > MAX_DECODED_BYTES:
        raise MemoryError("{}x{} pixels of {} channels".format(*shape(data)))
    raw = b"".join(_inflate(compressed, width, height, channels))
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    filters = scanlines[:, 0]
    deltas = scanlines[:, 1:].reshape(height, width, channels)
    if filters.max() > _UP:
        return _unfilter_by_diagonals(filters, deltas)
    samples = deltas.copy()
    samples[filters == _SUB] = deltas[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    _unfilter_up(samples.reshape(height, -1), filters == _UP)
    return samples


def encode(samples: np.ndarray) -> bytes:
    """Encode RGB samples of shape (height, width, 3) as a PNG file."""
    height, width, _ = samples.shape
    rows = samples.reshape(height, -1)
    scanlines = np.full((height, 1 + 3 * width), _UP, np.uint8)
    scanlines[:, 1:] = rows
    scanlines[1:, 1:] -= rows[:-1]
    header = struct.pack(_HEADER_FORMAT, width, height, 8, 2, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines, 3), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _read_chunks(data: bytes):
    view = memoryview(data)
    offset = len(SIGNATURE)
    tag = None
    while tag != b"IEND":
        length, tag = struct.unpack_from(">I4s", view, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", view, end) != (zlib.crc32(view[offset + 4 : end]),):
            raise ValueError("damaged PNG chunk")
        yield tag, view[offset + 8 : end]
        offset = end + 4


def _parse_png(data: bytes) -> tuple[tuple[int, int, int], bytes]:
    """Return the header's declared (width, height, channels) and the compressed scanlines."""
    if not data.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    try:
        (first_tag, header), *chunks = _read_chunks(data)
        width, height, depth, colour_type, *methods = struct.unpack(
            _HEADER_FORMAT, header
        )
    except struct.error as error:
        raise ValueError("cut or damaged PNG file") from error
    channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
    if (
        first_tag != b"IHDR"
        or depth != 8
        or not channels
        or any(methods)
        or not width * height
    ):
        raise ValueError("unsupported kind of PNG file")
    return (width, height, channels), b"".join(
        body for tag, body in chunks if tag == b"IDAT"
    )


def _inflate(
    compressed: bytes, width: int, height: int, channels: int
) -> Iterator[bytes]:
    """Decompress filtered scanlines in chunks, validating filter types and total length."""
    inflater = zlib.decompressobj()
    stride = 1 + width * channels
    offset = 0
    while not inflater.eof and offset <= height * stride:
        try:
            chunk = inflater.decompress(compressed, _INFLATE_CHUNK_BYTES)
        except zlib.error as error:
            raise ValueError("damaged PNG data") from error
        if not chunk:
            break
        if max(chunk[-offset % stride :: stride], default=_NONE) > _PAETH:
            raise ValueError("unknown PNG line filter")
        compressed = inflater.unconsumed_tail
        offset = offset + len(chunk)
        yield chunk
    if offset != height * stride or not inflater.eof:
        raise ValueError("PNG data of the wrong length")


def _unfilter_up(rows: np.ndarray, is_up: np.ndarray) -> None:
    """Reverse the Up filter in place, first within all row blocks at once, then across blocks."""
    block_size = math.isqrt(len(rows) // 2) + 1
    up_mask = is_up.view(np.uint8)[:, None]
    for offset in range(1, block_size):
        rows[offset::block_size] += (
            rows[offset - 1 : -1 : block_size] * up_mask[offset::block_size]
        )
    flags = is_up.tobytes()
    for start in range(block_size, len(rows), block_size):
        run_length = (flags[start : start + block_size] + b"\0").index(0)
        rows[start : start + run_length] += rows[start - 1]


def _paeth(left: np.ndarray, up: np.ndarray, corner: np.ndarray) -> np.ndarray:
    delta_y, delta_x = left - corner, up - corner
    dist_left = abs(delta_x)
    dist_up = abs(delta_y)
    dist_corner = abs(delta_x + delta_y)
    nearest = np.where(dist_up <= dist_corner, up, corner)
    return np.where(dist_left <= np.minimum(dist_up, dist_corner), left, nearest)


_PREDICTORS = {
    _SUB: lambda left, up, corner: left,
    _UP: lambda left, up, corner: up,
    _AVERAGE: lambda left, up, corner: (left + up) >> 1,
    _PAETH: _paeth,
}


def _unfilter_by_diagonals(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse any combination of filters, computing only the predictors that the file uses.

    A pixel depends only on its left, upper and upper-left neighbours, so each anti-diagonal can be
    reconstructed from the previous two in one vectorized step. In the flattened image, an
    anti-diagonal is a strided slice.
    """
    height, width, channels = deltas.shape
    predictors = [
        (_PREDICTORS[f], filters == f) for f in np.unique(filters) if f != _NONE
    ]
    samples = np.pad(deltas, ((0, 0), (0, 1), (0, 0)))
    flat = samples.reshape(-1, channels)
    prev2, prev = np.zeros((2, channels, height + 1), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        diagonal_view = flat[top * width + diagonal :: width][: bottom - top].T
        current = np.zeros_like(prev)
        values = current[:, top + 1 : bottom + 1]
        values[:] = diagonal_view
        neighbours = (
            prev[:, top + 1 : bottom + 1],
            prev[:, top:bottom],
            prev2[:, top:bottom],
        )
        for predict, row_mask in predictors:
            values += predict(*neighbours) * row_mask[top:bottom]
        values &= 0xFF
        diagonal_view[:] = values
        prev2, prev = prev, current
    return samples[:, :-1]
