"""Decode any valid PNG or JPEG file on the executors using the Java runtime's image readers.

Spark's `image` data source uses the same readers, but it only reads files, skips names that start
with an underscore or a dot, and applies colour profiles. This module ignores colour profiles, which
reflect an image's source more than its content. Orientation metadata is also ignored.
"""

from collections.abc import Sequence
from importlib.resources import files as package_files

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tellscope.functions.jvm import wrap_java_udf, create_java_object

# Magic bytes that identify each file format.
SIGNATURES = {"png": b"\x89PNG\r\n\x1a\n", "jpeg": b"\xff\xd8\xff"}

_DECODED_IMAGE_SCHEMA = (
    "struct<encoding: string, fault: string,"
    " width: int, height: int, channels: int, raster: binary>"
)


def detect_format(content: Column | str) -> Column:
    """Return `png` or `jpeg` based on the magic bytes, or null if neither matches."""
    return F.coalesce(
        *[
            F.when(F.substring(content, 1, len(signature)) == F.lit(signature), fmt)
            for fmt, signature in SIGNATURES.items()
        ]
    )


def decode_image_file(
    spark: SparkSession,
    content: str,
    name: str,
    formats: Sequence[str],
    with_raster: bool,
) -> Column:
    """Decode file content into a struct, or return null if it is not in one of `formats`.

    A valid file yields `width`, `height`, `channels` (4 with transparency, 1 if grey, else 3) and
    an `encoding` such as png_palette, png_rgb_16bit_interlaced or jpeg_cmyk. Its `raster` (see
    `imaging.codec`) is 8-bit grey or RGB. If `with_raster` is false, the data is fully validated
    but no image is built. An invalid file populates only `fault`. An image too large for an array
    fails the job with an error that names the file.
    """
    jvm_formats = [fmt for fmt in formats if fmt in SIGNATURES]
    if not jvm_formats:
        return F.lit(None).cast(_DECODED_IMAGE_SCHEMA)
    decoder = create_java_object(
        spark, package_files("tellscope.imaging") / "Pictures.java", "Open"
    )
    decoded = wrap_java_udf(spark, decoder, _DECODED_IMAGE_SCHEMA)(
        content, name, F.lit(with_raster)
    )
    return F.when(detect_format(content).isin(jvm_formats), decoded)


def get_decode_error(decoded: Column, content: str) -> Column:
    """Return the reason PNG or JPEG decoding failed, or null if it succeeded."""
    return (
        F.when(decoded.isNotNull(), decoded["fault"])
        .when(F.isnull(content), "no content")
        .when(F.length(content) == 0, "empty file")
        .otherwise("neither PNG nor JPEG")
    )


def infer_error_from_header(content: str) -> Column:
    """Infer the error to report if a reader rejects the content, using only its header."""
    fallback_error = get_decode_error(F.lit(None).cast(_DECODED_IMAGE_SCHEMA), content)
    error_suffix = F.lit(" that is cut off, damaged or not among the chosen formats")
    return F.coalesce(
        F.concat(F.upper(detect_format(content)), error_suffix), fallback_error
    )
