"""Operators that measure, standardize, preprocess and augment tables of image files.

Each operator processes files where they are scanned and outputs only its results, so the original
bytes are not shuffled. A non-image file produces a row with `readable` set to false. Only plain
PNG is accepted, unless other formats have been set on the table with `with_formats`.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError, UsageError
from tellscope.functions import jpeg, pictures
from tellscope.functions.draws import draw
from tellscope.imaging import codec, png, views
from tellscope.imaging.resample import to_uint8
from tellscope.imaging.traits import (
    TRAITS,
    difference_hash,
    mean_levels,
    sharpness_of,
    traits_of,
)
from tellscope.imaging.views import CropConfig
from tellscope.operators.mapping import map_rows
from tellscope.runtime import spread
from tellscope.study import CROP_SIDE, SEED, STANDARD_SIDE

CHANNELS = ("red", "green", "blue")
STANDARDIZED_MEANS = ("mean_red", "mean_green", "mean_blue", "corner_mean")
INTENSITY_COLUMNS = ("mean_red", "mean_green", "mean_blue", "corner_luma")
SHAPE_COLUMNS = ("width", "height", "channels")

CORNER_SIDE = 64

# The Bloom filter has 2**20 64-bit words, regardless of how many paths it holds.
_FILTER_WORD_BITS = 20


def with_formats(files_df: DataFrame, formats: Sequence[str] | None) -> DataFrame:
    """Set which of `codec.FORMATS` a table accepts as images; None leaves it unchanged.

    The formats are stored as column metadata on `file_bytes`, so they persist with the table.
    """
    if formats is None:
        return files_df
    if not formats or not set(formats) <= set(codec.FORMATS):
        raise UsageError(f"image formats must be among {codec.FORMATS}, not {formats}")
    return files_df.withMetadata("file_bytes", {"formats": list(formats)})


def prefilter_files(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Keep the files whose `file_path` is in `paths_df`, allowing false positives.

    A fixed-size Bloom filter drops most unneeded files before decoding, without shuffling their
    bytes. The join after decoding removes the false positives.
    """
    path_hash_sql = "xxhash64(file_path)"
    word_index = F.expr(
        f"shiftrightunsigned({path_hash_sql}, {64 - _FILTER_WORD_BITS})"
    )
    bit_mask_sql = f"shiftleft(1L, int({path_hash_sql} & 63))"
    bloom_df = paths_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    might_contain = (word_index == F.col("_word")) & F.expr(
        f"(_bits & {bit_mask_sql}) != 0"
    )
    return files_df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def read_shapes(files_df: DataFrame) -> DataFrame:
    """Return each file's `size_bytes`, `readable`, `width`, `height` and `channels`."""
    formats = get_formats(files_df)

    def extract_shape(file_bytes, decoded):
        shape = (
            [decoded[name] for name in SHAPE_COLUMNS]
            if decoded
            else codec.read_shape(file_bytes, formats)
        )
        yield {
            "readable": bool(shape and shape[0]),
            **dict(zip(SHAPE_COLUMNS, shape or ())),
        }

    sized_df = files_df.withColumn("size_bytes", F.length("file_bytes").cast("long"))
    decoded_df = _without_opened_bytes(_opened(sized_df, formats, with_raster=False))
    output_ddl = f"readable boolean, {_schema_ddl('int', SHAPE_COLUMNS)}"
    return map_rows(
        decoded_df, extract_shape, ["file_bytes", "_opened"], output_ddl
    ).drop("_opened")


def inspect_images(files_df: DataFrame, with_raster: bool = False) -> DataFrame:
    """Decode all files as any PNG or JPEG variant, ignoring the table's format metadata.

    Drops the file bytes. Valid files get `encoding` and `SHAPE_COLUMNS` from
    `pictures.decode_image_file`; invalid files get a failure `reason`. Runs entirely in the JVM.
    With `with_raster`, the result can be passed to `map_pixels` without being decoded again.
    """
    decoded = F.col("_opened")
    fields = ["encoding", *SHAPE_COLUMNS, *["raster"] * with_raster]
    return (
        _opened(files_df, list(pictures.SIGNATURES), with_raster)
        .withColumns({name: decoded[name] for name in fields})
        .withColumn("reason", pictures.get_decode_error(decoded, "file_bytes"))
        .drop("_opened", "file_bytes")
    )


def map_pixels(
    files_df: DataFrame,
    func: Callable[..., Iterable[dict]],
    output_ddl: str,
    input_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` as in `map_rows`, passing the decoded pixels first and adding `readable`.

    A valid image that is too large for a task fails the job with an error naming the file.
    """
    if "raster" in files_df.columns:
        formats, files_df = (), files_df.withColumn(
            "file_bytes", F.lit(None).cast("binary")
        )
    else:
        formats = get_formats(files_df)
        decoded_df = _without_opened_bytes(_opened(files_df, formats, with_raster=True))
        files_df = decoded_df.withColumn("raster", F.col("_opened.raster")).drop(
            "_opened"
        )

    def decode_and_apply(path, file_bytes, raster, *values):
        try:
            pixels = codec.read_rgb(file_bytes, raster, formats)
        except MemoryError as error:
            raise DataCheckError(f"{path} is too large to decode: {error}") from error
        if pixels is None:
            return [{"readable": False}]
        return [{"readable": True, **row} for row in func(pixels, *values)]

    input_columns = ["file_path", "file_bytes", "raster", *input_columns]
    return map_rows(
        files_df, decode_and_apply, input_columns, f"readable boolean, {output_ddl}"
    )


def standardized(files_df: DataFrame, encoding: str) -> DataFrame:
    """Replace `file_bytes` with the standardized square image and add `STANDARDIZED_MEANS`."""
    if encoding not in codec.ENCODINGS:
        raise UsageError(
            f"the encoding must be one of {codec.ENCODINGS}, not {encoding}"
        )
    encode = png.encode if encoding == "png" else codec.to_raster

    def standardize_image(pixels):
        square = views.standardize(pixels)
        yield {
            "file_bytes": encode(np.stack(square, axis=-1)),
            **_per_channel("mean", mean_levels(square)),
            "corner_mean": square[:, :CORNER_SIDE, :CORNER_SIDE].mean(),
        }

    standardized_df = map_pixels(
        files_df,
        standardize_image,
        f"file_bytes binary, {_schema_ddl('double', STANDARDIZED_MEANS)}",
    )
    if encoding == "jpeg":
        encoded = jpeg.encode(files_df.sparkSession, F.col("file_bytes"))
        standardized_df = standardized_df.withColumn("file_bytes", encoded)
    return with_formats(standardized_df, [encoding])


def measure_stored_intensities(files_df: DataFrame) -> DataFrame:
    """Compute `INTENSITY_COLUMNS` for standardized images by decoding their stored bytes."""

    def measure_intensities(pixels):
        corner_means = mean_levels(pixels[:, :CORNER_SIDE, :CORNER_SIDE])
        yield dict(
            zip(INTENSITY_COLUMNS, [*mean_levels(pixels), views.LUMA @ corner_means])
        )

    return map_pixels(
        files_df, measure_intensities, _schema_ddl("double", INTENSITY_COLUMNS)
    )


def evaluation_views(files_df: DataFrame) -> DataFrame:
    """Return each image's center crop as `pixels`, with its geometry and channel statistics."""
    geometry_columns = ("resized_width", "resized_height", "crop_left", "crop_top")
    stat_columns = [
        f"{stat}_{channel}" for stat in ("mean", "rms") for channel in CHANNELS
    ]

    def build_evaluation_view(pixels):
        size = views.resized_size(pixels)
        view = views.evaluation_view(pixels)
        yield {
            **dict(zip(geometry_columns, (*size, *views.center_crop_box(size)))),
            **_per_channel("mean", view.mean(axis=(1, 2)) / 255),
            **_per_channel(
                "rms", np.sqrt(np.square(views.to_tensor(view)).mean(axis=(1, 2)))
            ),
            "pixels": codec.pack(view),
        }

    output_ddl = f"{_schema_ddl('int', geometry_columns)}, {_schema_ddl('double', stat_columns)}, pixels binary"
    return map_pixels(files_df, build_evaluation_view, output_ddl)


def augmentation_draw(epoch: int, seed: int = SEED) -> Column:
    """Return the seeded random value that determines how `file_path` is augmented in `epoch`."""
    return draw(seed, f"augmentation {epoch}", "file_path")


def augmented_views(
    files_df: DataFrame, epochs: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Return the augmented crop (`pixels`) and its sampled parameters for each image and epoch."""
    geometry_columns = (
        "resized_width",
        "resized_height",
        "box_left",
        "box_top",
        "box_width",
        "box_height",
    )
    colour_columns = (*views.COLOUR_RANGES, "box_mean", "output_mean")

    def augment_image(pixels, draws):
        size = views.resized_size(pixels)
        for epoch, epoch_draw in zip(epochs, draws):
            augmentation = views.sample_augmentation(size, epoch_draw)
            cropped = views.crop_and_flip(pixels, augmentation)
            view = views.apply_colour_jitter(cropped, augmentation.colours)
            yield {
                "epoch": epoch,
                **dict(zip(geometry_columns, (*size, *augmentation.box))),
                "flipped": augmentation.flipped,
                **augmentation.colours,
                "box_mean": float(cropped.mean()),
                "output_mean": float(view.mean()),
                "pixels": codec.pack(to_uint8(view)),
            }

    seeded_df = files_df.withColumn(
        "draws", F.array(*[augmentation_draw(e, seed) for e in epochs])
    )
    output_ddl = (
        f"epoch int, {_schema_ddl('int', geometry_columns)}, flipped boolean,"
        f" {_schema_ddl('double', colour_columns)}, pixels binary"
    )
    return map_pixels(seeded_df, augment_image, output_ddl, ["draws"]).drop("draws")


def with_tensor(crops_df: DataFrame) -> DataFrame:
    """Convert the `pixels` of evaluation or augmented views to a `tensor` column.

    The tensor is the normalized 3x224x224 input as a flat, channels-first array. It takes 600 KB
    per row, so tables store `pixels` and only the stage that needs tensors converts them.
    """

    def unpack_tensor(packed):
        yield {
            "tensor": views.to_tensor(
                codec.unpack(packed, CROP_SIDE, CROP_SIDE)
            ).ravel()
        }

    return map_rows(
        crops_df.filter("pixels IS NOT NULL"),
        unpack_tensor,
        ["pixels"],
        "tensor array<float>",
    )


def decode_and_resize(
    files_df: DataFrame, crop_config: CropConfig = CropConfig()
) -> DataFrame:
    """Decode and resize each image once for all epochs, adding `width`, `height` and `pixels`."""

    def resize_image(pixels):
        resized = views.make_working_copy(pixels, crop_config)
        yield {
            "width": resized.shape[2],
            "height": resized.shape[1],
            "pixels": codec.pack(resized),
        }

    return map_pixels(files_df, resize_image, "width int, height int, pixels binary")


def compute_perceptual_hashes(files_df: DataFrame) -> DataFrame:
    """Compute each image's perceptual `hash` and pixel count (`pixels`)."""

    def hash_image(pixels):
        yield {"hash": difference_hash(pixels), "pixels": pixels[0].size}

    return map_pixels(files_df, hash_image, "hash long, pixels long")


def compute_traits(
    files_df: DataFrame, crop_config: CropConfig = CropConfig()
) -> DataFrame:
    """Compute the `TRAITS` of each image's center crop."""

    def extract_traits(pixels):
        yield traits_of(views.evaluation_view(pixels, crop_config))

    return map_pixels(files_df, extract_traits, _schema_ddl("double", TRAITS))


def compute_sharpness(
    files_df: DataFrame, crop_configs: Sequence[CropConfig]
) -> DataFrame:
    """Compute center crop `sharpness` at every `image_size`, decoding each image only once."""

    def measure_sharpness(pixels):
        for crop_config in crop_configs:
            view = views.evaluation_view(pixels, crop_config)
            yield {"image_size": crop_config.side, "sharpness": sharpness_of(view)}

    return map_pixels(files_df, measure_sharpness, "image_size int, sharpness double")


def with_standard_geometry(sizes_df: DataFrame, side: int = STANDARD_SIDE) -> DataFrame:
    """Add the resized dimensions and crop offsets used to standardize each `width` and `height`."""
    scale_sql = f"({side} / least(width, height))"
    return sizes_df.selectExpr(
        "*",
        f"greatest(bigint(rint(width * {scale_sql})), {side}) AS resized_width",
        f"greatest(bigint(rint(height * {scale_sql})), {side}) AS resized_height",
    ).selectExpr(
        "*",
        f"(resized_width - {side}) DIV 2 AS crop_left",
        f"(resized_height - {side}) DIV 2 AS crop_top",
    )


def get_formats(files_df: DataFrame) -> Sequence[str]:
    """Return the image formats that a table accepts."""
    return files_df.schema["file_bytes"].metadata.get("formats", codec.DEFAULT_FORMATS)


def _opened(
    files_df: DataFrame, formats: Sequence[str], with_raster: bool
) -> DataFrame:
    """Distribute the files across cores and add the JVM decoder's result as `_opened`."""
    decoded = pictures.decode_image_file(
        files_df.sparkSession, "file_bytes", "file_path", formats, with_raster
    )
    # Without explode, the optimizer would inline the projection and decode on every field access.
    return spread(files_df, "file_path").withColumn(
        "_opened", F.explode(F.array(decoded))
    )


def _without_opened_bytes(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "file_bytes", F.when(F.isnull("_opened"), F.col("file_bytes"))
    )


def _per_channel(prefix: str, values: np.ndarray) -> dict[str, float]:
    return {
        f"{prefix}_{channel}": value
        for channel, value in zip(CHANNELS, values.tolist())
    }


def _schema_ddl(dtype: str, columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {dtype}" for name in columns)
