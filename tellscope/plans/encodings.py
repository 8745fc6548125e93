"""Audit a collection's image encodings and check that no image is dropped due to its encoding.

Encodings vary by source. A reader that rejected palette or CMYK images would drop more from some
sources than from others, introducing the same bias that a study is meant to detect.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.imaging.traits import mean_levels
from tellscope.operators import images
from tellscope.operators.validation import require_none
from tellscope.plans.dataset import quarantine_path
from tellscope.runtime import run_concurrently
from tellscope.sources.folders import list_files, read_files
from tellscope.sources.tables import write_table

INTENSITY_COLUMNS = ("mean_red", "mean_green", "mean_blue", "top_green")


def audit_folders(
    spark: SparkSession,
    root: str,
    folders: Iterable[str],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Run `audit_encodings` on every file under `folders` in `root`, regardless of file name."""
    return audit_encodings(
        read_files(list_files(spark, root, folders), root), output, strict
    )


def audit_encodings(files: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Detect each file's encoding and compute its image statistics from its bytes alone.

    Returns each file's `encoding`, `width`, `height`, `channels` (4 with transparency, else 3) and
    mean RGB intensities (`INTENSITY_COLUMNS`), where `top_green` covers only the upper half. Files
    that are not a complete PNG or JPEG are marked `unreadable` and have null statistics. Writes
    `file_encodings.parquet` and the per-folder counts in `encodings_by_folder.parquet`. Unreadable
    files are quarantined with a reason; in strict mode, they fail the job.
    """

    def compute_intensities(pixels):
        top_green = pixels[1:2, : (pixels.shape[1] + 1) // 2]
        yield dict(
            zip(INTENSITY_COLUMNS, [*mean_levels(pixels), *mean_levels(top_green)])
        )

    inspected = images.inspect_images(
        files.select("file_path", "file_bytes"), with_raster=True
    )
    image_stats = images.map_pixels(
        inspected,
        compute_intensities,
        ", ".join(f"{name} double" for name in INTENSITY_COLUMNS),
    )
    image_stats = image_stats.selectExpr(
        "file_path",
        "coalesce(encoding, 'unreadable') AS encoding",
        "width",
        "height",
        "if(channels = 1, 3, channels) AS channels",
        *INTENSITY_COLUMNS,
        "reason",
    )
    audit = write_table(image_stats, f"{output}/file_encodings.parquet")

    unreadable = audit.filter("reason IS NOT NULL").select("file_path", "reason")
    if strict:
        require_none(unreadable, "these files cannot be read")
    folder = F.regexp_replace("file_path", r"/?[^/]*\z", "").alias("folder")
    counts = audit.groupBy(folder, "encoding").agg(F.count("*").alias("file_count"))
    writes = [
        partial(write_table, unreadable, quarantine_path(output, "encodings")),
        partial(write_table, counts, f"{output}/encodings_by_folder.parquet"),
    ]
    run_concurrently(files.sparkSession, writes)
    return audit.drop("reason")
