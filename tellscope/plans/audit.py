"""Check that a standardized dataset is a valid control for the original.

After standardization, file size is the only metadata that can still differ between images. If it
ranks art above photos in one split and below them in another, a model may still be learning the
source.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellscope.operators import images
from tellscope.operators.manifest import unpivot_splits, normalize
from tellscope.operators.metrics import binary_metrics
from tellscope.operators.ranking import exact_medians
from tellscope.operators.screening import accepted_rows
from tellscope.operators.validation import require_none
from tellscope.plans.dataset import Dataset, screen_and_quarantine, quarantine_path
from tellscope.runtime import collect_bounded, create_literal_df, materialize
from tellscope.sources.tables import write_table
from tellscope.study import METADATA_SPLITS, SPLIT_COLUMNS, STANDARD_SIDE

log = logging.getLogger(__name__)

_GROUP_KEYS = ["split_column", "split_name"]


def audit_control(
    spark: SparkSession, original: Dataset, standardized: Dataset, output: str
) -> DataFrame:
    """Write file size statistics by class for each train and test set to `control_audit.parquet`.

    Each row has the count and median file size of both classes, and `size_auc`, the fraction of
    art-photo pairs in which the art file is larger. A split is `inverted` if its train and test
    AUCs are on opposite sides of 0.5. The job fails unless every stored image is a 256x256 RGB JPEG
    and every valid row of `original` has a standardized image with the same label, source and
    splits.
    """
    standardized_manifest = normalize(standardized.manifest(spark))
    image_files = images.with_formats(standardized.images(spark), ["jpeg"])
    shapes = materialize(
        images.read_shapes(image_files.select("file_path", "file_bytes"))
    )
    is_standard = f"readable AND width = {STANDARD_SIDE} AND height = {STANDARD_SIDE} AND channels = 3"
    require_none(
        shapes.filter(f"NOT ({is_standard})"),
        "these images are not 256x256 RGB JPEG files",
    )

    attributes = F.struct("label", "source_dataset", *SPLIT_COLUMNS)
    standardized_rows = standardized_manifest.join(
        shapes, standardized_manifest["image_path"] == shapes["file_path"]
    ).select(
        "row_index",
        attributes.alias("claimed"),
        (shapes["size_bytes"] / 1024).alias("kb"),
    )
    original_rows = accepted_rows(
        screen_and_quarantine(spark, original, quarantine_path(output, "audit"))
    )
    original_rows = original_rows.select(
        "row_index", "image_path", "label", "source_dataset", *SPLIT_COLUMNS
    )
    joined = materialize(original_rows.join(standardized_rows, "row_index", "left"))
    mismatched = joined.filter(~attributes.eqNullSafe(F.col("claimed"))).select(
        "row_index", "image_path"
    )
    require_none(
        mismatched, "these rows lack their standardized image, or differ from it"
    )

    audit = write_table(_size_by_class(joined), f"{output}/control_audit.parquet")
    inverted = audit.filter("inverted").select("split_column").distinct()
    for (split_column,) in collect_bounded(inverted, len(METADATA_SPLITS), "splits"):
        log.warning(
            "file size still flips between train and test under %s", split_column
        )
    return audit


def _size_by_class(df: DataFrame) -> DataFrame:
    split_rows = unpivot_splits(df, ["label", "kb"], METADATA_SPLITS).filter(
        "split_name != 'val'"
    )
    medians = (
        exact_medians(split_rows, [*_GROUP_KEYS, "label"], "kb")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("max(if(label = 1, median, NULL)) AS art_median_kb"),
            F.expr("max(if(label = 0, median, NULL)) AS photo_median_kb"),
        )
    )
    expected_groups = [
        (column, name) for column in METADATA_SPLITS for name in ("train", "test")
    ]
    split_window = Window.partitionBy("split_column")
    is_inverted = (F.max("auc").over(split_window) > 0.5) & (
        F.min("auc").over(split_window) < 0.5
    )
    return (
        create_literal_df(
            df.sparkSession, expected_groups, "split_column string, split_name string"
        )
        .join(
            binary_metrics(split_rows, _GROUP_KEYS, "label", "label", "kb"),
            _GROUP_KEYS,
            "left",
        )
        .join(medians, _GROUP_KEYS, "left")
        .select(
            *_GROUP_KEYS,
            F.expr("coalesce(tp, 0) AS art_images"),
            F.expr("coalesce(tn, 0) AS photo_images"),
            "art_median_kb",
            "photo_median_kb",
            F.col("auc").alias("size_auc"),
            F.coalesce(is_inverted, F.lit(False)).alias("inverted"),
        )
    )
