"""Detect pixel-level artefacts that remain after image size and format are standardized.

Scanned art and camera photos differ in brightness, contrast, colour and sharpness, as do sources
within a class. A trait that ranks art above photos in the training set and below them in the test
set leads a model to predictions that are worse than chance.
"""

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellscope.imaging.traits import TRAITS
from tellscope.operators import images
from tellscope.operators.manifest import unpivot_splits
from tellscope.operators.metrics import binary_metrics
from tellscope.operators.screening import accepted_rows
from tellscope.plans.dataset import Dataset, screen_and_quarantine, quarantine_path
from tellscope.runtime import collect_bounded, create_literal_df
from tellscope.sources.tables import write_table
from tellscope.study import METADATA_SPLITS

log = logging.getLogger(__name__)

_GROUP_KEYS = ["trait", "split_column", "split_name"]


def check_pixel_artefacts(
    spark: SparkSession, dataset: Dataset, output_dir: str, strict: bool = False
) -> DataFrame:
    """Measure how well the evaluation crop's `TRAITS` separate the classes in train and test.

    For each trait and set, reports both classes' counts and means, and `auc`, the fraction of
    art-photo pairs in which art has the higher value. A trait is `inverted` for a split if its
    train and test AUC lie on opposite sides of 0.5. Writes this report as `pixel_artefacts`,
    per-image traits as `pixel_traits` and their means as `traits_by_source`, each suffixed with
    the dataset version.
    """

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{output_dir}/{name}_{dataset.version}.parquet")

    quarantine = quarantine_path(output_dir, f"pixel_traits_{dataset.version}")
    valid_df = accepted_rows(
        screen_and_quarantine(spark, dataset, quarantine, strict=strict)
    )
    valid_df = valid_df.select(
        "file_path", "image_path", "label", "source_dataset", *METADATA_SPLITS
    )
    files_df = images.prefilter_files(
        dataset.images(spark).select("file_path", "file_bytes"), valid_df
    )
    traits_df = valid_df.hint("merge").join(
        images.compute_traits(files_df), "file_path"
    )
    traits_df = write_output(traits_df.drop("file_path", "readable"), "pixel_traits")
    agg_exprs = [
        F.count("*").alias("images"),
        *(F.avg(trait).alias(trait) for trait in TRAITS),
    ]
    write_output(
        traits_df.groupBy("source_dataset").agg(*agg_exprs), "traits_by_source"
    )

    report_df = write_output(traits_by_class(traits_df), "pixel_artefacts")
    inverted_df = report_df.filter("inverted AND split_name = 'test'").select(
        "trait", "split_column"
    )
    for row in collect_bounded(
        inverted_df, len(TRAITS) * len(METADATA_SPLITS), "inverted traits"
    ):
        log.warning("%s flips between train and test under %s", *row)
    return report_df


def traits_by_class(traits_df: DataFrame) -> DataFrame:
    """Build the `check_pixel_artefacts` report from per-image labels, splits and traits."""
    splits_df = unpivot_splits(traits_df, ["label", *TRAITS], METADATA_SPLITS).filter(
        "split_name != 'val'"
    )
    values_df = splits_df.unpivot(
        ["label", *_GROUP_KEYS[1:]], list(TRAITS), "trait", "value"
    )
    masked_values = {
        "art": F.expr("value * label"),
        "photo": F.expr("value * (1 - label)"),
    }
    expected_keys = list(product(TRAITS, METADATA_SPLITS, ("train", "test")))
    trait_window = Window.partitionBy("trait", "split_column")
    is_inverted = (F.max("auc").over(trait_window) > 0.5) & (
        F.min("auc").over(trait_window) < 0.5
    )
    return (
        create_literal_df(
            traits_df.sparkSession,
            expected_keys,
            ", ".join(f"{name} string" for name in _GROUP_KEYS),
        )
        .join(
            binary_metrics(
                values_df, _GROUP_KEYS, "label", "label", "value", **masked_values
            ),
            _GROUP_KEYS,
            "left",
        )
        .select(
            *_GROUP_KEYS,
            F.expr("coalesce(tp, 0) AS art_images"),
            F.expr("coalesce(tn, 0) AS photo_images"),
            F.expr("try_divide(art * size, tp) AS art_mean"),
            F.expr("try_divide(photo * size, tn) AS photo_mean"),
            "auc",
            F.coalesce(is_inverted, F.lit(False)).alias("inverted"),
        )
    )
