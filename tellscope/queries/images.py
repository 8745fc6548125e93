"""Queries for reading, standardizing and preprocessing image files."""

from pyspark.sql import DataFrame, SparkSession

from tellscope.operators import images
from tellscope.plans import artefacts, audit, near_copies, preprocess, standardize
from tellscope.plans.dataset import Dataset
from tellscope.runtime import new_scratch_path
from tellscope.sources.layouts import IMAGE_FILES, METADATA_FEATURES
from tellscope.sources.tables import load, resolve_table_path
from tellscope.study import ORIGINAL


def image_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the width, height and channel count of each file, flagging unreadable files."""
    return images.read_shapes(
        load(spark, data_dir, IMAGE_FILES).select("file_path", "file_bytes")
    )


def resize_crop_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's resize and crop geometry for standardization from its dimensions."""
    features_df = load(spark, data_dir, METADATA_FEATURES)
    sizes_df = features_df.filter(
        f"dataset_version = '{ORIGINAL}' AND width > 0 AND height > 0"
    )
    return images.with_standard_geometry(
        sizes_df.select("image_path", "width", "height").distinct()
    )


def standardize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write manifest images as 256x256 RGB; return target paths, statuses and mean intensities."""
    output_dir = new_scratch_path(spark, "standardize")
    return standardize.standardize_images(
        spark, Dataset.in_folder(spark, data_dir), output_dir
    )


def jpeg_control_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether file size still separates art from photos after uniform JPEG encoding."""
    original = Dataset.in_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "audit")
    control = standardize.standardized_copy(spark, original, output_dir)
    return audit.audit_control(spark, original, control, output_dir)


def eval_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model inputs for validation, test and inference; return geometry and intensities."""
    files_path = resolve_table_path(spark, data_dir, IMAGE_FILES)
    output_dir = new_scratch_path(spark, "preprocess")
    return preprocess.preprocess_images(spark, files_path, output_dir).drop("pixels")


def train_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write augmented model inputs for two epochs; return the sampled augmentation parameters."""
    files_path = resolve_table_path(spark, data_dir, IMAGE_FILES)
    output_dir = new_scratch_path(spark, "augment")
    return preprocess.augment_images(spark, files_path, output_dir, (1, 2)).drop(
        "pixels"
    )


def near_duplicate_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each manifest image's near-duplicates and the splits in which they cause leakage.

    A split leaks when the image is held out and a near-duplicate is in the training set.
    """
    dataset = Dataset.in_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "near-copies")
    return near_copies.find_leakage(spark, dataset, output_dir)


def pixel_artefact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which pixel statistics separate art from photos and which invert across sources."""
    dataset = Dataset.in_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "artefacts")
    return artefacts.check_pixel_artefacts(spark, dataset, output_dir)
