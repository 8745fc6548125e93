"""Queries for validating, cleaning and sampling a manually edited manifest."""

from pyspark.sql import DataFrame, SparkSession

from tellscope.functions import paths
from tellscope.operators import manifest, sampling, splits, validation
from tellscope.plans import curate
from tellscope.plans.dataset import Dataset
from tellscope.runtime import materialize, new_scratch_path
from tellscope.sources.layouts import FILE_LISTING, MANIFEST, SOURCE_CATALOG
from tellscope.sources.tables import load, resolve_table_path, read_table, write_csv


def manifest_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest to CSV and read it back as a downstream job would."""
    path = f"{new_scratch_path(spark, 'handover')}/manifest.csv"
    write_csv(load(spark, data_dir, MANIFEST), path)
    return read_table(spark, path, MANIFEST)


def manifest_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest with whitespace trimmed and case normalized."""
    return manifest.normalize(load(spark, data_dir, MANIFEST))


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by source, by class, and by source within each of three split columns."""
    return manifest.summarize(manifest_normalize(spark, data_dir))


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the fourteen manifest checks."""
    input_paths = resolve_table_path(spark, data_dir, MANIFEST), resolve_table_path(
        spark, data_dir, SOURCE_CATALOG
    )
    return curate.validate_manifest(spark, *input_paths)


def duplicate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest with only the first row per path and return the dropped duplicates."""
    output_dir = new_scratch_path(spark, "deduplicate")
    return curate.deduplicate_manifest(
        spark, resolve_table_path(spark, data_dir, MANIFEST), output_dir
    )


def manifest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined rows separately; return "ok" or the first violation per row."""
    output_dir = new_scratch_path(spark, "quarantine")
    return curate.quarantine_manifest(
        spark, Dataset.in_folder(spark, data_dir), output_dir
    )


def missing_image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest rows whose file is missing from the file listing."""
    input_paths = resolve_table_path(spark, data_dir, MANIFEST), resolve_table_path(
        spark, data_dir, FILE_LISTING
    )
    return curate.find_missing_files(spark, *input_paths)


def pending_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest rows whose standardized image is not yet in the file listing."""
    listing_df = load(spark, data_dir, FILE_LISTING)
    return manifest.pending_rows(manifest_normalize(spark, data_dir), listing_df)


def split_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and label balance of train, val and test for each split column."""
    return validation.label_coverage(manifest_normalize(spark, data_dir))


def artist_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists who appear in more than one of train, val and test within a split column."""
    art_df = manifest_normalize(spark, data_dir).filter("class_name = 'art'")
    return splits.find_leaking_artists(
        art_df.withColumn("artist", paths.artist("image_path"))
    )


def capped_split_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the manifest for cheaper runs, capping each source so none dominates a split."""
    strata_columns = ("split_column", "split_name", "label", "source_dataset")
    sample_df = sampling.capped_sample(_load_deduplicated_manifest(spark, data_dir))
    return sample_df.selectExpr(
        *strata_columns, "int(draw_number)", "image_path", "available"
    )


def debug_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small balanced sample for a training smoke test."""
    strata_columns = ("split_name AS split_random", "label")
    sample_df = sampling.debug_sample(_load_deduplicated_manifest(spark, data_dir))
    return sample_df.selectExpr(
        *strata_columns, "int(draw_number)", "image_path", "source_dataset", "available"
    )


def _load_deduplicated_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(manifest.first_row_by_key(manifest_normalize(spark, data_dir)))
