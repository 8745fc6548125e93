"""Jobs that validate or clean a hand-edited manifest or a feature table before it is used."""

from pyspark.sql import DataFrame, SparkSession

from tellscope.operators import screening, validation
from tellscope.operators.manifest import (
    normalize,
    find_duplicate_rows,
    rows_without_file,
    deduplicate_paths,
)
from tellscope.plans.dataset import Dataset, screen_and_quarantine, quarantine_path
from tellscope.sources.catalog import read_catalog
from tellscope.sources.layouts import FILE_LISTING, MANIFEST, METADATA_FEATURES
from tellscope.sources.tables import read_table, write_csv
from tellscope.study import DEFAULT_ROOT, IMAGES_PER_SOURCE


def validate_manifest(
    spark: SparkSession,
    manifest_path: str,
    catalog_path: str,
    per_source: int = IMAGES_PER_SOURCE,
    strict: bool = False,
) -> DataFrame:
    """Return the violation count for each manifest check. In strict mode, fail on any violation."""
    manifest = normalize(read_table(spark, manifest_path, MANIFEST))
    report = validation.check_manifest(
        manifest, read_catalog(spark, catalog_path), per_source
    )
    if strict:
        validation.require_passed(report, "the manifest")
    return report


def validate_features(
    spark: SparkSession, features_path: str, strict: bool = False
) -> DataFrame:
    """Report duplicate paths and invalid numeric values. In strict mode, fail if there are any."""
    report = validation.check_features(
        read_table(spark, features_path, METADATA_FEATURES)
    )
    if strict:
        validation.require_passed(report, "the feature table")
    return report


def find_missing_files(
    spark: SparkSession,
    manifest_path: str,
    listing_path: str,
    root: str = DEFAULT_ROOT,
    strict: bool = False,
) -> DataFrame:
    """Return the manifest rows whose file is missing from the listing.

    In strict mode, fail if there are any and report the first ten.
    """
    manifest = normalize(read_table(spark, manifest_path, MANIFEST))
    missing = rows_without_file(
        manifest, read_table(spark, listing_path, FILE_LISTING), root
    )
    if strict:
        validation.require_none(missing, "the manifest names files that do not exist")
    return missing


def deduplicate_manifest(
    spark: SparkSession, manifest_path: str, output: str
) -> DataFrame:
    """Write each path's first row to `deduplicated_manifest.csv`; return the rows left out."""
    manifest = normalize(read_table(spark, manifest_path, MANIFEST))
    write_csv(deduplicate_paths(manifest), f"{output}/deduplicated_manifest.csv")
    return find_duplicate_rows(manifest)


def quarantine_manifest(
    spark: SparkSession, dataset: Dataset, output: str, strict: bool = False
) -> DataFrame:
    """Write the rows fit for training to `clean_manifest.csv` and quarantine the others.

    Returns every row's status.
    """
    quarantine = quarantine_path(output, "manifest")
    screened = screen_and_quarantine(
        spark, dataset, quarantine, check_splits=True, strict=strict
    )
    valid_rows = screening.accepted_rows(screened).drop(*screening.FILE_COLUMNS)
    write_csv(valid_rows, f"{output}/clean_manifest.csv")
    return screened.select("row_index", "image_path", "status")
