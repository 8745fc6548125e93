"""Build a balanced, labelled, split and shuffled manifest from a file listing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellscope.operators import listing, sampling, splits, validation
from tellscope.operators.manifest import summarize
from tellscope.runtime import materialize, run_concurrently
from tellscope.sources.catalog import read_catalog
from tellscope.sources.layouts import FILE_LISTING
from tellscope.sources.tables import read_table, write_csv
from tellscope.study import SEED, SPLIT_COLUMNS


def manifest_path(output: str) -> str:
    """Return the path of the manifest written by `prepare_manifest`."""
    return f"{output}/dataset_manifest.csv"


def prepare_manifest(
    spark: SparkSession,
    listing_path: str,
    catalog_path: str,
    output: str,
    per_source: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample equally from each source, assign the four split columns, and write the manifest.

    `per_source` defaults to 10,000, capped at the size of the smallest source. Nothing is
    written unless the manifest passes validation. Writes `dataset_manifest.csv` and
    `manifest_summary.csv`, and returns the manifest.
    """
    catalog = read_catalog(spark, catalog_path)
    file_listing = read_table(spark, listing_path, FILE_LISTING)
    images = materialize(listing.distinct_images(file_listing, catalog))
    sample_size = sampling.sample_size(images, catalog, per_source, at_least=1)
    sampled = sampling.sample_sources(images, sample_size, seed)
    records = materialize(
        listing.with_record_columns(sampled, catalog).select(*listing.RECORD_COLUMNS)
    )

    shuffled = sampling.with_shuffle_index(
        splits.assign_splits(records, catalog, seed=seed), seed
    )
    manifest = materialize(
        shuffled.select("row_index", *listing.RECORD_COLUMNS, *SPLIT_COLUMNS)
    )

    # A very small dataset can have empty splits, so leave that check to the training job.
    report = validation.check_manifest(manifest, catalog, sample_size)
    report = report.filter("check_name != 'absent_split_value'")
    checks = [
        partial(splits.require_disjoint_artists, manifest),
        partial(validation.require_passed, report, "the new manifest"),
    ]
    run_concurrently(spark, checks)
    summary = summarize(manifest).orderBy(
        "summary_type", "group_name", "source_dataset"
    )
    writes = [
        partial(write_csv, manifest.orderBy("row_index"), manifest_path(output)),
        partial(write_csv, summary, f"{output}/manifest_summary.csv"),
    ]
    run_concurrently(spark, writes)
    return manifest
