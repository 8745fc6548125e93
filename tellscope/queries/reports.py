"""Queries for running a study end to end and reporting on the stored results of all studies."""

from pyspark.sql import DataFrame, SparkSession

from tellscope.operators import reports
from tellscope.plans.report import write_reports
from tellscope.plans.whole_study import run_study
from tellscope.runtime import new_scratch_path
from tellscope.sources.layouts import (
    EXPERIMENT_RESULTS,
    IMAGE_FILES,
    METADATA_RESULTS,
    SOURCE_CATALOG,
)
from tellscope.sources.tables import load, resolve_table_path


def study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a study from raw files; return metadata and pixel model results by version and split."""
    input_paths = resolve_table_path(spark, data_dir, IMAGE_FILES), resolve_table_path(
        spark, data_dir, SOURCE_CATALOG
    )
    return run_study(spark, *input_paths, new_scratch_path(spark, "study"))


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and return one summary row per experiment."""
    return write_reports(spark, data_dir, new_scratch_path(spark, "report"))


def result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split sizes, metrics and confusion counts of each completed run."""
    return reports.result_table(load(spark, data_dir, EXPERIMENT_RESULTS))


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in each metric from the random split to unseen sources and artists."""
    return reports.generalization_gap(load(spark, data_dir, EXPERIMENT_RESULTS))


def original_vs_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pixel model metrics on original and standardized images."""
    return reports.original_vs_standardized(load(spark, data_dir, EXPERIMENT_RESULTS))


def metadata_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the metadata random forests across dataset versions and against their baselines."""
    return reports.compare_metadata_versions(load(spark, data_dir, METADATA_RESULTS))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most important features of each stored metadata model."""
    return reports.top_features(load(spark, data_dir, METADATA_RESULTS))
