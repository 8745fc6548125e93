"""End-to-end study pipeline, from a table of raw files to the original-versus-standardized comparison."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.models.forest import ForestSettings
from tellscope.models.recipe import Recipe
from tellscope.operators import images, listing
from tellscope.operators.reports import with_version
from tellscope.plans.bias_check import check_metadata_bias
from tellscope.plans.dataset import Dataset, quarantine_path
from tellscope.plans.prepare import manifest_path, prepare_manifest
from tellscope.plans.report import write_reports
from tellscope.plans.standardize import standardize_images
from tellscope.plans.train import train_experiments
from tellscope.runtime import materialize, run_concurrently
from tellscope.sources import files
from tellscope.sources.layouts import EXPERIMENT_RESULTS, METADATA_RESULTS
from tellscope.sources.tables import load, write_table
from tellscope.study import FOREST_MODEL, LABEL_RANDOM

log = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    images_path: str,
    catalog_path: str,
    output: str,
    *,
    per_source: int | None = None,
    recipe: Recipe = Recipe(),
    forests: ForestSettings = ForestSettings(),
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Run the full study pipeline in `output`, or resume an incomplete run.

    Each stage reads upstream outputs and writes a completion marker to `finished/`, so a rerun
    skips completed stages. Stages run in strict mode so both dataset versions contain the same
    rows. Resuming with different images, catalog or settings raises `UsageError`. Returns the
    test metrics of the metadata and pixel models, by dataset version and split.
    """
    original = Dataset(
        manifest_path(output), images_path, catalog_path, formats=formats
    )
    standardized = Dataset.standardized(output, catalog_path)
    readable_files_path = f"{output}/readable_files.parquet"
    input_fingerprint = (
        f"images {original.images_checksum(spark)}\n{original.catalog(spark).sources}"
    )
    _check_or_record_settings(
        spark,
        output,
        f"{input_fingerprint}\n{formats=}\n{per_source=}\n{recipe}\n{forests}\n",
    )

    def stage(name: str, job: Callable, *args, **kwargs) -> None:
        marker_path = f"{output}/finished/{name}"
        if not files.exists(spark, marker_path):
            job(spark, *args, output=output, **kwargs)
            files.write_bytes(spark, marker_path, b"")
            log.info("finished stage %s", name)

    def run_dataset_stages(dataset: Dataset) -> None:
        if dataset is standardized:
            stage("standardize", standardize_images, original, strict=True)
        model_stages = [
            partial(
                stage, f"pixels_{dataset.version}", train_experiments, recipe=recipe
            ),
            partial(
                stage,
                f"metadata_{dataset.version}",
                check_metadata_bias,
                settings=forests,
            ),
        ]
        run_concurrently(
            spark,
            [
                partial(model_stage, dataset, strict=True)
                for model_stage in model_stages
            ],
        )

    stage("readable_files", _list_readable_files, original, readable_files_path)
    sampling_options = {"per_source": per_source, "seed": recipe.seed}
    stage(
        "manifest",
        prepare_manifest,
        readable_files_path,
        catalog_path,
        **sampling_options,
    )
    run_concurrently(
        spark,
        [
            partial(run_dataset_stages, original),
            partial(run_dataset_stages, standardized),
        ],
    )
    stage("reports", write_reports, output)
    return _build_comparison(
        spark, output, image_count=original.manifest(spark).count()
    )


def _check_or_record_settings(spark: SparkSession, output: str, settings: str) -> None:
    """Record the run settings, or verify that they match once the manifest stage has completed.

    This prevents reusing stages that were completed with different inputs or settings.
    """
    path = f"{output}/settings.txt"
    if not files.exists(spark, f"{output}/finished/manifest"):
        files.write_bytes(spark, path, settings.encode())
    elif files.read_bytes(spark, path).decode() != settings:
        raise UsageError(
            f"{output} holds a study with other inputs or other settings; see {path}"
        )


def _list_readable_files(
    spark: SparkSession, dataset: Dataset, path: str, output: str
) -> None:
    image_files_df = listing.filter_image_entries(
        dataset.images(spark), dataset.catalog(spark), "file_bytes"
    )
    shapes_df = materialize(
        images.read_shapes(
            image_files_df.selectExpr("image_path AS file_path", "file_bytes")
        )
    )
    write_table(
        shapes_df.filter("NOT readable").select("file_path"),
        quarantine_path(output, "files"),
    )
    write_table(shapes_df.filter("readable").select("file_path", "size_bytes"), path)


def _build_comparison(spark: SparkSession, output: str, image_count: int) -> DataFrame:
    def select_metrics(results_df: DataFrame, model: str) -> DataFrame:
        return results_df.select(
            "dataset_version",
            F.lit(model).alias("model"),
            "split_column",
            F.lit(image_count).cast("bigint").alias("image_count"),
            "train_size",
            "test_size",
            "accuracy",
            "auc",
        )

    metadata_results_df = load(spark, output, METADATA_RESULTS).filter(
        (F.col("model") == FOREST_MODEL)
        & (F.col("target_name") == LABEL_RANDOM.target_name)
    )
    pixel_results_df = with_version(load(spark, output, EXPERIMENT_RESULTS))
    return select_metrics(metadata_results_df, "metadata").unionByName(
        select_metrics(pixel_results_df, "pixels")
    )
