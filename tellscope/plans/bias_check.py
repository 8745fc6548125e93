"""Test whether size, shape and file type alone predict an image's class or source.

If they do, a pixel classifier can score well without learning anything about image content.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.functions.numeric import round_columns
from tellscope.functions.text import translate
from tellscope.models import forest
from tellscope.operators import tasks, validation
from tellscope.operators.features import FEATURE_COLUMNS, with_features
from tellscope.operators.metrics import multiclass_metrics
from tellscope.operators.screening import accepted_rows
from tellscope.operators.tasks import TASK_KEY
from tellscope.plans.dataset import Dataset, screen_and_quarantine, quarantine_path
from tellscope.runtime import materialize, run_concurrently, union_all
from tellscope.sources.layouts import METADATA_FEATURES, METADATA_RESULTS, TableSchema
from tellscope.sources.tables import write_csv, write_table
from tellscope.study import (
    BASELINE_MODEL,
    FOREST_MODEL,
    METADATA_SPLITS,
    METADATA_TASKS,
    METRIC_DECIMALS,
    METRICS,
)

MANIFEST_COLUMNS = (
    "image_path",
    "label",
    "class_name",
    "source_dataset",
    *METADATA_SPLITS,
)

_OPTIONAL_COLUMNS = ("original_split", "original_style")


def extract_features(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    *,
    check_labels: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Extract features once per image and write this version's `metadata_features` partition."""
    quarantine = quarantine_path(output, f"features_{dataset.version}")
    valid_rows = accepted_rows(
        screen_and_quarantine(
            spark, dataset, quarantine, check_labels=check_labels, strict=strict
        )
    )
    optional_exprs = [
        c if c in valid_rows.columns else f"string(NULL) AS {c}"
        for c in _OPTIONAL_COLUMNS
    ]
    features = with_features(valid_rows, "image_path").selectExpr(
        *MANIFEST_COLUMNS, *optional_exprs, *FEATURE_COLUMNS
    )
    return _write_version(features, METADATA_FEATURES, dataset.version, output)


def check_metadata_bias(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    *,
    strict: bool = False,
    settings: forest.ForestSettings = forest.ForestSettings(),
    study_id: int = 0,
) -> DataFrame:
    """Evaluate a class-prior baseline and a random forest on the four metadata tasks.

    Writes this version's partitions of `metadata_features` and `metadata_results`, plus
    human-readable CSVs of the rounded results and the feature importances. Fitted forests are saved
    in `forests/` and reused on a rerun. Returns the results in full precision.
    """
    features = extract_features(
        spark, dataset, output, check_labels=True, strict=strict
    )
    counts = materialize(tasks.class_counts(features))
    _validate_training_data(features, counts)

    forests = forest.fit_forests(
        features, METADATA_TASKS, settings, f"{output}/forests"
    )
    importances = forest.importance_table(spark, forests)
    forest_metrics = multiclass_metrics(forest.test_scores(forests), TASK_KEY)
    results = _build_results(tasks.prior_baseline(counts), forest_metrics, importances)
    results = results.withColumn("study_id", F.lit(study_id).cast("bigint"))
    results = results.select(*METADATA_RESULTS.columns)
    results = _write_version(results, METADATA_RESULTS, dataset.version, output)

    rounded = results.drop("importances").withColumns(
        round_columns(METRICS, METRIC_DECIMALS)
    )
    writes = [
        partial(write_csv, rounded, f"{output}/bias_results_{dataset.version}.csv"),
        partial(
            write_csv, importances, f"{output}/feature_importance_{dataset.version}.csv"
        ),
    ]
    run_concurrently(spark, writes)
    return results


def _validate_training_data(features: DataFrame, counts: DataFrame) -> None:
    if counts.isEmpty():
        raise DataCheckError("the manifest has no usable rows")
    blocked_tasks = tasks.preconditions(counts).filter("NOT can_run").drop("can_run")
    checks = [
        partial(
            validation.require_passed,
            validation.check_features(features),
            "feature table",
        ),
        partial(
            validation.require_none,
            blocked_tasks,
            "these metadata tasks cannot be fitted",
        ),
    ]
    run_concurrently(features.sparkSession, checks)


def _build_results(
    baseline: DataFrame, forest_metrics: DataFrame, importances: DataFrame
) -> DataFrame:
    importances_by_task = importances.groupBy(*TASK_KEY).agg(
        F.expr("sort_array(collect_list(struct(feature, importance))) AS importances")
    )
    forest_results = (
        baseline.select(
            *TASK_KEY, "train_size", "test_size", F.lit(FOREST_MODEL).alias("model")
        )
        .join(forest_metrics, TASK_KEY)
        .join(importances_by_task, TASK_KEY)
    )
    baseline_results = baseline.withColumns(
        {
            "model": F.lit(BASELINE_MODEL),
            "auc": F.expr("if(untested_classes = 0, auc, NULL)"),
        }
    )
    task_names = {
        f"{task.target_name} {task.split_column}": task.name for task in METADATA_TASKS
    }
    lookup_key = F.concat_ws(" ", "target_name", "split_column")
    return union_all([baseline_results, forest_results]).withColumn(
        "experiment", translate(lookup_key, task_names)
    )


def _write_version(
    df: DataFrame, schema: TableSchema, version: str, output: str
) -> DataFrame:
    """Write to the version's own partition directory so the two runs don't overwrite each other."""
    path = f"{schema.path(output)}/dataset_version={version}"
    written = write_table(df.drop("dataset_version"), path)
    return written.withColumn("dataset_version", F.lit(version))
