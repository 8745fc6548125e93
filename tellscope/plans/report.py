"""Write all report tables of a study from its stored features, results and predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellscope.functions.numeric import round_columns
from tellscope.operators import features, history, predictions, reports
from tellscope.runtime import run_concurrently
from tellscope.sources import layouts
from tellscope.sources.tables import load, write_table
from tellscope.study import METRIC_DECIMALS


def write_reports(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Build reports from the tables in `folder`, write them to `reports/`, and return the overview.

    `folder` may be the output of a full study. A rerun overwrites the reports.
    """
    features_df = load(spark, folder, layouts.METADATA_FEATURES)
    metadata_results_df = load(spark, folder, layouts.METADATA_RESULTS)
    results_df = load(spark, folder, layouts.EXPERIMENT_RESULTS)
    history_df = load(spark, folder, layouts.EPOCH_HISTORY)
    predictions_df = load(spark, folder, layouts.PREDICTIONS)

    builders = {
        "overview": lambda: reports.experiment_overview(
            results_df, history_df, predictions_df
        ),
        "source_metadata_profile": lambda: features.source_profile(features_df),
        "inversion_check": lambda: predictions.inversion_check(predictions_df),
        "learning_curves": lambda: history.learning_curves(
            history.get_latest_attempts(history_df, "val_auc", "val_loss")
        ),
        "confusion_matrices": lambda: predictions.confusion_matrices(predictions_df),
        "per_source_breakdown": lambda: _round_metrics(
            predictions.source_breakdown(predictions_df)
        ),
        "top_features": lambda: reports.top_features(metadata_results_df),
        "metadata_version_compare": lambda: reports.compare_metadata_versions(
            metadata_results_df
        ),
        "generalization_gap": lambda: reports.generalization_gap(results_df),
        "original_vs_standardized": lambda: _round_metrics(
            reports.original_vs_standardized(results_df)
        ),
        "result_table": lambda: reports.result_table(results_df),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output}/reports/{name}.parquet")

    written = run_concurrently(
        spark, [partial(write_report, name) for name in builders]
    )
    return dict(zip(builders, written))["overview"]


def _round_metrics(report: DataFrame) -> DataFrame:
    metric_columns = [name for name, dtype in report.dtypes if dtype == "double"]
    return report.withColumns(round_columns(metric_columns, METRIC_DECIMALS))
