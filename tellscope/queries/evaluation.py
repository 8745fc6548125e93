"""Queries for evaluating and maintaining stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from tellscope.operators import diagnostics, metrics, predictions
from tellscope.plans import results
from tellscope.runtime import new_scratch_path
from tellscope.sources.layouts import PREDICTION_BATCHES, PREDICTIONS, SOURCE_SCORES
from tellscope.sources.tables import load, resolve_table_path

# Source names, in the same order as the class probabilities in source_scores.
SCORED_SOURCES = ("gallery", "scenery", "snapshots", "stylebook")

_CLASSIFIER_KEYS = ["study_id", "dataset_version"]


def evaluation_preconditions(spark: SparkSession, folder: str) -> DataFrame:
    """Check which experiments have valid predictions for both classes."""
    return predictions.check_preconditions(load(spark, folder, PREDICTIONS))


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, exact ROC AUC, macro metrics and confusion counts for each experiment."""
    return predictions.evaluate(load(spark, folder, PREDICTIONS))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each experiment's ROC AUC to within 0.01 in a single scan."""
    return predictions.estimate_auc(load(spark, folder, PREDICTIONS))


def confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's 2x2 confusion matrix, with a common scale."""
    return predictions.confusion_matrices(load(spark, folder, PREDICTIONS))


def inversion_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare original and inverted predictions to detect systematic cross-source failures."""
    return predictions.inversion_check(load(spark, folder, PREDICTIONS))


def per_source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each cross-source experiment's results by test source."""
    return predictions.source_breakdown(load(spark, folder, PREDICTIONS))


def inference_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Select three test images per experiment and class for manual inspection."""
    return predictions.examples(load(spark, folder, PREDICTIONS))


def upsert_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predictions after upserting the pending batches, replacing whole experiments."""
    batches_path = resolve_table_path(spark, folder, PREDICTION_BATCHES)
    predictions_path = resolve_table_path(spark, folder, PREDICTIONS)
    merged = results.merge_predictions(
        spark, batches_path, new_scratch_path(spark, "merge"), predictions_path
    )
    return merged.select(*PREDICTION_BATCHES.columns)


def latest_save_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending batches, then evaluate the latest batch's experiments from their buckets."""
    batches_path = resolve_table_path(spark, folder, PREDICTION_BATCHES)
    predictions_path = resolve_table_path(spark, folder, PREDICTIONS)
    output = new_scratch_path(spark, "merge")
    batches_df = load(spark, folder, PREDICTION_BATCHES)
    results.merge_predictions(spark, batches_path, output, predictions_path)
    latest_batch_id = batches_df.selectExpr("max(batch_id)").first()[0]
    return results.evaluate_stored(
        output, batches_df.filter(batches_df["batch_id"] == latest_batch_id)
    )


def result_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test the significance of each ROC AUC against chance, and of its change after standardizing."""
    return diagnostics.compute_auc_significance(load(spark, folder, PREDICTIONS))


def threshold_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each experiment's calibration error and its accuracy at the optimal threshold."""
    return diagnostics.compute_calibration(load(spark, folder, PREDICTIONS))


def misclassified_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the misclassified images from both seen and unseen sources."""
    return diagnostics.find_misclassified(load(spark, folder, PREDICTIONS))


def evaluate_source_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, one-vs-rest ROC AUC and macro metrics for the source classifiers."""
    metrics_df = metrics.multiclass_metrics(
        _load_source_scores(spark, folder), _CLASSIFIER_KEYS
    )
    return metrics_df.withColumnRenamed("size", "test_size")


def source_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's precision, recall and F1, and what it is misclassified as."""
    report = metrics.class_report(
        _load_source_scores(spark, folder), _CLASSIFIER_KEYS, len(SCORED_SOURCES)
    )
    return report.withColumnRenamed("class", "source_dataset")


def _load_source_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = load(spark, folder, SOURCE_SCORES)
    return metrics.filter_valid_class_scores(scores, "source_dataset", SCORED_SOURCES)
