"""Evaluating, inspecting and merging stored test predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellscope.functions.numeric import nan_to_null
from tellscope.functions.scores import predicted_class
from tellscope.operators import metrics
from tellscope.operators.joins import latest_by_key, upsert_by_key
from tellscope.runtime import union_all
from tellscope.study import CONFUSION_COUNTS, CROSS_SPLITS, METRICS

VALID_PREDICTION_FILTER = (
    "y_true IN (0, 1) AND y_pred IN (0, 1) AND y_proba_art >= 0 AND y_proba_art <= 1"
)


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Compute each experiment's metrics and confusion counts over its valid rows."""
    metrics_df = metrics.binary_metrics(
        predictions_df.filter(VALID_PREDICTION_FILTER),
        ["experiment"],
        "y_true",
        "y_pred",
        "y_proba_art",
    )
    return metrics_df.selectExpr(
        "experiment", "size AS test_size", *METRICS, *CONFUSION_COUNTS
    )


def estimate_auc(predictions_df: DataFrame) -> DataFrame:
    """Estimate each experiment's ROC AUC to within 0.01, without ranking its rows."""
    valid_df = predictions_df.filter(VALID_PREDICTION_FILTER)
    estimates_df = metrics.estimate_auc(
        valid_df, ["experiment"], "y_true", "y_proba_art"
    )
    return estimates_df.withColumnsRenamed(
        {"positives": "art_rows", "negatives": "photo_rows"}
    )


def check_preconditions(predictions_df: DataFrame) -> DataFrame:
    """Report whether each experiment can be evaluated: `ok`, `one_class` or `no_samples`."""
    counts_df = predictions_df.groupBy("experiment").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({VALID_PREDICTION_FILTER} AND y_true = 0) AS photo_rows"),
        F.expr(f"count_if({VALID_PREDICTION_FILTER} AND y_true = 1) AS art_rows"),
    )
    return counts_df.selectExpr(
        "experiment",
        "row_count",
        "row_count - photo_rows - art_rows AS unusable_rows",
        "photo_rows",
        "art_rows",
        """CASE WHEN photo_rows + art_rows = 0 THEN 'no_samples'
                WHEN least(photo_rows, art_rows) = 0 THEN 'one_class'
                ELSE 'ok' END AS status""",
    )


def confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Count tn, fp, fn and tp for each experiment."""
    return predictions_df.groupBy("experiment").agg(
        *metrics.confusion_counts("y_true", "y_pred")
    )


def confusion_matrices(predictions_df: DataFrame) -> DataFrame:
    """Return four matrix cells per experiment, with the global maximum as a shared colour scale."""
    counts_df = confusion_counts(predictions_df)
    max_count = counts_df.selectExpr("max(greatest(tn, fp, fn, tp))").scalar()
    stack_args = (
        "'photo', 'photo', tn, 'photo', 'art', fp, 'art', 'photo', fn, 'art', 'art', tp"
    )
    return counts_df.selectExpr(
        "experiment",
        f"stack(4, {stack_args}) AS (true_class, predicted_class, image_count)",
    ).withColumn("max_count", max_count)


def inversion_check(predictions_df: DataFrame) -> DataFrame:
    """Compute cross-source metrics for both the original and the inverted predictions.

    High inverted metrics mean that a model learned a rule which is reversed in the unseen
    sources. Inverting swaps the columns of the confusion matrix, so one evaluation gives both.
    """
    inverted_exprs = metrics.metrics_of_counts(tn="fp", fp="tn", fn="tp", tp="fn") | {
        "auc": "1 - auc"
    }
    metric_names = ("accuracy", "auc", "f1_macro")
    return evaluate(_filter_cross_source(predictions_df)).selectExpr(
        "experiment",
        *[f"{name} AS original_{name}" for name in metric_names],
        *[f"{inverted_exprs[name]} AS inverted_{name}" for name in metric_names],
    )


def source_breakdown(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy and mean probability per cross-source experiment and test source."""
    return (
        _filter_cross_source(predictions_df)
        .filter("source_dataset IS NOT NULL AND class_name IS NOT NULL")
        .groupBy("experiment", "source_dataset", "class_name")
        .agg(
            F.expr("count_if(y_true = y_pred) / count(*) AS accuracy"),
            F.avg(nan_to_null("y_proba_art")).alias("mean_probability_art"),
            F.expr("count(*) AS image_count"),
        )
    )


def examples(predictions_df: DataFrame, per_class: int = 3) -> DataFrame:
    """Return predictions for the first `per_class` images by path in each experiment and class.

    Spark applies the limit within each partition first, so large experiments are reduced before
    the shuffle.
    """
    group_keys = ["experiment", "class_name"]
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("image_path")
    )
    return (
        predictions_df.filter("class_name IS NOT NULL")
        .groupBy(*group_keys, "image_path")
        .agg(F.max(nan_to_null("y_proba_art")).alias("probability_art"))
        .select(*group_keys, row_number.alias("place"), "image_path", "probability_art")
        .filter(F.col("place") <= per_class)
        .withColumn("predicted_class", predicted_class(F.col("probability_art")))
    )


def merge_prediction_batches(
    existing_df: DataFrame | None, batches_df: DataFrame, append: bool = False
) -> DataFrame:
    """Upsert each experiment's latest batch (highest `batch_id`) into `existing_df`.

    With `append`, all existing and incoming rows are kept instead.
    """
    updates_df = (
        batches_df if append else latest_by_key(batches_df, ["experiment"], "batch_id")
    )
    if existing_df is None:
        return updates_df
    return (
        union_all([existing_df, updates_df])
        if append
        else upsert_by_key(existing_df, updates_df, ["experiment"])
    )


def _filter_cross_source(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.filter(F.col("split_column").isin(*CROSS_SPLITS))
