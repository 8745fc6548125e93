"""Comparisons across the stored results of one or many studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.functions.numeric import nan_to_null
from tellscope.operators.predictions import confusion_counts
from tellscope.runtime import union_all
from tellscope.study import (
    BASELINE_MODEL,
    CONFUSION_COUNTS,
    CROSS_SPLITS,
    EXPERIMENT_PREFIXES,
    FOREST_MODEL,
    METRICS,
    ORIGINAL,
    STANDARDIZED,
    VERSIONS,
)

# Display labels for the splits, ordered from the easiest test to the hardest.
SPLIT_LABELS = {
    "split_random": "Random",
    "split_artist": "Artist-disjoint",
    "split_cross_a": "Cross-dataset A",
    "split_cross_b": "Cross-dataset B",
}


def with_version(df: DataFrame) -> DataFrame:
    """Add `dataset_version`, derived from the prefix of the `experiment` name."""
    is_standardized = F.col("experiment").startswith(EXPERIMENT_PREFIXES[STANDARDIZED])
    version = F.when(is_standardized, STANDARDIZED).otherwise(ORIGINAL)
    return df.withColumn("dataset_version", version)


def result_table(results_df: DataFrame) -> DataFrame:
    """Select the run details, split sizes, metrics and confusion counts of each result."""
    run_columns = (
        "row_index",
        "study_id",
        "experiment",
        "split_column",
        "image_size",
        "batch_size",
    )
    size_columns = ("train_size", "val_size", "test_size")
    return results_df.select(
        *run_columns, *size_columns, "best_epoch", *METRICS, *CONFUSION_COUNTS
    )


def generalization_gap(results_df: DataFrame) -> DataFrame:
    """Compute each metric's drop from the random split to unseen sources and unseen artists."""
    group_keys = ["study_id", "dataset_version"]
    metric_names = ["accuracy", "auc", "f1_macro"]

    def build_first_run_expr(split_column: str) -> str:
        return f"min_by(value, if(split_column = '{split_column}', row_index, NULL))"

    return (
        with_version(results_df)
        .unpivot(
            [*group_keys, "split_column", "row_index"], metric_names, "metric", "value"
        )
        .withColumn("value", nan_to_null("value"))
        .fillna({"row_index": 0})
        .groupBy(*group_keys, "metric")
        .agg(
            F.expr(f"{build_first_run_expr('split_random')} AS random_split"),
            F.expr(
                f"avg(if(split_column IN {CROSS_SPLITS}, value, NULL)) AS cross_dataset_mean"
            ),
            F.expr(f"{build_first_run_expr('split_artist')} AS artist_split"),
        )
        .selectExpr(
            "*",
            "random_split - cross_dataset_mean AS generalization_gap",
            "random_split - artist_split AS artist_gap",
        )
    )


def original_vs_standardized(results_df: DataFrame) -> DataFrame:
    """Compute mean accuracy and ROC AUC on both dataset versions, per study and split."""
    stack_args = ", ".join(
        f"{order}, '{label}', '{column}'"
        for order, (column, label) in enumerate(SPLIT_LABELS.items(), 1)
    )
    mean_exprs = [
        F.avg(
            F.when(
                F.expr(f"split_column = shown AND dataset_version = '{v}'"),
                nan_to_null(metric),
            )
        ).alias(f"{metric}_{v}")
        for metric in ("accuracy", "auc")
        for v in VERSIONS
    ]
    # Replicate each result across all four splits, so that splits without results still get a row.
    expanded_df = with_version(results_df).selectExpr(
        "*",
        f"stack({len(SPLIT_LABELS)}, {stack_args}) AS (split_order, split_label, shown)",
    )
    return expanded_df.groupBy("study_id", "split_order", "split_label").agg(
        *mean_exprs
    )


def compare_metadata_versions(results_df: DataFrame) -> DataFrame:
    """Compare each metadata random forest with its baseline and the forest on original images."""
    is_forest = f"model = '{FOREST_MODEL}'"
    is_baseline = f"model = '{BASELINE_MODEL}'"
    original_auc = (
        f"max(if(dataset_version = '{ORIGINAL}', auc, NULL))"
        " OVER (PARTITION BY study_id, experiment)"
    )
    group_keys = ["study_id", "experiment", "dataset_version"]
    return (
        results_df.filter(f"{is_forest} OR {is_baseline}")
        .groupBy(*group_keys)
        .agg(
            F.expr(f"bool_or({is_forest}) AS has_forest"),
            F.expr(f"max(if({is_forest}, accuracy, NULL)) AS accuracy"),
            F.expr(f"max(if({is_forest}, auc, NULL)) AS auc"),
            F.expr(f"max(if({is_baseline}, accuracy, NULL)) AS baseline_accuracy"),
        )
        .filter("has_forest")
        .selectExpr(
            *group_keys,
            "accuracy",
            "auc",
            "accuracy - baseline_accuracy AS accuracy_over_dummy",
            f"if(dataset_version = '{STANDARDIZED}', auc - {original_auc}, NULL) AS auc_change",
        )
    )


def top_features(results_df: DataFrame, top_n: int = 8) -> DataFrame:
    """Return each stored model's `top_n` features, ranked within its `importances` array."""
    model_keys = ["study_id", "dataset_version", "experiment", "model"]
    is_valid = "f -> f.feature IS NOT NULL AND nanvl(f.importance, NULL) IS NOT NULL"
    with_rank = "f -> struct(-f.importance AS rank, f.feature, f.importance)"
    sortable_features = f"transform(filter(importances, {is_valid}), {with_rank})"
    return (
        results_df.filter("importances IS NOT NULL")
        .selectExpr(
            *model_keys, f"slice(sort_array({sortable_features}), 1, {top_n}) AS best"
        )
        .dropDuplicates(model_keys)
        .selectExpr(*model_keys, "posexplode(best) AS (at, entry)")
        .selectExpr(*model_keys, "at + 1 AS place", "entry.feature", "entry.importance")
    )


def experiment_overview(
    results_df: DataFrame, history_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return one summary row for each experiment found in any of the three tables."""
    attempts_df = history_df.groupBy("experiment", "attempt").agg(
        F.expr("count(DISTINCT epoch) AS epochs"),
        F.max(nan_to_null("val_auc")).alias("best_val_auc"),
    )
    # Treat a log without attempt numbers as a single attempt.
    attempts_df = attempts_df.fillna({"attempt": 0})
    test_metrics_df = results_df.select("experiment", "accuracy", "auc")
    combined_df = (
        union_all([test_metrics_df, attempts_df, confusion_counts(predictions_df)])
        .groupBy("experiment")
        .agg(
            *[
                F.avg(nan_to_null(metric)).alias(metric)
                for metric in ("accuracy", "auc")
            ],
            F.expr("coalesce(max_by(epochs, attempt), 0) AS epochs"),
            F.expr("max_by(best_val_auc, attempt) AS best_val_auc"),
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in CONFUSION_COUNTS
            ],
        )
    )
    return with_version(combined_df).selectExpr(
        "experiment",
        "dataset_version",
        "accuracy",
        "auc",
        "epochs",
        "best_val_auc",
        "best_val_auc - auc AS val_test_gap",
        *CONFUSION_COUNTS,
    )
