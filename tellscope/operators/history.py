"""Training logs: early stopping, best epochs and learning curves.

Window partitions and collected arrays hold one row per epoch of a single attempt. Duplicates and
earlier attempts are unbounded in number, so they are removed first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.functions.numeric import finite_or_null
from tellscope.functions.text import translate
from tellscope.operators.joins import latest_by_key
from tellscope.study import EARLY_STOPPING_PATIENCE

# Legend labels for the main study's experiments.
CURVE_LABELS = {
    "cnn_scratch_random": "Random split",
    "cnn_scratch_cross_a": "Cross-dataset A",
    "cnn_scratch_cross_b": "Cross-dataset B",
    "cnn_scratch_artist": "Artist-disjoint",
}

_RUN_WINDOW = "PARTITION BY experiment, attempt"
_EPOCH_WINDOW = f"{_RUN_WINDOW} ORDER BY epoch"
_BEFORE_STOP_FILTER = "(stop_epoch IS NULL OR epoch <= stop_epoch)"


def get_latest_attempts(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated epochs of each experiment's latest attempt, including `columns`."""
    epochs_df = history_df.select("experiment", "attempt", "epoch", *columns)
    return latest_by_key(epochs_df, ["experiment"], "attempt").distinct()


def with_patience(
    epochs_df: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Add `best_val_auc`, `improved`, `patience` and the run's `stop_epoch`, if any.

    An epoch improves if its `val_auc` is finite and exceeds all earlier values. Patience counts the
    logged epochs since the last improvement, and the run stops when it first reaches the limit.
    """
    preceding_window = (
        f"{_EPOCH_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    stop_epoch_sql = (
        f"min(if(patience >= {patience}, epoch, NULL)) OVER ({_RUN_WINDOW})"
    )
    return (
        epochs_df.withColumn("score", finite_or_null("val_auc"))
        .selectExpr(
            "*",
            f"row_number() OVER ({_EPOCH_WINDOW}) AS step",
            f"max(score) OVER ({_EPOCH_WINDOW}) AS best_val_auc",
            f"coalesce(score > max(score) OVER ({preceding_window}), score IS NOT NULL) AS improved",
        )
        .selectExpr(
            "*", f"step - max(if(improved, step, 0)) OVER ({_EPOCH_WINDOW}) AS patience"
        )
        .selectExpr("*", f"{stop_epoch_sql} AS stop_epoch")
        .drop("score", "step")
    )


def stopping_trace(epochs_df: DataFrame) -> DataFrame:
    """Filter the output of `with_patience` to the epochs up to and including any early stop."""
    return epochs_df.filter(_BEFORE_STOP_FILTER).selectExpr(
        "experiment",
        "epoch",
        "val_auc",
        "best_val_auc",
        "improved",
        "patience",
        "epoch <=> stop_epoch AS stops",
    )


def run_summaries(epochs_df: DataFrame, *metric_columns: str) -> DataFrame:
    """Summarize each run's epoch counts, stop epoch and best epoch.

    Expects the output of `with_patience`. `metric_columns` are reported at the best epoch.
    """
    improved_epoch_sql = f"if(improved AND {_BEFORE_STOP_FILTER}, epoch, NULL)"
    return epochs_df.groupBy("experiment", "attempt").agg(
        F.expr("int(count(*)) AS epochs_logged"),
        F.expr("max(epoch) AS last_epoch"),
        F.expr(f"int(count_if({_BEFORE_STOP_FILTER})) AS epochs_run"),
        F.expr("max(stop_epoch) AS stop_epoch"),
        F.expr(f"max({improved_epoch_sql}) AS best_epoch"),
        *[
            F.expr(f"max_by({name}, {improved_epoch_sql}) AS {name}")
            for name in metric_columns
        ],
    )


def learning_curves(epochs_df: DataFrame) -> DataFrame:
    """Collect each experiment's `val_auc` and `val_loss` into arrays ordered by epoch."""
    experiment = F.col("experiment")
    points = F.expr(
        "sort_array(collect_list(struct(epoch, val_auc, val_loss))) AS points"
    )
    return (
        epochs_df.groupBy(experiment)
        .agg(points)
        .withColumn("experiment_label", translate(experiment, CURVE_LABELS, experiment))
        .selectExpr(
            "experiment",
            "experiment_label",
            "points.epoch AS epochs",
            "points.val_auc AS val_auc_curve",
            "points.val_loss AS val_loss_curve",
        )
    )
