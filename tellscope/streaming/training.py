"""Streaming ingestion of scores, logs and predictions from a running training job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.functions.scores import cross_entropy
from tellscope.operators import history, metrics, scores
from tellscope.sources.keyed_table import KeyedTable
from tellscope.streaming.sinks import deduplicate_stream, update_table


def stream_metrics(
    raw_scores_df: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert loss, accuracy and confusion counts into `running_metrics`.

    Metrics are aggregated by experiment, phase and epoch.
    """
    keys = ["experiment", "phase", "epoch"]
    table = KeyedTable(raw_scores_df.sparkSession, f"{output}/running_metrics", keys)
    metrics_df = (
        deduplicate_stream(
            scores.usable(raw_scores_df).select(*scores.SCORE_KEY, "label", "logit")
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS image_count"),
            F.avg(cross_entropy("logit", "label")).alias("mean_loss"),
            F.expr("count_if(label = int(logit >= 0)) / count(*) AS accuracy"),
            *metrics.confusion_counts("label", "int(logit >= 0)"),
        )
    )
    table.declare(metrics_df.schema)
    update_table(metrics_df, table, table.upsert, interval)
    return table.read()


def stream_history(
    epochs_df: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert each experiment's latest attempt into `history_snapshots` and return run summaries.

    A late-arriving epoch can affect all subsequent epochs. The state therefore holds every epoch of
    each attempt, and a batch rewrites its updated attempts in full, with early-stopping metrics.
    """
    path = f"{output}/history_snapshots"
    table = KeyedTable(
        epochs_df.sparkSession, path, ["experiment"], sequence_by="revision"
    )
    run_keys = ["experiment", "attempt"]
    epoch_struct = F.struct(
        *[name for name in epochs_df.columns if name not in run_keys]
    )
    runs_df = epochs_df.groupBy(*run_keys).agg(
        F.collect_set(epoch_struct).alias("epochs")
    )

    def build_snapshots(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Order revisions by attempt first, then by batch ID.
        revision = F.expr(f"shiftleft(bigint(attempt), 32) + {batch_id}")
        history_df = history.with_patience(
            batch_df.selectExpr(*run_keys, "inline(epochs)")
        )
        return history_df.withColumn("revision", revision)

    def upsert_snapshots(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(build_snapshots(batch_df, batch_id), batch_id)

    table.declare(build_snapshots(runs_df, 0).schema)
    update_table(runs_df, table, upsert_snapshots, interval)
    return history.run_summaries(table.read(), "best_val_auc").drop("epochs_run")


def stream_predictions(
    updates_df: DataFrame,
    output: str,
    initial_df: DataFrame | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert predictions into `live_predictions`, initializing a new table from `initial_df`.

    Each experiment keeps the rows with its highest `batch_id`, regardless of arrival order.
    """
    path = f"{output}/live_predictions"
    table = KeyedTable(
        updates_df.sparkSession, path, ["experiment"], sequence_by="batch_id"
    )
    if initial_df is not None and not table.exists():
        table.overwrite(initial_df)
    table.declare(updates_df.schema)
    update_table(updates_df, table, table.upsert, interval)
    return table.read()
