"""Tests for early stopping, result merging and report output."""

import pytest

from tellscope.operators import history, reports
from tellscope.sources import layouts
from tests.compare import collect_sorted_tuples
from tests.made_up import frame, make_manifest_row, write_test_table

NAN, INFINITY = float("nan"), float("inf")

# Each case pairs per-epoch validation ROC AUCs with the expected (best_epoch, stop_epoch, epochs_run).
RUNS = [
    ([0.9815, 0.9959, 0.9978, 0.9935, 0.999, 0.9983, 0.9992, 0.999], (7, None, 8)),
    ([0.9857, 0.9923, 0.995, 0.9954, 0.9878, 0.995, 0.9968, 0.9974], (8, None, 8)),
    ([0.9097, 0.8839, 0.9336, 0.9463, 0.9665, 0.955, 0.9523, 0.9714], (8, None, 8)),
    ([0.5, 0.6, 0.6, 0.55, 0.59, 0.9], (2, 5, 5)),
    ([0.5, 0.4, 0.51, 0.5, 0.5, 0.52], (6, None, 6)),
    ([None, NAN, INFINITY, 0.9], (None, 3, 3)),
    ([NAN, 0.1, INFINITY, 0.2], (4, None, 4)),
]

TABLES = (layouts.EXPERIMENT_RESULTS, layouts.EPOCH_HISTORY, layouts.PREDICTIONS)


def test_early_stopping_uses_latest_attempt(spark):
    rows = [
        {"experiment": str(run_id), "attempt": attempt, "epoch": epoch, "val_auc": auc}
        for run_id, (scores, _) in enumerate(RUNS)
        for epoch, score in enumerate(scores, 1)
        for attempt, auc in [(1, 1.0), (2, score), (2, score)]
    ]
    epochs_df = history.get_latest_attempts(
        frame(spark, layouts.EPOCH_HISTORY, rows), "val_auc"
    )
    summaries_df = history.run_summaries(history.with_patience(epochs_df))
    actual = collect_sorted_tuples(
        summaries_df, "experiment", "best_epoch", "stop_epoch", "epochs_run"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in RUNS]


def test_generalization_gap_is_random_split_minus_cross_split_mean(spark):
    split_metrics = [
        ("random", 0.9043, 0.9706),
        ("cross_a", 0.09, 0.0338),
        ("cross_b", 0.1543, 0.0551),
    ]
    rows = [
        {
            "row_index": i,
            "split_column": f"split_{split}",
            "accuracy": accuracy,
            "auc": auc,
        }
        for i, (split, accuracy, auc) in enumerate(
            [*split_metrics, ("random", 0.1, 0.1)]
        )
    ]
    gaps_df = reports.generalization_gap(frame(spark, layouts.EXPERIMENT_RESULTS, rows))
    expected = {"accuracy": 0.78215, "auc": 0.92615, "f1_macro": None}
    assert dict(
        collect_sorted_tuples(gaps_df, "metric", "generalization_gap")
    ) == pytest.approx(expected)


@pytest.fixture
def scored_run(spark, tmp_path):
    """Write three experiments: `done` is complete, `short` lacks validation and `stopped` lacks test scores."""
    logits_by_evaluation = {
        ("done", "val", 1): (1.0, -1.0, 0.5),
        ("done", "val", 2): (-1.0, 1.0, 2.0),
        ("done", "val", 3): (-2.0, 2.0, 3.0),
        ("done", "test", 0): (0.0, -1.0, 3.0),
        ("short", "test", 0): (-1.0, NAN, INFINITY),
        ("stopped", "val", 1): (0.0, 0.0, 0.0),
    }
    score_rows = [
        dict(
            zip(
                layouts.MODEL_SCORES.columns,
                (experiment, "split_random", phase, epoch, *image_fields),
            )
        )
        for (experiment, phase, epoch), logits in logits_by_evaluation.items()
        for image_fields in zip(["p.png", "a.png", "b.png"], [0, 1, 1], logits)
    ]
    existing_history = [
        {"experiment": experiment, "epoch": 1}
        for experiment in ("short", "stopped", "stopped")
    ]
    write_test_table(tmp_path, layouts.EPOCH_HISTORY, existing_history)
    write_test_table(tmp_path, layouts.EXPERIMENT_RESULTS, [])
    manifest_path = write_test_table(
        tmp_path, layouts.MANIFEST, [make_manifest_row(0, "/srv/study/a.png")]
    )
    return (
        write_test_table(tmp_path, layouts.MODEL_SCORES, score_rows * 2),
        manifest_path,
    )
