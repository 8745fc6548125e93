"""Tests for classification metrics against known values and reference implementations."""

import random
from collections import defaultdict

import pytest

from tellscope.operators import metrics, predictions, tasks
from tellscope.queries import evaluation
from tellscope.sources.layouts import METADATA_FEATURES, PREDICTIONS
from tellscope.study import CANDIDATE_TASKS, LABEL_RANDOM
from tests.compare import assert_same_rows, pairwise_auc, collect_sorted_tuples
from tests.made_up import frame, make_valid_manifest

# Maps confusion counts (tn, fp, fn, tp) to accuracy and macro precision, recall and F1.
EXPECTED_METRICS = {
    (2825, 175, 399, 2601): (0.9043, 0.9066, 0.9043, 0.9042),
    (880, 9120, 9080, 920): (0.09, 0.09, 0.09, 0.09),
    (270, 9730, 7184, 2816): (0.1543, 0.1303, 0.1543, 0.1404),
    (2512, 488, 144, 3015): (0.8974, 0.9032, 0.8959, 0.8967),
    (2689, 311, 312, 2688): (0.8962, 0.8962, 0.8962, 0.8962),
    (4192, 5808, 1932, 8068): (0.613, 0.633, 0.613, 0.5979),
    (5066, 4934, 4906, 5094): (0.508, 0.508, 0.508, 0.508),
    (2803, 197, 420, 2739): (0.8998, 0.9013, 0.9007, 0.8998),
    (2, 0, 2, 0): (0.5, 0.25, 0.5, 0.3333),
    (1, 1, 0, 0): (0.5, 0.5, 0.25, 0.3333),
    (0, 0, 0, 3): (1.0, 1.0, 1.0, 1.0),
}

# Score distributions as SQL expressions over a uniform variable `u`, shifted upward for art.
SCORE_DISTRIBUTIONS = {
    "spread": "u",
    "tied": "floor(u * 4) / 4",
    "near_one": "1 - (1 - u) * 1e-12",
    "near_zero": "pow(u, 40) * 1e-200",
    "equal": "0.3D",
}


def test_metrics_from_confusion_counts_match_known_values(spark):
    counts_df = spark.createDataFrame(
        list(EXPECTED_METRICS), "tn long, fp long, fn long, tp long"
    )
    for row in counts_df.selectExpr(
        "*", *metrics.metrics_of_counts().values()
    ).collect():
        assert row[4:] == pytest.approx(EXPECTED_METRICS[row[:4]], abs=0.00005)


def test_auc_counts_ties_as_half_and_ignores_invalid_rows(spark):
    cases = {
        "plain": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
        "tie": [
            (0, 0.5),
            (1, 0.5),
            (0, 0.2),
            (1, 0.9),
            (2, 0.1),
            (1, float("nan")),
            (0, 1.5),
        ],
        "zeros": [(0, 0.0), (1, -0.0)],
        "one_class": [(1, 0.5)],
        "unusable": [(None, 0.5), (1, None)],
    }
    rows = [
        {"experiment": name, "y_true": label, "y_pred": 1, "y_proba_art": score}
        for name, pairs in cases.items()
        for label, score in pairs
    ]
    predictions_df = frame(spark, PREDICTIONS, rows)
    aucs = dict(
        collect_sorted_tuples(predictions.evaluate(predictions_df), "experiment", "auc")
    )
    assert aucs == {"plain": 0.75, "tie": 0.875, "zeros": 0.5, "one_class": None}
    statuses = dict(
        collect_sorted_tuples(
            predictions.check_preconditions(predictions_df), "experiment", "status"
        )
    )
    assert (statuses["one_class"], statuses["unusable"]) == ("one_class", "no_samples")


def test_exact_and_approx_auc_match_pairwise_reference(spark, as_if_large):
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in SCORE_DISTRIBUTIONS.items()
    )
    scores_df = (
        spark.range(1500, numPartitions=4)
        .selectExpr(
            "int(id % 3 = 0) AS art", "(pmod(hash(id), 997) + 300 * art) / 1300 AS u"
        )
        .selectExpr(
            "art", f"stack({len(SCORE_DISTRIBUTIONS)}, {stack_args}) AS (shape, p)"
        )
    )
    groups = defaultdict(list)
    for label, distribution, score in collect_sorted_tuples(scores_df):
        groups[distribution].append((label, score))
    expected = {
        distribution: pairwise_auc(*zip(*pairs))
        for distribution, pairs in groups.items()
    }

    exact_df = metrics.binary_metrics(scores_df, ["shape"], "art", "1", "p")
    assert dict(collect_sorted_tuples(exact_df, "shape", "auc")) == pytest.approx(
        expected, abs=1e-12
    )
    approx_df = metrics.estimate_auc(scores_df, ["shape"], "art", "p")
    estimates = dict(collect_sorted_tuples(approx_df, "shape", "auc_estimate"))
    assert estimates == pytest.approx(expected, abs=0.01)
    assert estimates["equal"] == 0.5


def test_approx_auc_on_study_data_is_within_error_bound(spark, tables):
    exact_df = evaluation.evaluate_predictions(spark, tables("sf0.1"))
    expected = collect_sorted_tuples(
        exact_df, "experiment", "fn + tp", "tn + fp", "auc"
    )
    estimates = collect_sorted_tuples(evaluation.approx_roc_auc(spark, tables("sf0.1")))
    assert estimates == [pytest.approx(row, abs=0.01) for row in expected]


def test_multiclass_auc_is_mean_of_one_vs_rest_aucs(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("abc"), [rng.randint(0, 4) / 4 for _ in "abc"]) for _ in range(90)
    ]
    invalid_rows = [
        ("z", [0.1, 0.2, 0.3]),
        ("a", None),
        ("a", [0.5]),
        ("a", [0.1, None, 0.2]),
    ]
    scores_df = spark.createDataFrame(
        [("all", *row) for row in rows + invalid_rows]
        + [("few", "a", [0.4, 0.4, 0.2])],
        "name string, source string, probabilities array<double>",
    )
    aucs = [
        pairwise_auc([label == name for label, _ in rows], [p[i] for _, p in rows])
        for i, name in enumerate("abc")
    ]
    correct_count = sum(label == "abc"[p.index(max(p))] for label, p in rows)
    valid_df = metrics.filter_valid_class_scores(scores_df, "source", "abc")
    metrics_df = metrics.multiclass_metrics(valid_df, ["name"])
    assert_same_rows(
        collect_sorted_tuples(metrics_df, "name", "size", "accuracy", "auc"),
        [("all", 90, correct_count / 90, sum(aucs) / 3), ("few", 1, 1.0, None)],
    )


@pytest.fixture
def balanced(spark):
    rows = [row | {"dataset_version": "original"} for row in make_valid_manifest()]
    return frame(spark, METADATA_FEATURES, rows)


def test_prior_baseline_breaks_ties_by_smallest_class_value(balanced):
    baseline_df = tasks.prior_baseline(tasks.class_counts(balanced))
    columns = (
        "predicted_class",
        "accuracy",
        "auc",
        "precision_macro",
        "recall_macro",
        "f1_macro",
    )
    assert_same_rows(
        collect_sorted_tuples(baseline_df, *columns),
        [("0", 0.5, 0.5, 0.25, 0.5, 1 / 3)] * 3
        + [("oils", 0.25, 0.5, 0.0625, 0.25, 0.1)],
    )


def test_source_prediction_fails_preconditions_on_cross_source_splits(balanced):
    preconditions_df = tasks.preconditions(
        tasks.class_counts(balanced, CANDIDATE_TASKS)
    )
    assert collect_sorted_tuples(
        preconditions_df.filter("NOT can_run"), "split_column", "unseen_classes"
    ) == [
        ("split_cross_a", ["pets", "prints"]),
        ("split_cross_b", ["oils", "parks"]),
    ]


def test_class_weights_compensate_for_class_imbalance(balanced):
    counts_df = tasks.class_counts(
        balanced.filter("source_dataset != 'oils'"), [LABEL_RANDOM]
    )
    assert_same_rows(
        collect_sorted_tuples(
            tasks.class_weights(counts_df),
            "class_value",
            "train_rows",
            "prior",
            "weight",
        ),
        [("0", 12, 2 / 3, 0.75), ("1", 6, 1 / 3, 1.5)],
    )
