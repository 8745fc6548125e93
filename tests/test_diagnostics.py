"""Tests for AUC significance, thresholds, per-image errors and pixel artefacts, with hand-computed cases."""

import logging
import math

import numpy as np
import pytest
from tellscope.operators import diagnostics
from tellscope.plans.artefacts import check_pixel_artefacts
from tellscope.plans.dataset import Dataset
from tellscope.queries.images_sql import ARTEFACTS_FROM_TRAITS
from tellscope.runtime import create_literal_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_tuples


def predictions(spark, rows):
    """Build a DataFrame from (experiment, image, label, score) rows, deriving the prediction and split."""
    scores_df = create_literal_df(
        spark, rows, "experiment string, image_path string, y_true int, p double"
    )
    split_expr = "if(contains(experiment, 'cross'), 'split_cross_b', 'split_random') AS split_column"
    return scores_df.selectExpr(
        "*", "p AS y_proba_art", "int(p >= 0.5) AS y_pred", split_expr
    )


def run(experiment, labels, scores):
    return [(experiment, f"{i}.png", *row) for i, row in enumerate(zip(labels, scores))]


def test_standard_errors_of_auc_and_auc_difference(spark):
    rows = run("cnn_scratch_x", [1, 1, 0, 0, 0], [0.9, 0.4, 0.4, 0.1, math.nan])
    rows += run("cnn_scratch_x", [0], [0.2]) + run("lonely", [1, 0, 0], [0.9, 0.1, 0.2])
    rows += run("cnn_std_x", [1, 1, 0, 0, 0], [0.1, 0.2, 0.7, 0.8, 0.9])
    # DeLong placement values are 1 and 3/4 in each class for original images, and all 0 for standardized.
    standard_error = math.sqrt(2 * (1 / 32) / 2)
    expected = [
        ("cnn_scratch_x", 4, 0.875, standard_error, "above_chance", None, None),
        ("cnn_std_x", 5, 0.0, 0.0, "inverted", -0.875, standard_error),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            diagnostics.compute_auc_significance(predictions(spark, rows))
        ),
        expected,
    )


def test_best_threshold_is_lowest_optimal_value_or_null(spark):
    rows = run("tied", [0, 1, 0, 1, 2], [0.5, 0.5, 0.2, 0.9, 0.3])
    rows += run("photos", [0, 0], [1.0, 0.9])
    expected = [
        ("tied", 4, 0.75, 0.75, 0.5, 0.1375, 0.075),
        ("photos", 2, 0.0, 1.0, None, 0.905, 0.95),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            diagnostics.compute_calibration(predictions(spark, rows))
        ),
        expected,
    )


def test_counts_misclassifications_once_per_image_and_experiment(spark):
    rows = 2 * run("b cross", [1, 0, 0], [0.1, 0.6, 0.0]) + run(
        "a", [1, 0, 0], [0.1, 0.2, 0.3]
    )
    rows += run("c", [1, 0], [0.8, 0.9]) + run("c", [1], [0.3])
    assert collect_sorted_tuples(
        diagnostics.find_misclassified(predictions(spark, rows))
    ) == [
        ("0.png", 1, 2, 2, 1, 1, 0.1, "a"),
        ("1.png", 0, 2, 1, 1, 1, 0.9, "c"),
    ]


@pytest.mark.slow
def test_artefact_check_matches_reference_sql_and_warns_on_inversions(
    spark, tables, output, caplog
):
    with caplog.at_level(logging.WARNING):
        result_df = check_pixel_artefacts(
            spark, Dataset.in_folder(spark, tables("odd")), output
        )
    assert_matches_sql(result_df.toArrow(), ARTEFACTS_FROM_TRAITS, output)
    inversions = set(
        collect_sorted_tuples(result_df.filter("inverted"), "trait", "split_column")
    )
    assert (
        result_df.count() == 24
        and len(inversions) == caplog.text.count("flips between") > 0
    )
    assert (
        spark.read.parquet(f"{output}/traits_by_source_original.parquet").count() == 4
    )
