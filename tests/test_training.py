"""Tests for pixel classifier training, persistence and inference."""

import csv
import re
from dataclasses import replace

import numpy as np
import pytest

from tellscope.errors import UsageError
from tellscope.imaging.views import CropConfig
from tellscope.operators import images
from tellscope.operators.screening import accepted_rows, screen
from tellscope.runtime import materialize
from tellscope.sources.layouts import (
    EPOCH_HISTORY,
    EXPERIMENT_RESULTS,
    MANIFEST,
    PREDICTIONS,
)
from tellscope.study import EXPERIMENTS, Experiment, select_experiments
from tests.compare import get_query_plan, collect_sorted_tuples
from tests.made_up import write_test_table

RANDOM, CROSS_A = EXPERIMENTS[:2]


def test_selects_experiments_by_name():
    selected = select_experiments(
        "standardized", ["cnn_std_artist", "cnn_scratch_random"]
    )
    assert selected == [Experiment("standardized", "split_artist")]
    with pytest.raises(UsageError, match="matches no"):
        select_experiments("original", ["cnn_std_artist"])


@pytest.fixture(scope="module")
def rows(spark, small_study):
    inputs = (
        small_study.manifest(spark),
        small_study.images(spark),
        small_study.catalog(spark),
    )
    return materialize(accepted_rows(screen(*inputs)))


def test_computes_sharpness_for_all_sizes_in_one_decode_pass(spark, small_study):
    files_df = small_study.images(spark)
    crop_configs = [CropConfig(32, 37), CropConfig(64, 73)]
    sharpness_df = images.compute_sharpness(files_df, crop_configs).filter("readable")
    assert get_query_plan(sharpness_df).count(") MapInArrow") == 1
    expected = [
        (config.side, *row)
        for config in crop_configs
        for row in collect_sorted_tuples(
            images.compute_traits(files_df, config).filter("readable"),
            "file_path",
            "sharpness",
        )
    ]
    assert (
        collect_sorted_tuples(sharpness_df, "image_size", "file_path", "sharpness")
        == expected
    )
