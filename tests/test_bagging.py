"""Tests for training large random forests from row counts aggregated by feature bins and class."""

import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tellscope.models import bagging, forest, groves
from tellscope.runtime import materialize
from tellscope.study import LABEL_RANDOM, NUMERIC_FEATURES
from tests.compare import collect_sorted_tuples

SIX_TREE_SETTINGS = forest.ForestSettings(trees=6)


@pytest.fixture(scope="module")
def many_rows(spark):
    """Return 27,000 training and 3,000 test rows. Art images are wider, and file size is noise."""
    overrides = {
        "image_path": "string(id)",
        "dataset_version": "'v'",
        "file_extension": "'png'",
        "split_random": "if(id % 10 = 0, 'test', 'train')",
        "label": "int(id % 3 = 0)",
        "width": "100 + 50 * int(id % 3 = 0) + id % 7",
        "height": "100 + pmod(hash(id, 1), 40)",
        "file_size_kb": "pmod(hash(id), 9000) / 7",
    }
    columns = dict.fromkeys(NUMERIC_FEATURES, "1") | overrides
    return materialize(
        spark.range(30_000).selectExpr(*(f"{v} AS {k}" for k, v in columns.items()))
    )


def make_training_df(spark, features, target):
    return spark.createDataFrame(
        pa.table({"features": list(features), "target": np.int32(target)})
    )


@pytest.mark.slow
def test_large_forest_trains_all_trees_without_a_job_per_level(spark, many_rows):
    spark.sparkContext.setJobGroup("large forest", "")
    try:
        (fitted,) = forest.fit_forests(many_rows, [LABEL_RANDOM], vote=False)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("large forest"))
        <= 25
    )
    models = [subforest.load(spark) for subforest in fitted.groves]
    assert sum(model.getNumTrees for model in models) == 200
    assert {(model.getMaxDepth(), model.getMaxBins()) for model in models} == {
        (30, 256)
    }
    for subforest, model in zip(fitted.groves, models):
        assert subforest.nodes == model.totalNumNodes
        assert subforest.importances == pytest.approx(
            model.featureImportances.toArray()
        )
    assert fitted.importances()[0] == ("width", pytest.approx(1, abs=0.01))


@pytest.mark.slow
def test_large_forest_of_small_trees_scores_test_set_in_one_pass(many_rows):
    (fitted,) = forest.fit_forests(many_rows, [LABEL_RANDOM])
    assert [subforest.trees for subforest in fitted.groves] == [200] and len(
        fitted.test_votes
    ) == 1
    predictions = collect_sorted_tuples(
        forest.test_scores([fitted]), "truth", "probabilities[1] > 0.5"
    )
    assert predictions == [("0", False)] * 2000 + [("1", True)] * 1000


def test_smallest_default_study_forest_trains_in_one_job(many_rows, monkeypatch):
    monkeypatch.setattr(groves.Estimator, "fit", None)
    subset_df = many_rows.filter("int(image_path) < 17778")
    (fitted,) = forest.fit_forests(
        subset_df, [LABEL_RANDOM], SIX_TREE_SETTINGS, vote=False
    )
    assert (fitted.tree_rows, [subforest.trees for subforest in fitted.groves]) == (
        16_000,
        [6],
    )


def test_tree_splitting_and_pruning_match_spark_ml(spark):
    # With only two features, every node considers both, and here each row is sampled exactly once.
    rng = np.random.default_rng(0)
    class_weights = np.array([0.7, 1.3, 2.9])
    features = rng.integers(0, 30, (6000, 2)).astype(float)
    target = ((features @ [1, 0.6] + rng.normal(0, 9, len(features))) // 16).clip(0, 2)
    train_df = make_training_df(spark, features, target)
    thresholds = bagging.find_thresholds(train_df, len(features), class_weights, 256)
    bins, classes, counts = zip(*bagging.count_cells(train_df, thresholds).collect())
    sample = 0, b"".join(bins), np.int32(classes).tobytes(), np.int32(counts).tobytes()
    samples_df = spark.createDataFrame([sample], bagging._SAMPLES_SCHEMA)
    nodes = bagging.grow_trees(samples_df, 1, thresholds, class_weights, 5, 0)
    params = {"numTrees": 1, "maxDepth": 5, "maxBins": 256}
    model_path = forest.new_scratch_path(spark, "grove")
    actual_model = groves.Grove.save_nodes(
        model_path, nodes, 0, [0, 0], 3, params
    ).load(spark)

    ml_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("target").alias("label"),
        F.lit(class_weights.tolist())[F.col("target")].alias("weight"),
    )
    reference_model = groves.Estimator(
        **params, weightCol="weight", bootstrap=False
    ).fit(ml_df)
    assert actual_model.totalNumNodes > 20
    assert (
        actual_model.toDebugString.splitlines()[1:]
        == reference_model.toDebugString.splitlines()[1:]
    )
    np.testing.assert_allclose(
        *(
            model.featureImportances.toArray()
            for model in (actual_model, reference_model)
        )
    )
    probabilities = [
        [row.probability for row in m.transform(ml_df).collect()]
        for m in (actual_model, reference_model)
    ]
    np.testing.assert_allclose(*probabilities, atol=1e-9)


def test_bins_have_equal_weight_and_rare_value_gets_separate_bin(spark, monkeypatch):
    monkeypatch.setattr(bagging, "_ROWS_PER_SUMMARY", 2000)
    row_ids = np.arange(8000.0)
    class_weights = np.array([2 / 3, 2])
    features = np.stack([1e9 + row_ids**2, row_ids == 17, np.ones(8000)], axis=1)
    train_df = make_training_df(spark, features, row_ids < 2000)
    continuous_thresholds, rare_thresholds, constant_thresholds = (
        bagging.find_thresholds(train_df, 8000, class_weights, 8)
    )
    bin_weights = np.bincount(
        continuous_thresholds.searchsorted(features[:, 0]),
        class_weights[np.int32(row_ids < 2000)],
    )
    assert bin_weights == pytest.approx([1000] * 8, rel=1 / 16)
    assert (rare_thresholds.tolist(), constant_thresholds.tolist()) == ([0.5], [])


@pytest.mark.parametrize("tree_rows", [1000, 250])
def test_cell_sampling_matches_row_level_poisson_bootstrap(spark, tree_rows):
    rows = [(b"a", 0, 900), (b"b", 1, 100)]
    cells_df = spark.createDataFrame(rows, "bins binary, target int, count long")
    samples = bagging.draw_samples(cells_df, 1000, tree_rows, range(2000), 42).collect()
    sample_counts = np.array([np.frombuffer(row.draws, np.int32) for row in samples])
    expected = [0.9 * tree_rows, 0.1 * tree_rows]
    assert sample_counts.mean(axis=0) == pytest.approx(expected, rel=0.02)
    assert sample_counts.var(axis=0) == pytest.approx(expected, rel=0.15)


@pytest.mark.slow
def test_resume_after_repartition_trains_missing_trees_deterministically(
    many_rows, output, monkeypatch
):
    def fit_and_score(df, checkpoint_dir):
        (fitted,) = forest.fit_forests(
            df, [LABEL_RANDOM], SIX_TREE_SETTINGS, checkpoint_dir
        )
        return fitted.importances(), collect_sorted_tuples(forest.test_scores([fitted]))

    def draw_samples_spy(cells, total, tree_rows, trees, seed):
        sampled_tree_ids.append(list(trees))
        return original_draw_samples(cells, total, tree_rows, trees, seed)

    sampled_tree_ids = []
    original_draw_samples = bagging.draw_samples
    monkeypatch.setattr(bagging, "draw_samples", draw_samples_spy)
    monkeypatch.setattr(bagging, "_ROWS_PER_BLOCK", 5000)
    monkeypatch.setattr(forest, "_BAGGED_GROVE_TREES", 4)
    noisy_df = many_rows.withColumn("width", F.col("width") % 9)
    expected = fit_and_score(noisy_df, output)
    # Copy the output, simulating an interruption just before the second subforest's metadata is written.
    interrupted_dir = shutil.copytree(
        output,
        f"{output}-stopped",
        ignore=lambda path, _: ["00000001.json"] * path.endswith("0004"),
    )
    assert fit_and_score(noisy_df.repartition(7), interrupted_dir) == expected
    assert sampled_tree_ids == [[0, 1, 2, 3, 4, 5], [4, 5]]


def test_large_single_class_forest_has_only_root_nodes(many_rows):
    constant_df = many_rows.withColumns(
        dict.fromkeys(["label", *NUMERIC_FEATURES], F.lit(1))
    )
    (fitted,) = forest.fit_forests(constant_df, [LABEL_RANDOM], SIX_TREE_SETTINGS)
    assert sum(subforest.nodes for subforest in fitted.groves) == 6
    assert not any(importance for _, importance in fitted.importances())
    assert (
        collect_sorted_tuples(forest.test_scores([fitted]), "probabilities")
        == [([1.0],)] * 3000
    )
