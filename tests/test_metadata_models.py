"""Tests for feature matrices, random forest training and scoring, and the bias check."""

import gc
import math
import shutil
import threading
import time
import weakref
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError, MissingInputError
from tellscope.models import forest, groves
from tellscope.plans.bias_check import check_metadata_bias
from tellscope.plans.dataset import Dataset
from tellscope.queries import metadata
from tellscope.sources.layouts import MANIFEST, METADATA_FEATURES
from tellscope.sources.tables import load
from tellscope.study import LABEL_RANDOM, NUMERIC_FEATURES
from tests.compare import pairwise_auc, collect_dicts, collect_sorted_tuples
from tests.made_up import frame, make_valid_manifest, write_test_table

SMALL_FOREST_SETTINGS = forest.ForestSettings(trees=10)


@pytest.fixture
def wide_art(spark):
    """Return features where art is wider, file size is noise and other numeric features are constant."""
    defaults = {"dataset_version": "v", "file_extension": "png"}
    defaults |= dict.fromkeys(NUMERIC_FEATURES, 1)
    rows = [
        row
        | defaults
        | {"width": 100 + 50 * row["label"] + i % 7, "file_size_kb": i % 5}
        for i, row in enumerate(make_valid_manifest(24))
    ]
    rows[3]["file_extension"], rows[7]["file_extension"] = "only.in test", None
    return frame(spark, METADATA_FEATURES, rows)


def test_feature_matrix_stores_feature_names_in_schema_metadata(spark, tables):
    matrix_df = metadata.metadata_feature_matrix(spark, tables("sf0.01"))
    feature_names = matrix_df.schema["features"].metadata["feature_names"]
    assert feature_names["standardized"] == [*NUMERIC_FEATURES, "file_extension_jpg"]
    lengths = set(collect_sorted_tuples(matrix_df, "dataset_version", "size(features)"))
    assert lengths == {
        (version, len(features)) for version, features in feature_names.items()
    }


def test_approx_medians_are_within_one_percent_rank_error(spark, tables):
    groups = defaultdict(list)
    for row in collect_dicts(load(spark, tables("sf0.1"), METADATA_FEATURES)):
        groups[row["dataset_version"], row["source_dataset"], row["class_name"]].append(
            row
        )
    for profile in metadata.approx_source_profile(spark, tables("sf0.1")).collect():
        rows = groups.pop(profile[:3])
        assert profile.row_count == len(rows)
        for name in ("width", "height", "aspect_ratio", "file_size_kb", "megapixels"):
            values = [
                r[name] for r in rows if r[name] is not None and math.isfinite(r[name])
            ]
            median = profile[f"median_{name}"]
            tail_counts = sum(v <= median for v in values), sum(
                v >= median for v in values
            )
            assert min(tail_counts) >= 0.49 * len(values)
    assert all(None in group_key for group_key in groups)


def test_forest_ranks_predictive_feature_first_and_ignores_constants(wide_art):
    (fitted,) = forest.fit_forests(wide_art, [LABEL_RANDOM], SMALL_FOREST_SETTINGS)
    importances = fitted.importances()
    assert len(importances) == 12 and importances[0][0] == "width"
    assert sum(importance for _, importance in importances) == pytest.approx(1)
    assert {name for name, importance in importances if importance} <= {
        "width",
        "file_size_kb",
    }


def test_default_forest_hyperparameters(wide_art):
    (fitted,) = forest.fit_forests(wide_art, [LABEL_RANDOM])
    models = [subforest.load(wide_art.sparkSession) for subforest in fitted.groves]
    assert sum(model.getNumTrees for model in models) == 200
    assert {(model.getMaxDepth(), model.getMaxBins()) for model in models} == {
        (30, 256)
    }
    assert len({model.getSeed() for model in models}) == len(models)


@pytest.mark.slow
def test_models_are_released_and_restart_fits_only_missing_subforests(
    wide_art, output, monkeypatch
):
    def fit_and_score(df, output_dir=output):
        model_refs.clear()
        forests = forest.fit_forests(
            df, [LABEL_RANDOM], SMALL_FOREST_SETTINGS, output_dir
        )
        gc.collect()
        assert not any(ref() for ref in model_refs)
        return len(model_refs), collect_sorted_tuples(forest.test_scores(forests))

    def fit_spy(estimator, examples):
        model = original_fit(estimator, examples)
        model_refs.append(weakref.ref(model))
        return model

    model_refs = []
    original_fit = groves.Estimator.fit
    monkeypatch.setattr(groves.Estimator, "fit", fit_spy)
    monkeypatch.setattr(forest, "_GROVE_TREES", 5)
    fit_count, initial_scores = fit_and_score(wide_art)
    # Simulate a run interrupted just before the second subforest's metadata is written.
    interrupted_dir = shutil.copytree(
        output,
        f"{output}-stopped",
        ignore=lambda directory, _: ["00000001.json"] * directory.endswith("0005"),
    )
    assert fit_count == 2 and fit_and_score(wide_art, interrupted_dir) == (
        1,
        initial_scores,
    )
    assert fit_and_score(wide_art.withColumn("width", wide_art.width + 1))[0] == 2


def test_large_input_reduces_subforest_size_and_concurrency(
    spark, wide_art, monkeypatch
):
    monkeypatch.setattr(forest, "_GROVE_TREE_ROWS", 50)
    settings = forest.ForestSettings(trees=3, max_tree_rows=20)
    (fitted,) = forest.fit_forests(wide_art, [LABEL_RANDOM], settings, vote=False)
    assert [subforest.trees for subforest in fitted.groves] == [2, 1]
    assert fitted.groves[0].load(spark).getSubsamplingRate() < 0.5
    thread_ids = groves.run_tree_jobs(
        spark, [lambda: time.sleep(0.02) or threading.get_ident()] * 4, 10**9
    )
    assert len(set(thread_ids)) == 1


def test_version_without_training_rows_raises_with_version_name(wide_art):
    test_only_df = wide_art.filter("split_random = 'test'").withColumn(
        "dataset_version", F.lit("late")
    )
    with pytest.raises(DataCheckError, match="version late has no training rows"):
        forest.fit_forests(
            wide_art.union(test_only_df), [LABEL_RANDOM], SMALL_FOREST_SETTINGS
        )


def test_scores_are_independent_of_partitioning_and_test_labels(wide_art):
    def fit_and_score(df):
        forests = forest.fit_forests(df, [LABEL_RANDOM], SMALL_FOREST_SETTINGS)
        return collect_sorted_tuples(
            forest.test_scores(forests), "image_path", "probabilities"
        )

    noisy_df = wide_art.withColumn("width", wide_art.width % 9)
    flipped_df = noisy_df.withColumn(
        "label", F.expr("if(split_random = 'test', 1 - label, label)")
    )
    assert fit_and_score(noisy_df) == fit_and_score(flipped_df.repartition(7))


def test_fit_accepts_single_class_but_rejects_empty_training_set(wide_art):
    single_class_df = wide_art.filter("width = 150 AND file_size_kb = 0")
    (fitted,) = forest.fit_forests(
        single_class_df, [LABEL_RANDOM], SMALL_FOREST_SETTINGS
    )
    assert (
        collect_sorted_tuples(fitted.score_test_rows(wide_art), "probabilities")
        == [([1.0],)] * 24
    )
    with pytest.raises(DataCheckError, match="no training rows"):
        forest.fit_forests(wide_art.filter("split_random = 'test'"), [LABEL_RANDOM])


@pytest.mark.slow
def test_metadata_leaks_class_and_source_only_before_standardization(spark, tables):
    data_dir = tables("sf0.01")
    label_scores = collect_dicts(metadata.metadata_forest_scores(spark, data_dir))
    source_scores = collect_dicts(metadata.source_forest_scores(spark, data_dir))
    aucs, accuracies = {}, {}
    for version in ("original", "standardized"):
        rows = [row for row in label_scores if row["dataset_version"] == version]
        aucs[version] = pairwise_auc(
            *zip(*[(r["y_true"], r["y_proba_art"]) for r in rows])
        )
        rows = [row for row in source_scores if row["dataset_version"] == version]
        correct_count = sum(
            row["source_dataset"] == row["predicted_source"] for row in rows
        )
        accuracies[version] = correct_count / len(rows)
    assert aucs["original"] > 0.95 and aucs["standardized"] < 0.75
    assert accuracies["original"] > 0.85 and accuracies["standardized"] < 0.5
    assert all(row["y_pred"] == (row["y_proba_art"] > 0.5) for row in label_scores)
    assert all(sum(row["probabilities"]) == pytest.approx(1) for row in source_scores)


@pytest.mark.slow
def test_forest_systematically_misclassifies_unseen_sources(spark, tables):
    art, photo = collect_sorted_tuples(
        metadata.cross_source_forest_confusion(spark, tables("sf0.01"))
    )
    assert art[2] + photo[3] > 0.8 * (art[1] + photo[1]) > 200


@pytest.mark.slow
def test_feature_importances_are_ranked_and_normalized(spark, tables):
    rows_by_forest = defaultdict(list)
    for row in metadata.metadata_forest_importance(spark, tables("sf0.01")).collect():
        rows_by_forest[row[:3]].append(row)
    assert len(rows_by_forest) == 8
    for rows in rows_by_forest.values():
        rows.sort(key=lambda row: (-row.importance, row.feature))
        assert [row.place for row in rows] == list(range(1, len(rows) + 1))
        assert sum(row.importance for row in rows) == pytest.approx(1)
        assert sum(row.importance for row in rows if "extension" in row.feature) < 0.1


@pytest.mark.slow
def test_bias_check_before_and_after_standardization(spark, small_study, output):
    before_df = check_metadata_bias(
        spark, small_study, output, settings=SMALL_FOREST_SETTINGS
    )
    forest_results_df = before_df.filter(
        "model = 'Random Forest' AND split_column = 'split_random'"
    )
    assert (
        collect_sorted_tuples(forest_results_df, "train_size", "test_size", "auc")
        == [(24, 12, 1.0)] * 2
    )
    features_df = spark.read.parquet(METADATA_FEATURES.path(output))
    assert (
        collect_sorted_tuples(features_df, "dataset_version", "original_style")
        == [("original", None)] * 48
    )
    written_df = spark.read.csv(f"{output}/bias_results_original.csv", header=True)
    assert ("0.3333",) in collect_sorted_tuples(written_df, "f1_macro")
    assert (
        spark.read.csv(f"{output}/feature_importance_original.csv", header=True).count()
        == 44
    )

    data_dir = small_study.manifest_path.rpartition("/")[0]
    after_df = metadata.metadata_bias_check_standardized(spark, data_dir)
    assert (
        collect_sorted_tuples(after_df, "other_importance")
        == [(None,)] * 4 + [(0.0,)] * 4
    )
    baselines = [
        df.filter("model = 'Dummy Classifier'") for df in (before_df, after_df)
    ]
    assert collect_sorted_tuples(
        baselines[0], *after_df.columns[:-1]
    ) == collect_sorted_tuples(baselines[1], *after_df.columns[:-1])


def test_bias_check_raises_on_unseen_classes_or_missing_input(
    spark, small_study, tmp_path, output
):
    rows = [
        row | {"split_random": "test"} if row["source_dataset"] == "pets" else row
        for row in make_valid_manifest()
    ]
    dataset = replace(
        small_study, manifest_path=write_test_table(tmp_path, MANIFEST, rows)
    )
    with pytest.raises(DataCheckError, match=r"unseen_classes=\['pets'\]"):
        check_metadata_bias(spark, dataset, output)
    with pytest.raises(MissingInputError, match="the standardize job"):
        check_metadata_bias(
            spark, Dataset.standardized(output, dataset.catalog_path), output
        )


def test_subforests_train_concurrently_after_first_is_measured(
    spark, wide_art, monkeypatch
):
    def run_concurrently_spy(spark, jobs, max_workers):
        batches.append((len(jobs), max_workers))
        return original_run(spark, jobs, max_workers)

    # Driver memory fits one 10-tree subforest on 48 rows in the worst case (pure noise).
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    batches = []
    original_run = groves.run_concurrently
    monkeypatch.setattr(groves, "_BYTES_PER_TREE_ROW", heap_bytes // 2 // 900)
    monkeypatch.setattr(groves, "run_concurrently", run_concurrently_spy)
    monkeypatch.setattr(forest, "_GROVE_TREES", 10)
    forest.fit_forests(
        wide_art, [LABEL_RANDOM], forest.ForestSettings(trees=30), vote=False
    )
    assert batches[0] == (1, 1) and batches[1][0] == 2 <= batches[1][1]


def test_small_subforests_skip_node_id_cache_without_changing_results(
    spark, wide_art, monkeypatch
):
    def fit_subforests():
        (fitted,) = forest.fit_forests(
            noisy_df, [LABEL_RANDOM], SMALL_FOREST_SETTINGS, vote=False
        )
        return fitted.groves

    noisy_df = wide_art.withColumn("width", wide_art.width % 9)
    monkeypatch.setattr(forest, "_GROVE_TREES", 5)
    cached = fit_subforests()[1]
    monkeypatch.setattr(groves, "_BYTES_PER_TREE_ROW", 1 << 40)
    uncached = fit_subforests()[1]
    assert [
        subforest.load(spark).getCacheNodeIds() for subforest in (cached, uncached)
    ] == [True, False]
    assert (uncached.nodes, uncached.importances) == (cached.nodes, cached.importances)


def test_single_pass_scoring_matches_scoring_subforests_separately(
    wide_art, monkeypatch
):
    monkeypatch.setattr(forest, "_GROVE_TREES", 1)
    noisy_df = wide_art.withColumn("width", wide_art.width % 3)
    (fitted,) = forest.fit_forests(
        noisy_df, [LABEL_RANDOM], forest.ForestSettings(trees=3)
    )
    assert len(fitted.groves) == 3 and len(fitted.test_votes) == 1
    assert collect_sorted_tuples(forest.test_scores([fitted])) == collect_sorted_tuples(
        fitted.score_test_rows(noisy_df)
    )
