"""Queries for extracting technical metadata and measuring its label and source leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.functions.scores import argmax_class, probability_of
from tellscope.models import forest
from tellscope.operators import features, metrics, tasks
from tellscope.operators.features import FEATURE_COLUMNS, distinct_finite_rows
from tellscope.plans import bias_check, curate
from tellscope.plans.dataset import Dataset
from tellscope.plans.standardize import standardized_copy
from tellscope.runtime import materialize, new_scratch_path
from tellscope.sources.catalog import load_catalog
from tellscope.sources.layouts import METADATA_FEATURES
from tellscope.sources.tables import load, resolve_table_path
from tellscope.study import (
    CANDIDATE_TASKS,
    LABEL_CROSS_B,
    LABEL_RANDOM,
    METADATA_TASKS,
    METRICS,
    ORIGINAL,
    SOURCE_RANDOM,
    Task,
)

_RESULT_COLUMNS = (
    "target_name",
    "split_column",
    "model",
    "train_size",
    "test_size",
    *METRICS,
)


def metadata_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metadata from the manifest's images and test whether it predicts class or source."""
    output_dir = new_scratch_path(spark, "bias-check")
    results_df = bias_check.check_metadata_bias(
        spark, Dataset.in_folder(spark, data_dir), output_dir
    )
    return results_df.select(*_RESULT_COLUMNS)


def metadata_bias_check_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bias check on standardized images and sum feature importance excluding file size."""
    output_dir = new_scratch_path(spark, "bias-check")
    dataset = standardized_copy(spark, Dataset.in_folder(spark, data_dir), output_dir)
    other_features_expr = "filter(importances, f -> f.feature NOT IN ('file_size_kb', 'log_file_size_kb'))"
    return bias_check.check_metadata_bias(spark, dataset, output_dir).selectExpr(
        *_RESULT_COLUMNS,
        f"reduce({other_features_expr}.importance, 0D, (a, b) -> a + b) AS other_importance",
    )


def extract_metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the size, shape and file type of each manifest image from its file."""
    output_dir = new_scratch_path(spark, "features")
    features_df = bias_check.extract_features(
        spark, Dataset.in_folder(spark, data_dir), output_dir
    )
    return features_df.select(*bias_check.MANIFEST_COLUMNS, *FEATURE_COLUMNS)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feature table for duplicate paths and missing or infinite values."""
    return curate.validate_features(
        spark, resolve_table_path(spark, data_dir, METADATA_FEATURES)
    )


def metadata_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each image's feature vector: ten numeric features and a one-hot encoded extension."""
    features_df = load(spark, data_dir, METADATA_FEATURES)
    extensions = features.extensions_by_version(
        features.filter_finite_rows(features_df)
    )
    valid_df = distinct_finite_rows(features_df, "label", *FEATURE_COLUMNS)
    matrix_df = features.with_feature_matrix(valid_df, extensions)
    return matrix_df.select("image_path", "dataset_version", "label", "features")


def metadata_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name at each vector position for each dataset version."""
    return features.feature_names(
        features.filter_finite_rows(load(spark, data_dir, METADATA_FEATURES))
    )


def source_metadata_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's image count and exact median dimensions, aspect ratio and file size."""
    return features.source_profile(load(spark, data_dir, METADATA_FEATURES))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for each source in a single scan."""
    return features.estimate_source_profile(load(spark, data_dir, METADATA_FEATURES))


def standardization_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which metadata features vary before and after standardization."""
    return features.standardization_effect(load(spark, data_dir, METADATA_FEATURES))


def experiment_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which target and split combinations meet the preconditions for fitting a model."""
    features_df = load(spark, data_dir, METADATA_FEATURES)
    images_df = features_df.select(
        "image_path", "dataset_version", *tasks.TASK_COLUMNS
    ).distinct()
    return tasks.preconditions(tasks.class_counts(images_df, CANDIDATE_TASKS))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class priors and balanced class weights from each task's training rows."""
    return tasks.class_weights(_compute_class_counts(spark, data_dir))


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics of a baseline that always predicts the majority class."""
    return tasks.prior_baseline(_compute_class_counts(spark, data_dir)).drop(
        "untested_classes"
    )


def metadata_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict art or photo from metadata on the random split's test set, per dataset version."""
    labelled_df = load(spark, data_dir, METADATA_FEATURES).filter("label IN (0, 1)")
    return _predict_labels(labelled_df, LABEL_RANDOM)


def source_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the source from metadata on the random split's test set, per dataset version."""
    sources = load_catalog(spark, data_dir).names()
    known_source_df = load(spark, data_dir, METADATA_FEATURES).filter(
        F.col("source_dataset").isin(sources)
    )
    scored_df = _fit_and_score_forests(known_source_df, SOURCE_RANDOM).withColumn(
        "probabilities", F.array(*map(probability_of, sources))
    )
    return scored_df.select(
        "image_path",
        "dataset_version",
        F.col("truth").alias("source_dataset"),
        argmax_class("probabilities", F.lit(sources)).alias("predicted_source"),
        "probabilities",
    )


def metadata_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metadata features by random forest importance for each dataset version and task."""
    input_df = _prepare_model_input(load(spark, data_dir, METADATA_FEATURES))
    return forest.importance_table(
        spark, forest.fit_forests(input_df, METADATA_TASKS, vote=False)
    )


def cross_source_forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of a random forest tested on two held-out sources."""
    features_df = load(spark, data_dir, METADATA_FEATURES)
    original_df = features_df.filter(
        f"dataset_version = '{ORIGINAL}' AND label IN (0, 1)"
    )
    predictions_df = _predict_labels(original_df, LABEL_CROSS_B)
    return predictions_df.agg(*metrics.confusion_counts("y_true", "y_pred")).selectExpr(
        "stack(2, 'photo', tn + fp, tn, fp, 'art', fn + tp, fn, tp)"
        " AS (true_class, test_rows, predicted_photo, predicted_art)"
    )


def _compute_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = load(spark, data_dir, METADATA_FEATURES)
    return tasks.class_counts(distinct_finite_rows(features_df, *tasks.TASK_COLUMNS))


def _prepare_model_input(table: DataFrame) -> DataFrame:
    return materialize(
        distinct_finite_rows(table, *tasks.TASK_COLUMNS, *FEATURE_COLUMNS)
    )


def _fit_and_score_forests(table: DataFrame, task: Task) -> DataFrame:
    return forest.test_scores(forest.fit_forests(_prepare_model_input(table), [task]))


def _predict_labels(table: DataFrame, task: Task) -> DataFrame:
    photo_probability = probability_of("0")
    art_probability = probability_of("1")
    return _fit_and_score_forests(table, task).select(
        "image_path",
        "dataset_version",
        F.col("truth").cast("int").alias("y_true"),
        (art_probability > photo_probability).cast("int").alias("y_pred"),
        art_probability.alias("y_proba_art"),
    )
