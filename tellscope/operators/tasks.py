"""Preconditions, class weights and baselines for metadata tasks, from class counts alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellscope.study import LABEL_RANDOM, METADATA_SPLITS, METADATA_TASKS, Task

TASK_KEY = ["dataset_version", "target_name", "split_column"]
TASK_COLUMNS = ("label", "source_dataset", *METADATA_SPLITS)


def explode_tasks(features_df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return one row per image and task, with its `split_name` and its target as `class_value`."""
    stack_args = ", ".join(
        f"'{t.target_name}', '{t.split_column}', {t.split_column}, string({t.target})"
        for t in tasks
    )
    aliases = "target_name, split_column, split_name, class_value"
    return features_df.selectExpr(
        "*", f"stack({len(tasks)}, {stack_args}) AS ({aliases})"
    )


def class_counts(
    features_df: DataFrame, tasks: Sequence[Task] = METADATA_TASKS
) -> DataFrame:
    """Count `train_rows` and `test_rows` per version, task and class. A null class gets zeros."""
    count_exprs = [
        F.expr(f"count(if(split_name = '{name}', class_value, NULL)) AS {name}_rows")
        for name in ("train", "test")
    ]
    return (
        explode_tasks(features_df, tasks)
        .groupBy(*TASK_KEY, "class_value")
        .agg(*count_exprs)
    )


def preconditions(counts_df: DataFrame) -> DataFrame:
    """Check whether each task `can_run`: it has train and test rows, and no test-only class."""
    unseen_class = "if(test_rows > 0 AND train_rows = 0, class_value, NULL)"
    sizes_df = counts_df.groupBy(*TASK_KEY).agg(
        F.expr("sum(train_rows) AS train_size"),
        F.expr("sum(test_rows) AS test_size"),
        F.expr(f"sort_array(collect_list({unseen_class})) AS unseen_classes"),
    )
    return sizes_df.withColumn(
        "can_run",
        F.expr("train_size > 0 AND test_size > 0 AND size(unseen_classes) = 0"),
    )


def class_weights(counts_df: DataFrame) -> DataFrame:
    """Compute each training class's prior and the row weight that balances the classes."""
    task_window = Window.partitionBy(*TASK_KEY)
    train_rows = F.col("train_rows")
    total_rows = F.sum(train_rows).over(task_window)
    num_classes = F.count("*").over(task_window)
    return counts_df.filter(train_rows > 0).select(
        *TASK_KEY,
        "class_value",
        train_rows,
        (train_rows / total_rows).alias("prior"),
        (total_rows / (num_classes * train_rows)).alias("weight"),
    )


def prior_baseline(counts_df: DataFrame) -> DataFrame:
    """Compute test metrics for a baseline that always predicts the majority training class.

    Ties are broken by smallest class value. Only the predicted class can have non-zero precision,
    recall or F1, so all metrics follow from the class counts.
    `untested_classes` counts the training classes without test rows.
    """
    numeric_label = f"if(target_name = '{LABEL_RANDOM.target_name}', try_cast(class_value AS int), NULL)"
    majority_sort_key = f"struct(-train_rows, {numeric_label}, class_value)"
    return (
        counts_df.groupBy(*TASK_KEY)
        .agg(
            F.expr(f"min_by(class_value, {majority_sort_key}) AS predicted_class"),
            F.expr(f"min_by(test_rows, {majority_sort_key}) AS hits"),
            F.expr("sum(train_rows) AS train_size"),
            F.expr("sum(test_rows) AS test_size"),
            F.expr("count_if(test_rows > 0) AS test_classes"),
            F.expr("count_if(train_rows > 0 AND test_rows = 0) AS untested_classes"),
        )
        .filter("train_size > 0 AND test_size > 0")
        .withColumn("classes", F.expr("test_classes + int(hits = 0)"))
        .selectExpr(
            *TASK_KEY,
            "predicted_class",
            "train_size",
            "test_size",
            "hits / test_size AS accuracy",
            "if(test_classes > 1, 0.5D, NULL) AS auc",
            "hits / test_size / classes AS precision_macro",
            "int(hits > 0) / classes AS recall_macro",
            "2 * hits / (test_size + hits) / classes AS f1_macro",
            "untested_classes",
        )
    )
