"""Random forests that predict a label or a source from technical metadata alone.

A forest is trained as several sub-forests (see `groves`). Each is saved, used to score the test
rows and released from driver memory before others replace it, and a rerun reuses those already
saved. If few fit on the driver at their worst-case size, each forest's first sub-forest is trained
up front to measure their actual size.

Spark ML scans all rows for each level of each sub-forest, and more rows mean more sub-forests. So
on larger tables `bagging` trains all trees at once with the same algorithm, and they are then
grouped into sub-forests by node count. Samples too large for a Spark task fall back to Spark ML.
"""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.functions.text import translate
from tellscope.models import bagging
from tellscope.models.groves import (
    ROWS_PER_NODE,
    Estimator,
    Grove,
    Model,
    max_subforests_in_memory,
    run_tree_jobs,
)
from tellscope.operators.features import (
    FLAG_PREFIX,
    extensions_by_version,
    model_inputs,
)
from tellscope.operators.tasks import TASK_KEY, explode_tasks
from tellscope.runtime import (
    collect_bounded,
    create_literal_df,
    materialize,
    run_concurrently,
    new_scratch_path,
    union_all,
)
from tellscope.study import NUMERIC_FEATURES, SEED, Task

_MAX_PROFILE_ROWS = 100_000
_MAX_ROWS_PER_PARTITION = 200_000

# The cost of deep trees scales with nodes, but Spark only parallelizes over rows, so sub-forests
# are trained concurrently. These cap each one's tree count and its total rows across all trees.
_GROVE_TREES = 40
_GROVE_TREE_ROWS = 1_000_000

# Each running fit caches the training rows, so limit concurrency to what keeps the cores busy.
_TASKS_PER_CORE = 4

# Small sub-forests are batched until they total this many trees, then scored in one pass.
_VOTING_TREES = 10

# Up to this many nodes, traversing a sub-forest on every pass is cheaper than caching node IDs.
_MAX_TRAVERSED_NODES = 2000

# Most sub-forests need one pass per level. Only those that need more are checkpointed.
_PASSES_PER_CHECKPOINT = 32

# Per-task memory budget for node histograms. A larger budget saves passes over many partitions.
_HISTOGRAM_MB_PER_PARTITION = 32
_MAX_HISTOGRAM_MB = 256

# Use `bagging` above this many training rows, provided a sample fits in a Spark task. This covers
# every forest in a default-sized study, where the smallest has 16,000 rows.
_BAGGING_ROW_THRESHOLD = 12_000
_MAX_SAMPLE_BYTES = 512 << 20

# A bagging task's memory use per sample cell, and for each of the cell's bins and classes.
_CELL_BYTES, _BIN_BYTES, _CLASS_BYTES = 160, 3, 48

# Maximum trees and nodes per bagged sub-forest. A single tree may exceed the node limit.
_BAGGED_GROVE_TREES = 200
_BAGGED_SUBFOREST_NODES = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Depth defaults to Spark's limit; lower it for smaller, faster models.

    Each tree is fitted on its own bootstrap sample of all training rows. The sample is as large as
    the training set, capped at about `max_tree_rows` to bound the driver memory for a single tree.
    """

    trees: int = 200
    max_depth: int = 30
    max_bins: int = 256
    seed: int = SEED
    max_tree_rows: int = 1_000_000


@dataclass(frozen=True)
class Forest:
    """A forest's saved sub-forests (`groves`) and the `test_votes` computed during training.

    `inputs` holds the `feature_names` that are not constant in the training set. Each tree is
    fitted on about `tree_rows` training rows.
    """

    version: str
    task: Task
    classes: list[str]
    feature_names: list[str]
    inputs: dict[str, Column]
    tree_rows: int
    groves: Sequence[Grove] = ()
    test_votes: Sequence[DataFrame] = ()

    def score_test_rows(self, features: DataFrame) -> DataFrame:
        """Score any table's test rows like `test_scores`, loading sub-forests as memory allows."""
        spark = features.sparkSession
        test_df = _test_rows(self, features)

        def score_subforest(subforest: Grove) -> DataFrame:
            return _compute_votes(self, [subforest.load(spark)], test_df)

        jobs = [partial(score_subforest, subforest) for subforest in self.groves]
        return _aggregate_votes(
            self, run_tree_jobs(spark, jobs, self.groves[0].trees * self.tree_rows)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's normalized mean decrease in Gini impurity, in descending order."""
        totals = sum(
            subforest.trees * np.array(subforest.importances)
            for subforest in self.groves
        )
        normalized = dict(zip(self.inputs, (totals / (totals.sum() or 1)).tolist()))
        pairs = [(name, normalized.get(name, 0.0)) for name in self.feature_names]
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


@dataclass
class _TrainingPlan:
    """A partially trained forest, its input data, and an estimator for each sub-forest folder."""

    forest: Forest
    examples: DataFrame
    partitions: int
    estimators: dict[str, Estimator]
    test_rows: DataFrame | None

    @property
    def grove_rows(self) -> int:
        """Sub-forest size for `run_tree_jobs`: the worst case until the first one is measured."""
        worst_case = _trees_per_subforest(self.forest.tree_rows) * self.forest.tree_rows
        return min(
            [
                worst_case,
                *(
                    ROWS_PER_NODE * subforest.nodes
                    for subforest in self.forest.groves[:1]
                ),
            ]
        )

    def batches(self) -> list[list[str]]:
        """Batch the pending sub-forest folders. The driver holds a whole batch at once."""
        target_size = math.ceil(
            _VOTING_TREES / _trees_per_subforest(self.forest.tree_rows)
        )
        batch_size = max(1, min(target_size, _GROVE_TREE_ROWS // self.grove_rows))
        pending = list(self.estimators)[len(self.forest.groves) :]
        return [pending[i : i + batch_size] for i in range(0, len(pending), batch_size)]

    def grow(self, paths: Sequence[str]) -> tuple[list[Grove], list[DataFrame]]:
        """Load or train a batch of sub-forests, and sum their votes on the test rows, if any."""
        spark = self.examples.sparkSession
        should_score = self.test_rows is not None
        skip_node_cache = any(
            subforest.nodes <= _MAX_TRAVERSED_NODES
            for subforest in self.forest.groves[:1]
        )
        subforests, models = [], []
        for path in paths:
            if subforest := Grove.find(spark, path):
                models.append(subforest.load(spark) if should_score else None)
            else:
                models.append(
                    self.estimators[path]
                    .setCacheNodeIds(not skip_node_cache)
                    .fit(self.examples)
                )
                subforest = Grove.save(spark, path, models[-1])
            subforests.append(subforest)
        return subforests, (
            [_compute_votes(self.forest, models, self.test_rows)]
            if should_score
            else []
        )

    def add(self, groves: Sequence[Grove], votes: Sequence[DataFrame]) -> None:
        groves = (*self.forest.groves, *groves)
        votes = (*self.forest.test_votes, *votes)
        self.forest = replace(self.forest, groves=groves, test_votes=votes)


@dataclass
class _ScoringPlan:
    """A forest whose sub-forests are all saved, and the test rows still to be scored."""

    forest: Forest
    test_rows: DataFrame | None

    def vote(self, subforest: Grove) -> DataFrame:
        return _compute_votes(
            self.forest, [subforest.load(self.test_rows.sparkSession)], self.test_rows
        )


def fit_forests(
    features: DataFrame,
    tasks: Sequence[Task],
    settings: ForestSettings = ForestSettings(),
    folder: str | None = None,
    vote: bool = True,
) -> list[Forest]:
    """Fit one forest per dataset version and task. Every combination must have training rows.

    Sub-forests are saved under `folder`, by default a new scratch path. Existing ones are reused if
    their training rows and settings match. If `vote` is false, test rows are not scored.
    `features` must have one row per image, with finite features. It is read often; materialize it.
    """
    spark = features.sparkSession
    extensions = extensions_by_version(features)
    folder = folder or new_scratch_path(spark, "forests")
    profiles = _profile_training_rows(features, tasks)
    planning_jobs = []
    for version, task in product(extensions, tasks):
        profile = profiles.get((version, task.target_name, task.split_column))
        if not profile:
            raise DataCheckError(
                f"version {version} has no training rows for {task.name}"
            )
        inputs = model_inputs(extensions[version])
        planning_jobs.append(
            partial(
                _plan_forest,
                features,
                version,
                task,
                profile,
                inputs,
                settings,
                folder,
                vote,
            )
        )
    if not planning_jobs:
        raise DataCheckError(f"no training rows for {[task.name for task in tasks]}")
    plans = run_concurrently(spark, planning_jobs)
    if training_plans := [plan for plan in plans if isinstance(plan, _TrainingPlan)]:
        _train_all(spark, training_plans)
    if vote and (
        scoring_plans := [plan for plan in plans if isinstance(plan, _ScoringPlan)]
    ):
        _score_all(spark, scoring_plans)
    return [plan.forest for plan in plans]


def test_scores(forests: Sequence[Forest]) -> DataFrame:
    """Return all forests' test rows with `truth` (as a string), `classes` and `probabilities`."""
    return union_all(_aggregate_votes(forest, forest.test_votes) for forest in forests)


def importance_table(spark: SparkSession, forests: Sequence[Forest]) -> DataFrame:
    """Return one row per forest and feature, with its `importance` and 1-based rank (`place`)."""
    rows = [
        (forest.version, forest.task.target_name, forest.task.split_column, *pair, rank)
        for forest in forests
        for rank, pair in enumerate(forest.importances(), 1)
    ]
    string_fields = ", ".join(f"{name} string" for name in [*TASK_KEY, "feature"])
    return create_literal_df(
        spark, rows, f"{string_fields}, importance double, place int"
    )


def _train_all(spark: SparkSession, nurseries: Sequence[_TrainingPlan]) -> None:
    task_slots = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    max_concurrency = max(
        2, math.ceil(task_slots / max(plan.partitions for plan in nurseries))
    )
    max_concurrency = min(
        max_concurrency, sum(len(plan.estimators) for plan in nurseries)
    )
    worst_case_rows = max(plan.grove_rows for plan in nurseries)
    try:
        for plan in nurseries:
            plan.examples.persist()
        if max_subforests_in_memory(spark, worst_case_rows) < max_concurrency:
            _train_batches(
                spark,
                [(plan, list(plan.estimators)[:1]) for plan in nurseries],
                max_concurrency,
            )
        _train_batches(
            spark,
            [(plan, paths) for plan in nurseries for paths in plan.batches()],
            max_concurrency,
        )
    finally:
        for plan in nurseries:
            plan.examples.unpersist()


def _score_all(spark: SparkSession, plantations: Sequence[_ScoringPlan]) -> None:
    pending = [
        (plan, subforest) for plan in plantations for subforest in plan.forest.groves
    ]
    jobs = [partial(plan.vote, subforest) for plan, subforest in pending]
    max_job_rows = ROWS_PER_NODE * max(subforest.nodes for _, subforest in pending)
    for (plan, _), votes in zip(pending, run_tree_jobs(spark, jobs, max_job_rows)):
        plan.forest = replace(plan.forest, test_votes=(*plan.forest.test_votes, votes))


def _train_batches(
    spark: SparkSession, batches: Sequence[tuple[_TrainingPlan, list[str]]], most: int
) -> None:
    """Train up to `most` batches concurrently and add their sub-forests to the forests in order."""
    jobs = [partial(plan.grow, paths) for plan, paths in batches]
    max_job_rows = max(
        (plan.grove_rows * len(paths) for plan, paths in batches), default=1
    )
    for (plan, _), result in zip(
        batches, run_tree_jobs(spark, jobs, max_job_rows, most)
    ):
        plan.add(*result)


def _task_rows(
    features: DataFrame, version: str, task: Task, split_name: str
) -> DataFrame:
    split_df = features.filter(
        (F.col("dataset_version") == version)
        & F.expr(f"{task.split_column} = '{split_name}' AND {task.target} IS NOT NULL")
    )
    return explode_tasks(split_df, [task])


def _assemble_feature_vector(inputs: dict[str, Column]) -> Column:
    return array_to_vector(F.array(*inputs.values()))


def _test_rows(forest: Forest, features: DataFrame) -> DataFrame:
    """Select a forest's test rows and materialize them once for all its sub-forests."""
    test_df = _task_rows(features, forest.version, forest.task, "test")
    test_df = test_df.withColumn("features", _assemble_feature_vector(forest.inputs))
    return materialize(
        test_df.selectExpr("image_path", "class_value AS truth", "features")
    )


def _compute_votes(
    forest: Forest, models: Sequence[Model], rows: DataFrame
) -> DataFrame:
    """Sum the models' votes, materializing eagerly so that no query plan retains a model."""
    # Decimal sums are exact, regardless of how the sub-forests are batched or ordered.
    votes_type = "array<decimal(18, 14)>"
    vote_cols = [f"votes_{i}" for i in range(len(models))]
    for name, model in zip(vote_cols, models):
        votes = vector_to_array("rawPrediction").cast(votes_type).alias(name)
        rows = model.transform(rows).select(*rows.columns, votes)
    class_votes = [
        sum(F.col(name)[i] for name in vote_cols) for i in range(len(forest.classes))
    ]
    return materialize(
        rows.select(
            "image_path", "truth", F.array(class_votes).cast(votes_type).alias("votes")
        )
    )


def _aggregate_votes(forest: Forest, votes: Sequence[DataFrame]) -> DataFrame:
    class_votes = [F.sum(F.col("votes")[i]) for i in range(len(forest.classes))]
    probabilities = [
        count.cast("double") / sum(class_votes).cast("double") for count in class_votes
    ]
    key = forest.version, forest.task.target_name, forest.task.split_column
    return (
        union_all(votes)
        .groupBy("image_path", "truth")
        .agg(
            F.lit(forest.classes).alias("classes"),
            F.array(*probabilities).alias("probabilities"),
        )
        .withColumns(dict(zip(TASK_KEY, map(F.lit, key))))
        .select("image_path", *TASK_KEY, "truth", "classes", "probabilities")
    )


def _trees_per_subforest(tree_rows: int) -> int:
    return max(1, min(_GROVE_TREES, _GROVE_TREE_ROWS // tree_rows))


def _profile_training_rows(
    features: DataFrame, tasks: Sequence[Task]
) -> dict[tuple, list[Row]]:
    """Collect row counts, checksums and ranges per task, class and extension in one pass."""
    ranges = [
        F.expr(f"array(min({name}), max({name})) AS {name}")
        for name in NUMERIC_FEATURES
    ]
    checksum = F.sum(F.xxhash64("image_path", *NUMERIC_FEATURES).cast("decimal(28)"))
    stats_df = (
        explode_tasks(features, tasks)
        .filter("split_name = 'train' AND class_value IS NOT NULL")
        .groupBy(*TASK_KEY, "class_value", "file_extension")
        .agg(F.expr("count(*) AS size"), checksum.alias("checksum"), *ranges)
    )
    profiles = defaultdict(list)
    for row in collect_bounded(
        stats_df, _MAX_PROFILE_ROWS, "pairs of class and extension"
    ):
        profiles[row[: len(TASK_KEY)]].append(row)
    return profiles


def _varying_features(profile: list[Row]) -> set[str]:
    numeric = {
        n for n in NUMERIC_FEATURES if len({v for row in profile for v in row[n]}) > 1
    }
    extensions = {row.file_extension for row in profile}
    return numeric | {
        FLAG_PREFIX + e for e in extensions - {None} if len(extensions) > 1
    }


def _plan_forest(
    features: DataFrame,
    version: str,
    task: Task,
    profile: list[Row],
    candidates: dict[str, Column],
    settings: ForestSettings,
    folder: str,
    vote: bool,
) -> _TrainingPlan | _ScoringPlan:
    class_counts = Counter()
    for row in profile:
        class_counts[row.class_value] += row.size
    classes = sorted(class_counts)
    num_rows = class_counts.total()
    class_weights = {
        name: num_rows / (len(classes) * count) for name, count in class_counts.items()
    }

    # A node whose candidate features are all constant becomes a leaf. On standardized images nearly
    # all features are constant, so keeping them would stop most trees from splitting too early.
    varying = _varying_features(profile) or {NUMERIC_FEATURES[0]}
    inputs = {name: column for name, column in candidates.items() if name in varying}

    tree_rows = min(num_rows, settings.max_tree_rows)
    forest = Forest(version, task, classes, list(candidates), inputs, tree_rows)
    test_df = _test_rows(forest, features) if vote else None
    train_df = _task_rows(features, version, task, "train")
    target = F.col("class_value")
    class_index = F.array_position(F.lit(classes), target) - 1

    def get_forest_path(layout: int | str) -> str:
        fingerprint = hashlib.sha256(
            repr([settings, layout, sorted(map(repr, profile))]).encode()
        )
        return f"{folder}/{version}/{task.name}-{fingerprint.hexdigest()[:16]}"

    if num_rows > _BAGGING_ROW_THRESHOLD and _sample_fits_in_task(forest):
        feature_array = F.array(*inputs.values()).alias("features")
        examples = train_df.select(
            feature_array, class_index.cast("int").alias("target")
        )
        weights = np.array([class_weights[name] for name in classes])
        subforests = _load_or_train_bagged_subforests(
            forest, examples, num_rows, weights, settings, get_forest_path("bagged")
        )
        return _ScoringPlan(replace(forest, groves=subforests), test_df)

    # Bootstrap sampling depends on row order. Deterministic partitioning and sorting make a forest
    # depend only on the data, and let a lost partition be recomputed identically.
    num_partitions = math.ceil(
        max(math.sqrt(num_rows) / 128, num_rows / _MAX_ROWS_PER_PARTITION)
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    examples = materialize(
        train_df.repartition(num_partitions, "image_path")
        .sortWithinPartitions("image_path")
        .select(
            _assemble_feature_vector(inputs).alias("features"),
            class_index.cast("double").alias("target", metadata=label_metadata),
            translate(target, class_weights).alias("weight"),
        )
    )

    trees_per_subforest = _trees_per_subforest(tree_rows)
    forest_path = get_forest_path(trees_per_subforest)
    estimators = {
        _subforest_folder(forest_path, first_tree): Estimator(
            labelCol="target",
            weightCol="weight",
            numTrees=min(trees_per_subforest, settings.trees - first_tree),
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            subsamplingRate=tree_rows / num_rows,
            featureSubsetStrategy="sqrt",
            checkpointInterval=_PASSES_PER_CHECKPOINT,
            maxMemoryInMB=min(
                _MAX_HISTOGRAM_MB, _HISTOGRAM_MB_PER_PARTITION * num_partitions
            ),
            # Spark adds the partition index to the seed, so space the sub-forest seeds far apart.
            seed=settings.seed + (first_tree << 32),
        )
        for first_tree in range(0, settings.trees, trees_per_subforest)
    }
    return _TrainingPlan(forest, examples, num_partitions, estimators, test_df)


def _subforest_folder(home: str, first_tree: int) -> str:
    return f"{home}/from-tree-{first_tree:04d}"


def _sample_fits_in_task(forest: Forest) -> bool:
    """Check that a worst-case sample (one cell per row, one bin per feature) fits in a task."""
    row_bytes = (
        _CELL_BYTES
        + _BIN_BYTES * len(forest.inputs)
        + _CLASS_BYTES * len(forest.classes)
    )
    return forest.tree_rows * row_bytes <= _MAX_SAMPLE_BYTES


def _load_or_train_bagged_subforests(
    forest: Forest,
    examples: DataFrame,
    num_rows: int,
    weights: np.ndarray,
    settings: ForestSettings,
    home: str,
) -> list[Grove]:
    """Reuse the sub-forests saved in `home`, then train and save any remaining trees."""
    spark = examples.sparkSession
    subforests = []
    first_tree = 0
    while first_tree < settings.trees and (
        subforest := Grove.find(spark, _subforest_folder(home, first_tree))
    ):
        subforests.append(subforest)
        first_tree += subforest.trees
    if not (tree_ids := range(first_tree, settings.trees)):
        return subforests

    thresholds = bagging.find_thresholds(examples, num_rows, weights, settings.max_bins)
    cells = bagging.count_cells(examples, thresholds)
    samples = bagging.draw_samples(
        cells, num_rows, forest.tree_rows, tree_ids, settings.seed
    )
    training_args = thresholds, weights, settings.max_depth, settings.seed
    nodes = materialize(bagging.grow_trees(samples, len(tree_ids), *training_args))
    node_counts, importances = _compute_tree_stats(
        nodes, settings.trees, len(forest.inputs)
    )

    params = {
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "subsamplingRate": forest.tree_rows / num_rows,
        "featureSubsetStrategy": "sqrt",
        "seed": settings.seed,
    }
    while first_tree < settings.trees:
        cumulative_nodes = node_counts[
            first_tree : first_tree + _BAGGED_GROVE_TREES
        ].cumsum()
        num_trees = max(1, int((cumulative_nodes <= _BAGGED_SUBFOREST_NODES).sum()))
        subforest_nodes = nodes.withColumn("tree", F.col("tree") - first_tree).filter(
            f"tree >= 0 AND tree < {num_trees}"
        )
        importance_sums = importances[first_tree : first_tree + num_trees].sum(axis=0)
        stats = (
            int(cumulative_nodes[num_trees - 1]),
            (importance_sums / num_trees).tolist(),
            len(weights),
        )
        folder = _subforest_folder(home, first_tree)
        subforests.append(
            Grove.save_nodes(
                folder, subforest_nodes, *stats, params | {"numTrees": num_trees}
            )
        )
        first_tree += num_trees
    return subforests


def _compute_tree_stats(
    nodes: DataFrame, trees: int, features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's node count and its normalized impurity decrease per feature."""
    # A tree's nodes are contiguous and ordered, so floating-point rounding is deterministic.
    impurity_decrease = F.expr("sum(gain * aggregate(weights, 0D, (a, b) -> a + b))")
    stats_df = nodes.groupBy("tree", "feature").agg(F.count("*"), impurity_decrease)
    node_counts = np.zeros(trees, int)
    decreases = np.zeros((trees, features))
    for tree, feature, count, decrease in collect_bounded(
        stats_df, trees * (features + 1), "sums"
    ):
        node_counts[tree] += count
        if feature >= 0:
            decreases[tree, feature] = decrease
    totals = decreases.sum(axis=1, keepdims=True)
    return node_counts, decreases / np.where(totals, totals, 1)
