"""Gradient-boosted tree classifier for PII candidates, compiled to a SQL expression."""

import hashlib
import inspect
import json
import sys
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.functions.text import translate
from tellscope.llm import pii_candidates, pii_examples
from tellscope.llm.columns import sanitize_text
from tellscope.llm.pii_candidates import candidates, features
from tellscope.llm.spans import SPANS_SCHEMA, as_span
from tellscope.runtime import materialize, new_scratch_path, get_checkpoint_dir
from tellscope.sources import files

MAX_EXAMPLES = 100_000
NUM_SYNTHETIC_EXAMPLES = 8_000

_THRESHOLD_STEPS = 20


@dataclass(frozen=True)
class Detector:
    """A fitted PII classifier.

    `log_odds` is a SQL expression over the feature array `x`, and `thresholds` maps each kind to
    its probability threshold.
    """

    log_odds: str
    thresholds: dict[str, float]

    def probabilities(self, features_col: str) -> Column:
        """Return the calibrated probability for each feature array in `features_col`."""
        return F.expr(
            f"transform({features_col}, x -> 1 / (1 + exp(-({self.log_odds}))))"
        )

    def selects(self, kind: Column, probability: Column) -> Column:
        """Return whether to redact a candidate. Kinds with no holdout data use a 0.5 threshold."""
        return probability >= translate(kind, self.thresholds, 0.5)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_bytes_atomic(spark, path, json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        return cls(**json.loads(files.read_bytes(spark, path)))


def fit_detector(
    labeled_df: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 12,
    max_depth: int = 6,
    false_negative_cost: float = 2.0,
) -> Detector:
    """Fit a detector on `text` and ground-truth `spans`, using at most `max_examples` candidates.

    A candidate is labeled positive if it exactly matches a ground-truth span. The data is split
    roughly 75/25 into training and holdout sets, grouped by `family` (or by `text` if that column
    is missing). The holdout set is used to calibrate the trees' margin with Platt scaling and to
    select the lowest-cost threshold for each kind, where a false negative costs
    `false_negative_cost` times as much as a false positive.
    """
    split_key = "family" if "family" in labeled_df.columns else "text"
    candidates_df = labeled_df.select(
        F.xxhash64("text").alias("draw"),
        (F.pmod(F.xxhash64(split_key), F.lit(4)) == 0).alias("held_out"),
        F.col("spans").cast(SPANS_SCHEMA),
        F.explode(candidates(sanitize_text("text"))).alias("candidate"),
    )
    is_positive = F.coalesce(
        F.array_contains("spans", as_span(F.col("candidate"))), F.lit(False)
    )
    examples = materialize(
        candidates_df.select(
            "draw", "held_out", "candidate", is_positive.cast("double").alias("label")
        )
        .orderBy("draw", "candidate")
        .limit(max_examples)
        .select(
            "held_out",
            "candidate.kind",
            features(F.col("candidate")).alias("x"),
            "label",
        )
    )
    if examples.select("held_out", "label").distinct().count() < 4:
        raise DataCheckError(
            "too few labelled texts: true and false candidates are both needed"
        )

    train_df = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector("x")
    )
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.5, seed=42
    ).fit(train_df)
    margin_expr = margin_sql(labeled_df.sparkSession, gbt_model)

    holdout_df = materialize(
        examples.filter("held_out").selectExpr(
            "kind", "label", f"{margin_expr} AS margin"
        )
    )
    platt_model = LogisticRegression(regParam=1e-3, maxIter=15).fit(
        holdout_df.withColumn("features", array_to_vector(F.array("margin")))
    )
    slope = float(platt_model.coefficients[0])
    intercept = platt_model.intercept
    scored_df = holdout_df.withColumn(
        "p", 1 / (1 + F.exp(-(slope * F.col("margin") + intercept)))
    )
    return Detector(
        f"{intercept!r}D + {slope!r}D * ({margin_expr})",
        _select_thresholds(scored_df, false_negative_cost),
    )


def default_detector(spark: SparkSession) -> Detector:
    """Return the detector trained on the synthetic data from `pii_examples`.

    The model is cached in the shared checkpoint directory, keyed by a hash of the source code that
    builds it, so all jobs on a cluster use the same fitted model.
    """
    modules = pii_candidates, pii_examples, sys.modules[__name__]
    source_hash = hashlib.sha256(
        "".join(map(inspect.getsource, modules)).encode()
    ).hexdigest()
    path = f"{get_checkpoint_dir(spark)}/detector-{source_hash[:16]}.json"
    if not files.exists(spark, path):
        examples = materialize(
            pii_examples.generate_synthetic_examples(spark, NUM_SYNTHETIC_EXAMPLES)
        )
        with suppress(FileExistsError):
            fit_detector(examples).save(spark, path)
    return Detector.load(spark, path)


def margin_sql(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Compile the model's raw score to SQL over array `x`, using Spark ML's saved tree nodes."""
    model_path = new_scratch_path(spark, "boosted-trees")
    model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def compile_subtree(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        condition = f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({condition}, {compile_subtree(tree_id, node.leftChild)}, {compile_subtree(tree_id, node.rightChild)})"

    tree_weights = enumerate(model.treeWeights)
    return " + ".join(
        f"{weight!r}D * {compile_subtree(tree_id, 0)}"
        for tree_id, weight in tree_weights
    )


def _select_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Select the lowest-cost threshold per kind. Ties go to the one nearest the Bayes optimum."""
    step = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_selected = F.col("p") >= F.col("threshold")
    cost = F.when(is_selected, 1 - F.col("label")).otherwise(
        false_negative_cost * F.col("label")
    )
    distance_to_optimum = F.abs(F.col("threshold") - 1 / (1 + false_negative_cost))
    best_thresholds = (
        scored_df.withColumn("step", step)
        .withColumn("threshold", F.col("step") / _THRESHOLD_STEPS)
        .groupBy("kind", "threshold")
        .agg(F.sum(cost).alias("cost"))
        .groupBy("kind")
        .agg(F.min(F.struct("cost", distance_to_optimum, "threshold"))["threshold"])
    )
    return dict(sorted(best_thresholds.collect()))
