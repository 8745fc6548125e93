"""Sub-forests: parts of a random forest that are fitted, saved and released independently.

Spark ML assembles a model on the driver, and deep trees get larger with more training rows, so a
full forest is never held in driver memory. A sub-forest (`Grove`) is a subset of its trees, saved
in Spark ML's native format. A small manifest, written last, marks it as complete and holds the
metadata needed without loading the model.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from tellscope.runtime import create_literal_df, run_concurrently
from tellscope.sources import files

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 20

# Worst-case driver memory per tree and training row, reached when the labels are noise.
_BYTES_PER_TREE_ROW = 600

# A worst-case tree has a node for every one or two rows. This adds headroom for larger sub-forests.
ROWS_PER_NODE = 3

# Defaults Spark ML requires in a saved model, and SQL mapping `bagging.grow_trees` nodes to its schema.
_STORED_DEFAULTS = {"impurity": "gini"}
_STORED_NODE_SQL = """named_struct(
    'id', int(id), 'prediction', prediction, 'impurity', impurity, 'impurityStats', weights,
    'rawCount', draws, 'gain', if(feature < 0, -1D, gain),
    'leftChild', int(left_child), 'rightChild', int(if(feature < 0, -1, left_child + 1)),
    'split', named_struct(
        'featureIndex', int(feature),
        'leftCategoriesOrThreshold', if(feature < 0, array(), array(threshold)),
        'numCategories', -1))"""


class Model(RandomForestClassificationModel):
    """Keeps `trees` lazy. PySpark evaluates every attribute except plain properties when it wraps
    a model, which for `trees` means thousands of JVM calls that can take longer than the fit.
    """

    @property
    def trees(self):
        return super().trees


class Estimator(RandomForestClassifier):
    """A `RandomForestClassifier` whose `fit` returns a `Model`."""

    def _create_model(self, java_model) -> Model:
        return Model(java_model)


@dataclass(frozen=True)
class Grove:
    """A saved sub-forest. Its model is stored in the `model` subdirectory of `folder`."""

    folder: str
    model: str
    trees: int
    nodes: int
    importances: list[float]

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "Grove | None":
        """Return the sub-forest saved in `folder`, or None if no save has completed."""
        manifest_path = files.get_latest_version_path(spark, folder, ".json")
        return manifest_path and cls(
            **json.loads(files.read_bytes(spark, manifest_path)) | {"folder": folder}
        )

    @classmethod
    def save(cls, spark: SparkSession, folder: str, model: Model) -> "Grove":
        """Save under a unique name to avoid conflicts with output from an interrupted run."""
        importances = model.featureImportances.toArray().tolist()
        subforest = cls(
            folder,
            _generate_model_name(),
            model.getNumTrees,
            model.totalNumNodes,
            importances,
        )
        model.write().session(spark).save(f"{folder}/{subforest.model}")
        return subforest._publish(spark)

    @classmethod
    def save_nodes(
        cls,
        folder: str,
        nodes: DataFrame,
        size: int,
        importances: list[float],
        classes: int,
        params: dict,
    ) -> "Grove":
        """Save a DataFrame of `size` nodes like `save`, without collecting it to the driver.
        Tree IDs must start at 0. `params` are those of an equivalent `Estimator`."""
        spark = nodes.sparkSession
        num_trees = params["numTrees"]
        subforest = cls(folder, _generate_model_name(), num_trees, size, importances)

        def build_metadata(model_type: str, param_map: dict, **extra_fields) -> str:
            metadata = {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
            }
            metadata |= {
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark.version,
            }
            metadata |= {
                "uid": subforest.model,
                "paramMap": param_map,
                "defaultParamMap": _STORED_DEFAULTS,
            }
            return json.dumps(metadata | extra_fields)

        path = f"{folder}/{subforest.model}"
        shape = {"numFeatures": len(importances), "numClasses": classes}
        node_data_df = nodes.selectExpr(
            "int(tree) AS treeID", f"{_STORED_NODE_SQL} AS nodeData"
        )
        node_data_df.repartition(1).write.parquet(f"{path}/data")
        tree_metadata = build_metadata(
            "DecisionTree", {key: params[key] for key in ("maxDepth", "maxBins")}
        )
        metadata_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(num_trees)]
        metadata_df = create_literal_df(
            spark, metadata_rows, "treeID int, metadata string, weights double"
        )
        metadata_df.write.parquet(f"{path}/treesMetadata")
        forest_metadata = build_metadata(
            "RandomForest", params, numTrees=num_trees, **shape
        )
        files.write_bytes(
            spark, f"{path}/metadata/part-00000", forest_metadata.encode()
        )
        return subforest._publish(spark)

    def load(self, spark: SparkSession) -> Model:
        """Load the model. It stays in driver memory for as long as it is referenced."""
        java_class = (
            spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel
        )
        model = Model(java_class.load(f"{self.folder}/{self.model}"))
        model._transfer_params_from_java()
        return model

    def _publish(self, spark: SparkSession) -> "Grove":
        files.write_next_version(
            spark, self.folder, ".json", json.dumps(asdict(self)).encode()
        )
        return self


def _generate_model_name() -> str:
    return f"model-{uuid.uuid4().hex[:8]}"


def max_subforests_in_memory(spark: SparkSession, tree_rows: int) -> int:
    """Return how many sub-forests of this size fit in half of the driver heap."""
    return (
        spark._jvm.Runtime.getRuntime().maxMemory()
        // 2
        // (_BYTES_PER_TREE_ROW * tree_rows)
    )


def run_tree_jobs(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    tree_rows: int,
    most: int = _MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run jobs that hold trees on the driver, with concurrency limited by memory and by `most`.

    `tree_rows` is the size of the largest job: its tree count times the training rows per tree, or
    `ROWS_PER_NODE` times its node count if that is known.
    """
    concurrency = min(
        _MAX_CONCURRENT_JOBS, most, max_subforests_in_memory(spark, tree_rows)
    )
    return run_concurrently(spark, jobs, max(1, concurrency))
