"""Spark session utilities: shared storage, checkpointing, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tellscope.errors import DataCheckError, UsageError

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning overhead, since training and streaming rerun the same small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CONCURRENT_JOBS = 8
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 128 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs do not depend on them."""
    builder = SparkSession.builder.appName("tellscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise UsageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tellscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising `DataCheckError` if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise DataCheckError(f"expected at most {limit} {description}, found more")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a non-empty sequence of literal rows."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(fields.names, zip(*rows)))), fields
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def should_repartition(df: DataFrame) -> bool:
    """Return whether `df` is a batch DataFrame too small for its scan to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        not df.isStreaming
        and estimate_size_bytes(df) < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame by `key` so that expensive per-row work uses all cores.

    Skips the shuffle for inputs whose scan already uses all cores, for streams (whose size is
    unknown), and for inputs repartitioned upstream. The optimizer can underestimate the latter,
    for example when tasks have expanded paths into file contents.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not should_repartition(df):
        return df
    plan_node = df._jdf.queryExecution().analyzed()
    while plan_node.nodeName() != "RepartitionByExpression":
        if plan_node.children().isEmpty():
            return df.repartition(num_cores, key)
        plan_node = plan_node.children().head()
    return df


def run_concurrently(
    spark: SparkSession,
    calls: Iterable[Callable[[], T]],
    at_once: int = _CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs on up to `at_once` threads and return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]
