"""Tests for scratch paths, checkpoint directories and concurrent job execution."""

from types import SimpleNamespace

import pytest

from tellscope import runtime
from tellscope.errors import UsageError


def mock_session_without_checkpoint_dir(master: str):
    """Return a mock SparkSession with no checkpoint directory configured."""
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (runtime.new_scratch_path(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", runtime.get_checkpoint_dir(spark))
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_explicit_checkpoint_dir(master):
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert runtime.get_checkpoint_dir(session) == runtime.get_checkpoint_dir(session)


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    jobs = [lambda n=n: (n, sc.getLocalProperty("owner")) for n in range(12)]
    assert runtime.run_concurrently(spark, jobs) == [(n, "test") for n in range(12)]
