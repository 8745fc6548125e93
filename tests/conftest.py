"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tellscope.plans.dataset import Dataset
from tellscope.runtime import build_session
from tests import made_up

# Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    for key, value in LARGE_DATA_SETTINGS.items():
        set_conf(key, value)


@pytest.fixture(scope="session")
def tables():
    """Return a function that resolves a dataset name to its directory under TEST_DATA_DIR."""

    def get_data_dir(name):
        if "TEST_DATA_DIR" not in os.environ:
            hint = (
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
            pytest.fail(hint, pytrace=False)
        data_dir = Path(os.environ["TEST_DATA_DIR"], name)
        if name == "odd" and not data_dir.is_dir():
            pytest.skip("TEST_DATA_DIR has no copy of the tables with odd rows")
        return str(data_dir)

    return get_data_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small_study(spark, tmp_path_factory):
    """Create a synthetic dataset of 48 valid images and a few invalid rows."""
    return Dataset.in_folder(
        spark, made_up.write_test_study(tmp_path_factory.mktemp("study"))
    )
