"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples

pytest.register_assert_rewrite("tests.comparing")

# The tests run thousands of tiny Spark jobs, so query planning and compilation dominate the runtime.
FAST_STARTUP_CONFIG = {
    "spark.default.parallelism": "1",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=FAST_STARTUP_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
