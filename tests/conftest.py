"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from skytally.session import build_session
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    # A time zone with a half-hour offset and daylight saving time exposes expressions that are not pinned to UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.crossJoin.enabled": "false",
    # The tests run many small queries, so fast JIT compilation matters more than peak throughput.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
