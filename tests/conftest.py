"""Shared Spark session and data set fixtures."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import DataSet, get_data_dir, write_tables
from tremorlake.session import get_spark_session

DEFAULT_DATA_SETS = ["awkward", "sf0.001"]

# The suite runs thousands of tiny jobs, so favour fast JIT compilation and process startup over peak throughput.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
LINUX_JVM_OPTIONS = f"{JVM_OPTIONS} -Djdk.lang.Process.launchMechanism=VFORK"
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        LINUX_JVM_OPTIONS if sys.platform == "linux" else JVM_OPTIONS
    )
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        action="append",
        help="'awkward', 'awkward-<seed>', or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        data_set_names = (
            metafunc.config.getoption("data_set", None) or DEFAULT_DATA_SETS
        )
        metafunc.parametrize("data", data_set_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Low enough that the most frequent id in the small data sets is treated as a hot key.
        "spark.tremorlake.hotKeyRows": "40",
    }
    session = get_spark_session("local[*]", FAST_STARTUP_CONF | conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> DataSet:
    """Provide each data set used to compare queries end to end with their reference SQL."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_data")
    if request.param.startswith("awkward-"):
        tables = awkward.tables(seed=int(request.param.removeprefix("awkward-")))
        return DataSet(spark, write_tables(tmp_path_factory.mktemp("awkward"), tables))
    return DataSet(spark, get_data_dir(request.param))


@pytest.fixture(scope="session")
def awkward_data(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataSet:
    return DataSet(
        spark, write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))
    )


@pytest.fixture(scope="session")
def larger_data(spark: SparkSession) -> DataSet:
    """Provide a data set with enough events to evaluate a fitted model."""
    return DataSet(spark, get_data_dir("sf0.01"))
