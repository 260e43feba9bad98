"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tensortables.sources.storage import setting
from tests import odd_tables

# Hundreds of tiny queries run faster without the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries a failed task once, in a time zone far from UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            stack.enter_context(setting(spark, key, str(value)))

    with ExitStack() as stack:
        yield apply_settings


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and partition coalescing so small tables get large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir):
    """A data directory with a few dozen rows per table, mostly malformed rows or edge cases."""
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables(tiny_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir):
    """A data directory in which every table except ``model_params`` is empty."""
    models = {"model_params": odd_tables.read_model_params(tiny_dir)}
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
