"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlake.settings import MAX_BROADCAST_BYTES, SLICE_ROWS, SPARE_FILES, TASK_ROWS
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the Python process's time zone. The session uses a different one, with daylight saving,
    # to catch any result that depends on the session time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use low thresholds so that small tables exercise the code paths meant for large ones.
        .config(SLICE_ROWS.key, "40")
        .config(TASK_ROWS.key, "20000")
        .config(MAX_BROADCAST_BYTES.key, "1200")
        .config(SPARE_FILES.key, "3")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


def _shared_tables_path(scale):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(data_dir, scale))


@pytest.fixture(scope="session")
def small_tables():
    return _shared_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _shared_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
