"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import hypothesis
import pytest

from linkloom.core import scratch
from linkloom.core.session import get_or_create_session
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import LARGE_INPUT_CONFIG, settings

# Spark competes with the property tests for CPU, so per-example timings are unreliable.
hypothesis.settings.register_profile(
    "beside_spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "linkloom-tests",
        # Four cores, with one retry per task.
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return the path to a copy of the small dataset with edge-case rows added."""
    folder = tmp_path_factory.mktemp("odd")
    copy_with_edge_case_rows(Path(small_dir), folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    """Force large-input query plans by disabling broadcasts and enabling hot key detection."""
    with settings(spark, LARGE_INPUT_CONFIG):
        yield


@pytest.fixture
def stored_tables(monkeypatch):
    """Return a list that records every scratch table written during the test."""
    tables, original_write = [], scratch._write

    def write_and_record(*args):
        table, metrics = original_write(*args)
        tables.append(table)
        return table, metrics

    monkeypatch.setattr(scratch, "_write", write_and_record)
    return tables
