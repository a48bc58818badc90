"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import nullcontext

import pytest

from termloom.session import open_session
from tests.awkward import make_edge_case_tables, write_tables
from tests.helpers import simulate_large_data

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = open_session(
        # Use four cores and retry failed tasks once to mimic a cluster.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Thousands of tiny jobs run faster with the optimizing (C2) JIT compiler disabled.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request, spark):
    """Run a test with default settings, then with lookup tables too large to broadcast."""
    with (
        simulate_large_data(spark, 1) if request.param == "shuffled" else nullcontext()
    ):
        yield
