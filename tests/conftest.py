import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from planlens.operators.ordered import MAX_GROUP_ROWS
from planlens.session import REQUIRED_SETTINGS, build_session
from tests.builders import settings, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["own", "plain"])
def any_session(request, spark) -> SparkSession:
    """Run the test with and without the library's required SQL settings."""
    if request.param == "own":
        return spark
    default_session = spark.newSession()
    assert all(default_session.conf.get(key) == "false" for key in REQUIRED_SETTINGS)
    return default_session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables, large enough to test estimates and models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, ties, duplicates and malformed responses."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Force large-data code paths on small inputs: disable auto-broadcast and split every group."""
    overrides = {
        MAX_GROUP_ROWS: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.optimizer.windowGroupLimitThreshold": "3",
    }
    with settings(spark, overrides):
        yield
