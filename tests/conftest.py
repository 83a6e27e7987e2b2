import os
from contextlib import chdir
from pathlib import Path

import pytest

from reelcast.session import build_session
from tests import awkward_data
from tests.support import movie, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session so that tests catch results that depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start in an empty directory so that Python workers can't import the package from it, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_data.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def tiny(tmp_path_factory) -> str:
    """Write a dataset small enough to verify by hand. Rating 6 has no matching user and rating 7 no matching movie."""
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        ratings=[
            (1, 1, 10, 5, 1000),
            (2, 1, 11, 3, 1001),
            (3, 2, 10, 4, 1002),
            (4, 2, 12, 1, 1003),
            (5, 3, 13, None, 1004),
            (6, 9, 10, 5, 1005),
            (7, 1, 99, 5, 1006),
        ],
        movies=[
            movie(10, "01-Jan-1995", "Comedy", "Drama", title="Café"),
            movie(11, "1-feb-1990", "Action"),
            movie(12, "31-Feb-1990"),
            movie(13, "05-Mar-1980", "unknown"),
        ],
        users=[
            (1, 7, "M", "student", "00123"),
            (2, 10, "F", "other", "T8H1N"),
            (3, 11, "M", "writer", "55105"),
            (4, 65, "F", None, "94043"),
        ],
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that rows stay spread across partitions, as in a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"
