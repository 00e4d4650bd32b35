"""Shared fixtures: the Spark session and source directories for end-to-end query tests."""

import os

import pytest

from cabcarbon.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), records=1200)


@pytest.fixture(scope="session")
def tripless_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tripless"), records=0)
