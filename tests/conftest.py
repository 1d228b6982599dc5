"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from daymark.session import build_session
from daymark.sinks.catalog import TableLocation
from daymark.sinks.workspace import unique_name
from tests.tables import make_adversarial_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a non-UTC time zone with a DST transition on the default report date."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("daymark tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with a few thousand accounts."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of tables at 10x the sample size, enough to make sketches approximate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Directory of small adversarial tables with nulls, duplicates, hot keys and edge values."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **make_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request):
    """Data directory parametrized over the three small datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def location(tmp_path):
    """Catalog table location unique to the current test."""
    return TableLocation(str(tmp_path / "history"), "analytics", unique_name("history"))
