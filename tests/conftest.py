"""Spark session and dataset fixtures shared by all tests."""

import os

import pytest

from rentspark.schemas import TABLE_SCHEMAS
from rentspark.session import create_local_session
from tests.support.odd_crawl import CrawlFuzzer
from tests.support.tables import Tables, append_to_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, to expose any dependence on the session time zone."""
    overrides = {
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # No test runs long enough to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_local_session(overrides=overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample():
    """A realistic crawl with about 1,400 detail documents."""
    return Tables(get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def large_sample():
    """A crawl ten times the size of `sample`, large enough for model training."""
    return Tables(get_sample_dir("sf0.1"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """A synthetic crawl with edge-case values, ties, duplicates and one hot offer key."""
    return Tables(
        append_to_tables(tmp_path_factory.mktemp("odd"), **CrawlFuzzer(seed=1).tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset in which every table is empty."""
    return Tables(
        append_to_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
        )
    )
