"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from patronage.operators.joins import HOT_KEY_ROWS_SETTING
from patronage.session import build_session
from patronage.sources.schemas import TABLES
from patronage.sources.workspace import SMALL_TABLE_ROWS_SETTING
from tests.odd_tables import make_edge_case_tables
from tests.support import settings, write_tables

# Each example runs a Spark job over a list of values, so a few give good coverage and shrinking would take minutes.
hypothesis_settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, phases=["generate"]
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A session started outside the repository so that, as on a cluster, the package is not on the workers' path."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(
            "local[*]",
            {
                "spark.sql.shuffle.partitions": "8",
                "spark.driver.memory": "4g",
                "spark.ui.showConsoleProgress": "false",
            },
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Sample tables with about 150 customers."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data() -> str:
    """Sample tables with about 1,500 customers, enough to train models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    """Sample tables with about 15,000 customers."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Tables in which most rows are edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(params=["small_data", "odd_data"])
def any_data(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_table_plans(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs by lowering the hot-key threshold and treating no table as small."""
    thresholds = {
        HOT_KEY_ROWS_SETTING: 5,
        SMALL_TABLE_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark, thresholds | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield
