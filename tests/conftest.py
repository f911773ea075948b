import os
from pathlib import Path

import pytest

from foldspar.session import build_session
from tests.odd_tables import make_edge_case_tables, write_tables


def pytest_addoption(parser):
    help_text = "run the model queries on built tables instead of the standard ones"
    parser.addoption("--built-tables", action="store_true", help=help_text)


@pytest.fixture(scope="session")
def spark():
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the folder containing the standard tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the standard tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config options for the duration of one test."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs are partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
