import os

import pytest

from tests.helpers import load, write_table
from tests.odd_rows import make_edge_case_tables
from tickerlake import schemas
from tickerlake.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a directory containing the sample tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name, rows in make_edge_case_tables().items():
        write_table(output_dir, name, load(sample_dir, name) + rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLE_SCHEMAS:
        write_table(output_dir, name, [])
    return str(output_dir)


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
