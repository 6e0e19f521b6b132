import os

import pytest

from salesflow.session import configure_session, session_builder
from tests.odd_tables import EdgeCaseRowGenerator
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        # All jobs share one session, so their compiled code exceeds the JVM's default code cache size.
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


def get_sample_path(name):
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_dir, name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseRowGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out put")
