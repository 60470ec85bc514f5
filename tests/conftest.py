import pytest

from tests import odd_rows
from tests.support import append_tables, planning_as_if_large, sample_data_dir
from waybook.session import build_session
from waybook.sources.tables import SCHEMAS

# Tests run thousands of tiny tasks, so using only the C1 JIT compiler is faster.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a time zone far from UTC to catch use of local time."""
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with planning_as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return append_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return append_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def sample():
    return sample_data_dir("sf0.01")
