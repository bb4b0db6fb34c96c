import os
from pathlib import Path

import pytest

from reelhouse.schemas import TABLE_SCHEMAS
from reelhouse.session import local_session, temporary_settings
from reelhouse.sources.warehouse import Warehouse
from tests.helpers import LOW_HOT_KEY_THRESHOLD_CONF, write_tables
from tests.odd_tables import EdgeCaseTables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR to run the queries on",
    )
    parser.addoption(
        "--odd-seed", type=int, default=1, help="the seed of the generated odd tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session, deliberately in a DST time zone: results must not depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def splitting(spark):
    with temporary_settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root, request):
    return f"{data_root}/{request.config.getoption('--scale')}"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, request):
    edge_cases = EdgeCaseTables(request.config.getoption("--odd-seed"))
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        {name: getattr(edge_cases, name)() for name in TABLE_SCHEMAS},
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
