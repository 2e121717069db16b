import os

import pytest

from fourfold.session import build_session
from tests.support import odd_tables
from tests.support.checks import settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,odd-unbroadcast",
        help="data folders to run queries on",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.ROWS, [])
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def data_dir(request, data_root, odd_dir, empty_dir):
    """Return the directory of each dataset that queries are tested against."""
    dataset = request.param.removesuffix("-unbroadcast")
    if dataset != request.param:
        request.getfixturevalue("no_broadcasts")
    return {"odd": odd_dir, "empty": empty_dir}.get(dataset, f"{data_root}/{dataset}")
