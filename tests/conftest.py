import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import LARGE_DATA_CONF, configured


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs, so planning and codegen dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: table.slice(0, 0) for name, table in odd_tables.build().items()}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def large_data_plans(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_history(spark):
    """An eight-row history, small enough to verify every statistic by hand."""
    rows = [
        (0, 3, 1, 1, 10, 100, 7, 1, 1, 0),
        (1, 3, 1, 1, 10, 100, 8, 2, 0, 2),
        (2, 3, 1, 1, 11, 101, 7, 3, 0, 3),
        (3, 3, 2, 2, 11, 102, 8, 12, 2, 10),
        (4, 4, 2, 1, 10, 100, 7, 5, 0, 5),
        (5, 4, 2, 2, 11, 101, 8, 8, 1, 7),
        (6, 4, 1, 2, 12, 103, 7, 44, 4, 40),
        (7, 4, 2, 1, 10, 100, 8, 4, 0, 4),
    ]
    return spark.createDataFrame(odd_tables.table(rows, odd_tables.HISTORY_SCHEMA))


@pytest.fixture(scope="session")
def tiny_requests(spark):
    """Requests with all IDs known, one unseen, all unseen, the first row's IDs, and all null."""
    rows = [
        (0, 10, 1, 1, 10, 100, 7),
        (1, 10, 2, 2, 12, 999, 8),
        (2, 10, 9, 9, 99, 999, 99),
        (3, 11, 1, 1, 10, 100, 7),
        (4, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(odd_tables.table(rows, odd_tables.REQUEST_SCHEMA))
