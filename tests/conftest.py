"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from civitide.session import build_session

pytest.register_assert_rewrite("tests.support")


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run one plan test first to start the background runs, and defer the other plan tests to the end."""
    plan_tests = [item for item in items if "plan_results" in item.fixturenames]
    items[:] = [
        *plan_tests[:1],
        *[item for item in items if item not in plan_tests],
        *plan_tests[1:],
    ]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        # Use a zone far from both UTC and the transit network's to expose time zone dependencies.
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Limit JIT compilation, since compile time dominates across thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("civitide tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _tables(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the path to generated tables with nulls, duplicate rows and duplicate keys. It may not exist."""
    return _tables("odd")
