import os

import pytest

from landfall.session import build_session
from landfall.sinks.tables import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a large UTC offset to expose time zone bugs. Each task gets two attempts."""
    session = build_session(
        "landfall-tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def landing():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_landing():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=3)


@pytest.fixture
def other_warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "other"), buckets=2)
