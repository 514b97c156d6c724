"""Fixtures shared by all tests."""

import pytest

from tests.support import sample_dir
from tillmart.session import create_local_session
from tillmart.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a time zone with daylight saving time to expose time zone dependencies."""
    session = create_local_session(
        4, "4g", {"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Keep small inputs in multiple shuffle partitions so that groups span partition boundaries."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )
