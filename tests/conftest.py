"""Shared fixtures for the Spark session and the test input and output directories."""

import os

import pytest

from cartilha.operators.joins import BROADCAST_LIMIT_SETTING
from cartilha.session import build_session
from cartilha.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import get_physical_plan

# With tables this small, test runtime is dominated by startup, compilation and file I/O.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **TEST_SPARK_CONFIG,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and partition coalescing so small tables use large-table plans."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    return plans
