"""Shared fixtures for Spark sessions and raw table directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from frontage.runtime import (
    BROADCAST_BYTES,
    CUBE_POINTS,
    LINK_POINTS,
    ROWS_PER_TASK,
    TILE_POINTS,
    Threshold,
    build_session,
)
from frontage.sources.store import Store
from tests.made_up import (
    make_dirty_tables,
    make_blank_tables,
    make_single_row_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # On datasets this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session with thresholds low enough that small tables exercise the large-table code paths."""
    session = spark.newSession()
    for threshold, value in {
        BROADCAST_BYTES: 0,
        ROWS_PER_TASK: 5,
        TILE_POINTS: 16,
        CUBE_POINTS: 8,
        LINK_POINTS: 1,
    }.items():
        session.conf.set(threshold.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, which contain about 15,000 competitors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, ties and invalid values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("blank"), **make_blank_tables())


@pytest.fixture(scope="session")
def single_row_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("single"), **make_single_row_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Threshold | str, object], None]]:
    """Override a Spark setting for one test, typically to force a large-table code path on small inputs."""
    original_values = {}

    def set_conf(setting: Threshold | str, value: object) -> None:
        key = setting.key if isinstance(setting, Threshold) else setting
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
