"""Shared Spark and sample data fixtures. TEST_DATA_DIR contains one folder per scale factor."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pigeonhole.schemas import TABLE_SCHEMAS
from pigeonhole.session import build_session
from tests.building import write_tables
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which costs more time than it saves on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> dict[str, list[dict]]:
    """Return the rows of the smallest sample dataset plus edge cases, keyed by table name."""
    folder = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS[name]
        for name in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def sample_dir(
    spark: SparkSession, sample: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the :func:`sample` tables to a temporary folder and return its path."""
    return write_tables(tmp_path_factory.mktemp("sample"), **sample)


@pytest.fixture
def workspace(tmp_path: Path) -> str:
    """Return a fresh workspace path that needs both URI and glob escaping."""
    return str(tmp_path / "work space[1]")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark options the session has not set, and unset them on teardown."""
    keys = []

    def set_option(key: str, value: object) -> None:
        keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in keys:
        spark.conf.unset(key)
