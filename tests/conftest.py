"""Shared fixtures for the Spark session, per-test warehouses and sample data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright import Warehouse, build_session
from tablewright.operators.ordering import CHUNK_ROWS_SETTING
from tablewright.operators.rows import create_literal_df
from tablewright.session import session_settings
from tests.odd_data import write_edge_case_copy

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_copy(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and row tuples."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def land(frame: Callable[..., DataFrame], tmp_path: Path) -> Callable[..., str]:
    """Return a helper that adds a Parquet file to a landing directory and returns the directory."""

    def add_file(schema: str, *rows: tuple, folder: str = "landing") -> str:
        frame(schema, *rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / folder)
        )
        return str(tmp_path / folder)

    return add_file


@pytest.fixture(params=["whole keys", "cut keys"])
def any_key_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default settings, then with a tiny chunk size to force key splitting."""
    settings = {CHUNK_ROWS_SETTING: "3"} if request.param == "cut keys" else {}
    with session_settings(spark, settings):
        yield
