"""Shared test helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright import Model, Project, Table


def day(number: int) -> date:
    """Return the date for the given day of January 2024."""
    return date(2024, 1, number)


def at(number: int, hour: int = 0) -> datetime:
    """Return the timestamp for the given day and hour in January 2024."""
    return datetime(2024, 1, number, hour)


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples, treating NaN values as equal."""
    records = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(math.nan if v != v else v for v in record) for record in records
    )


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def list_data_files(table: Table) -> set[str]:
    """Return data file paths relative to the table directory. Each write uses new file names."""
    table_dir = Path(urlparse(table.warehouse.location).path) / table.name
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*")}


def with_in_place_change(project: Project, model: Model) -> Project:
    """Return a project in which the updated model keeps using its existing table."""
    return project.with_models(model).with_tables(project.table_names)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float values first, so small floating-point errors don't affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [repr(value) for value in row if not isinstance(value, float)]
        float_keys = [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]
        return exact_keys, float_keys

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    expected = run_duckdb(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sort_rows(actual_df.toArrow())
    expected_rows = _sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_match, a, b))
    ]
    assert (len(actual_rows), mismatches[:2]) == (len(expected_rows), [])
