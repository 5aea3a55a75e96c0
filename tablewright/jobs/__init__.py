"""Data pipeline jobs built on the library.

A job is a function that takes a Spark session and a data directory (see
:mod:`tablewright.jobs.datasets`) and returns a DataFrame. Jobs that write tables use a new
warehouse under the cluster's shared checkpoint directory. ``sql/<job>.sql`` defines each job's
expected result as a single DuckDB query, which the tests compare against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover all jobs in this package and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def expected_sql(job_name: str) -> str | None:
    """Return the DuckDB query for a job's expected result, or ``None`` if it has none."""
    path = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
