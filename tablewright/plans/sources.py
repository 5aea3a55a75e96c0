"""Source types for a project's raw inputs, and the operations each type supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.files import Files, get_storage_fingerprint
from tablewright.tables import Table

Source = DataFrame | Files | CsvFiles | Table | str
"""A DataFrame, files, a stored table, or a SQL identifier such as ``db.t`` or ``parquet.`path```.
A view over a DataFrame or files is session-scoped: it can be read, but not published.
A source's location is part of the definition of each model that reads it; a DataFrame is
identified only by its key."""


def get_source_identifier(source: Source) -> str:
    """Return the string that identifies a source in the definitions of models that read it."""
    match source:
        case Table():
            return source.qualified_name
        case DataFrame():
            return ""
    return str(source)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source's current contents as a batch DataFrame."""
    match source:
        case Table():
            return source.read()
        case Files() | CsvFiles():
            return source.read(spark)
        case str():
            return spark.table(source)
    return source


def stream_source(spark: SparkSession, name: str, source: Source | None) -> DataFrame:
    """Read a source as a streaming DataFrame."""
    if not isinstance(source, Files):
        raise ValueError(
            f"To be read as a stream, {name} must be a source that is given as Files"
        )
    return source.stream(spark)


def get_source_fingerprint(spark: SparkSession, name: str, source: Source) -> str:
    """Return a fingerprint that changes whenever the source's files change."""
    match source:
        case Files(path=location) | CsvFiles(path=location) | Table(location=location):
            return get_storage_fingerprint(spark, location)
    raise ValueError(f"To tell when {name} changes, give it as Files or as a Table")
