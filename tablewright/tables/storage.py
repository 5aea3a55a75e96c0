"""Warehouse metadata and staging storage on any file system that Spark supports."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The largest power of two within Spark's default limit.
MAX_BUCKETS = 65_536


class MetadataStore:
    """Reads and writes the small JSON metadata documents stored alongside the tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path_class = self._hadoop.Path
        root = self._path_class(location)
        file_system = root.getFileSystem(self._configuration)
        self.location: str = file_system.makeQualified(root).toString()
        self._is_local = self.location.startswith("file:")
        # Bypass local checksum files, which cannot be renamed atomically with their documents.
        self.file_system = (
            file_system.getRawFileSystem() if self._is_local else file_system
        )
        self.lock = threading.RLock()

    def path(self, relative_path: str) -> Any:
        return self._path_class(f"{self.location}/{relative_path}")

    def is_at(self, uri: str) -> bool:
        return self._path_class(unquote(uri)).toString() == self.location

    def names(self, folder: str) -> list[str]:
        """List the names of the documents in a subdirectory."""
        statuses = self.file_system.globStatus(self.path(f"{folder}/*.json")) or []
        return [status.getPath().getName().removesuffix(".json") for status in statuses]

    def read(self, name: str) -> dict[str, Any] | None:
        path = self.path(f"{name}.json")
        with self.lock:
            if not self.file_system.exists(path):
                return None
            stream = self.file_system.open(path)
            try:
                return json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()

    def write(self, name: str, document: dict[str, Any]) -> None:
        """Write a document to a temp file and rename it, so readers never see a partial write."""
        temp_path = self.path(f"{name}.draft")
        path = self.path(f"{name}.json")
        with self.lock:
            stream = self.file_system.create(temp_path, True)
            try:
                stream.write(json.dumps(document, indent=1).encode())
            finally:
                stream.close()
            if not (self._is_local and self.file_system.rename(temp_path, path)):
                self._rename_over(temp_path, path)

    def keep(self, name: str, document: dict[str, Any]) -> None:
        """Write a document only if it differs from the stored version."""
        with self.lock:
            if self.read(name) != document:
                self.write(name, document)

    def _rename_over(self, source_path: Any, target_path: Any) -> None:
        options = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._configuration
        )
        context.rename(source_path, target_path, options)


class BucketSpec(NamedTuple):
    """A Spark bucketing column and bucket count, for joins and aggregations without a shuffle."""

    key: str
    count: int


class StagedRows:
    """A DataFrame materialized in its own staging directory, invisible to table readers."""

    def __init__(
        self,
        folder: MetadataStore,
        rows: DataFrame,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ):
        staging_id, spark = uuid.uuid4().hex, folder.spark
        self._folder = folder
        self._own_path = folder.path(f"_staging/{staging_id}")
        self.location: str = self._own_path.toString()
        if buckets is None:
            rows.write.parquet(
                self.location, mode="errorifexists", partitionBy=partition_by
            )
            self.rows = spark.read.schema(rows.schema).parquet(self.location)
            return
        # Bucketed reads need a catalog table, which can be dropped once the plan is resolved.
        temp_table = f"staged_{staging_id}"
        writer = rows.write.bucketBy(min(buckets.count, MAX_BUCKETS), buckets.key)
        writer = writer.options(path=self.location, compression="zstd")
        writer.saveAsTable(temp_table, "parquet", "errorifexists", partition_by)
        self.rows = spark.table(temp_table)
        spark.sql(f"DROP TABLE {temp_table}")

    def discard(self) -> None:
        """Delete the staging directory created by this instance."""
        self._folder.file_system.delete(self._own_path, True)


@contextmanager
def staged(folder: MetadataStore, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame once, yield the staged copy, and delete it on exit."""
    staged_rows = StagedRows(folder, rows)
    try:
        yield staged_rows.rows
    finally:
        staged_rows.discard()
