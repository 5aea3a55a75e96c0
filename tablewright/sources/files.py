"""Read externally written files and detect changes from their storage metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablewright.expressions import Schema


@dataclass(frozen=True)
class Files:
    """A file source that is listed again on every read, so each run sees the current files."""

    path: str
    format: str = "parquet"
    schema: Schema | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files. Each is processed once on arrival; later modifications are ignored."""
        schema = self.schema or self.read(spark).schema
        return spark.readStream.load(self.path, self.format, schema, **self.options)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modified_micros`` of all data files under a path.

    No files are opened. Raises an error if the path does not exist.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS path",
        "length",
        "unix_micros(modificationTime) AS modified_micros",
    )


def get_storage_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under a path is added, modified or removed.

    The latest modification time alone would miss deletions and files moved into the directory.
    """
    digest = "bit_xor(xxhash64(path, length, modified_micros))"
    stats = (
        list_files(spark, path)
        .selectExpr("count(*)", "max(modified_micros)", digest)
        .first()
    )
    return "{} files, modified {}, digest {}".format(*stats)
