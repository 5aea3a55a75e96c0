"""Read externally owned tables and conform them to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablewright.expressions import Schema
from tablewright.operators.columns import conform


@dataclass(frozen=True)
class ExternalTable:
    """A read-only external table.

    Declaring its columns protects models from upstream schema drift: extra columns are dropped,
    missing columns are null, and values that cannot be cast to the declared type become null.
    """

    source: str
    """A path, or a catalog table name if ``format`` is ``None``."""
    columns: Schema
    format: str | None = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**self.options)
        df = (
            reader.load(self.source, self.format)
            if self.format
            else reader.table(self.source)
        )
        return conform(df, self.columns, lenient=True)
