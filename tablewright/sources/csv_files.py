"""Read CSV files of any size, splitting large files across tasks even with multiline fields."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tablewright.errors import SchemaError
from tablewright.expressions import Schema, as_schema
from tablewright.operators.evolution import is_widening
from tablewright.session import checkpoint
from tablewright.sources.csv import (
    INFERRED_TYPES,
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    column_names,
    infer_schema,
    parse_records,
    read_headers,
    cast_to_schema,
)
from tablewright.sources.csv_records import assemble_records, stage_record_parts
from tablewright.tables import Table, migrate
from tablewright.tables.storage import StagedRows

_BROADCAST_HEADER_BYTES = 16 << 20


@dataclass(frozen=True)
class CsvFiles:
    """A source of CSV files under a path, with declared ``columns`` or else ``inferred`` types.

    Each file's first record is its header. Columns are matched by name, ignoring order and case.
    A declared column must be in every header; an inferred column is null for files that lack it.
    Short records are padded with nulls. An unclosed quote or a record with more fields than its
    header is an error. Lines end with LF or CRLF, unless the format specifies another terminator.
    """

    path: str
    columns: Schema | None = None
    csv: CsvFormat = DEFAULT_CSV_FORMAT
    inferred: Sequence[DataType] = INFERRED_TYPES
    multiline: bool = False
    """Whether quoted fields may contain line breaks. Requires an extra scan of the files."""
    skip_blank_lines: bool = False
    """If false, a blank line produces an all-null record."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records via a staged copy that remains in the shared scratch directory."""
        return self._parse(self._stage(spark).rows)

    def load_into(self, table: Table) -> None:
        """Overwrite a table with the CSV records. On failure, its rows are left unchanged.

        Inferred columns keep their stored types as long as the new values fit. Schema evolution
        adds columns and widens types as needed; lossy changes are rejected.
        """
        stored_schema = table.schema if table.exists else None
        staged_parts = self._stage(table.spark)
        try:
            with _translate_schema_errors():
                df = self._parse(staged_parts.rows, stored_schema)
                if stored_schema:
                    migrate(table, _widen_to_stored_schema(df.schema, stored_schema))
                table.replace(df)
        finally:
            staged_parts.discard()

    def _stage(self, spark: SparkSession) -> StagedRows:
        return stage_record_parts(
            spark, self.path, self.csv, self.multiline, self.skip_blank_lines
        )

    def _parse(
        self, parts: DataFrame, stored_schema: StructType | None = None
    ) -> DataFrame:
        header_lines, records = assemble_records(parts, self.csv)
        headers = checkpoint(read_headers(header_lines, self.csv, keep_case=True))
        declared_schema = None if self.columns is None else as_schema(self.columns)
        names = declared_schema.names if declared_schema else column_names(headers)
        if not names:
            raise SchemaError(
                f"There is no header under {self.path} to take the columns from"
            )
        headers = _broadcast_if_small(headers, len(names))
        raw_df = parse_records(
            records, headers, names, self.csv, is_strict=declared_schema is not None
        )
        with _translate_schema_errors():
            schema = declared_schema or infer_schema(
                raw_df, self.inferred, earlier=stored_schema
            )
        return cast_to_schema(raw_df, schema, is_declared=declared_schema is not None)


def scan_csv(spark: SparkSession, path: str, *args: Any, **options: Any) -> DataFrame:
    """Read the files under a path using :class:`CsvFiles`."""
    return CsvFiles(path, *args, **options).read(spark)


def _broadcast_if_small(headers: DataFrame, num_columns: int) -> DataFrame:
    """Add a broadcast hint to the headers, unless there are too many files to broadcast.

    Spark overestimates their size and may shuffle the records by file first, sending an entire
    large file to one task. The broadcast holds each file's name plus four bytes per column index.
    """
    size_bytes = (
        headers.selectExpr(f"sum(octet_length(file_name) + {4 * num_columns})").first()[
            0
        ]
        or 0
    )
    return (
        headers.hint("broadcast") if size_bytes <= _BROADCAST_HEADER_BYTES else headers
    )


def _widen_to_stored_schema(
    source_schema: StructType, stored_schema: StructType
) -> StructType:
    stored_types = {column.name.lower(): column.dataType for column in stored_schema}
    schema = StructType()
    for column in source_schema:
        stored_type = stored_types.get(column.name.lower(), column.dataType)
        schema.add(
            column.name,
            (
                stored_type
                if is_widening(column.dataType, stored_type)
                else column.dataType
            ),
        )
    return schema


@contextmanager
def _translate_schema_errors() -> Iterator[None]:
    """Re-raise data validation errors from Spark tasks as :class:`SchemaError`."""
    try:
        yield
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SchemaError(error.getMessageParameters()["errorMessage"]) from error
