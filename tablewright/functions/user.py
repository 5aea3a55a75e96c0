"""User-defined functions (UDFs and UDTFs) that SQL models can call by name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf, arrow_udtf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tablewright.expressions import as_schema, quoted
from tablewright.session import register_pickle_by_value

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SqlFunction:
    """A UDF whose body is a SQL expression.

    Spark inlines the body at each call, so it is optimized and compiled like any other expression.
    """

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession, temporary: bool = True) -> None:
        """Register the function in the session, or persist it in the current database."""
        spark.sql(
            f"CREATE OR REPLACE {'TEMPORARY' if temporary else ''} "
            f"FUNCTION {quoted(self.name)}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )


@dataclass(frozen=True)
class PythonFunction:
    """A Python UDF, for logic that cannot be expressed in SQL.

    Values are sent to the executors' Python workers in Arrow batches and bypass pandas, so nulls
    and 64-bit integers are preserved. The body receives one value per parameter, cast to the
    declared type and with ``None`` for null. If ``vectorized``, it receives Arrow arrays and
    returns an Arrow array. A result that does not fit the declared return type fails the job.
    """

    name: str
    parameters: str
    returns: str
    body: Callable[..., Any]
    vectorized: bool = False

    def __post_init__(self) -> None:
        if not self.parameters.strip():
            raise ValueError(
                f"{self.name} needs a parameter; a constant can be a model's variable"
            )

    def register(self, spark: SparkSession) -> None:
        """Register the UDF in the session. It cannot be persisted in a catalog or a view."""
        name = self.name
        body = self.body
        vectorized = self.vectorized
        input_types = to_arrow_schema(as_schema(self.parameters)).types
        return_type = DataType.fromDDL(self.returns)
        arrow_type = to_arrow_type(return_type)

        def evaluate_batch(*columns: pa.Array) -> pa.Array:
            arguments = _cast_arguments(name, columns, input_types)
            if vectorized:
                return body(*arguments).cast(arrow_type)
            return _to_arrow_lossless(
                list(map(body, *(column.to_pylist() for column in arguments))),
                arrow_type,
            )

        register_pickle_by_value()
        spark.udf.register(name, arrow_udf(evaluate_batch, return_type))


@dataclass(frozen=True)
class PythonTableFunction:
    """A Python table function (UDTF) that yields any number of output rows per input row.

    Call it as ``FROM name(TABLE(SELECT ...))``, with one column per parameter. ``returns`` is the
    schema of the yielded tuples. Rows are processed within their partitions, with no shuffle.
    Results are streamed in Arrow batches, so the output for one row need not fit in task memory.
    Values and types are handled as in :class:`PythonFunction`.
    """

    name: str
    parameters: str
    returns: str
    body: Callable[..., Iterable[Sequence]]

    def register(self, spark: SparkSession) -> None:
        """Register the UDTF in the session. It cannot be persisted in a catalog or a view."""
        name = self.name
        body = self.body
        return_schema = as_schema(self.returns)
        input_types = to_arrow_schema(as_schema(self.parameters)).types
        arrow_schema = to_arrow_schema(return_schema)

        class UdtfHandler:
            def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
                arguments = (
                    column.to_pylist()
                    for column in _cast_arguments(name, batch.columns, input_types)
                )
                rows = (row for results in map(body, *arguments) for row in results)
                while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                    columns = zip(
                        zip(*chunk, strict=True), arrow_schema.types, strict=True
                    )
                    arrays = [
                        _to_arrow_lossless(list(values), arrow_type)
                        for values, arrow_type in columns
                    ]
                    yield pa.table(arrays, arrow_schema.names)

        register_pickle_by_value()
        spark.udtf.register(name, arrow_udtf(UdtfHandler, returnType=return_schema))


Function = SqlFunction | PythonFunction | PythonTableFunction


def python_function(
    parameters: str, returns: str, *, vectorized: bool = False
) -> Callable[[Callable[..., Any]], PythonFunction]:
    """Declare a function as a :class:`PythonFunction` of the same name."""
    return lambda body: PythonFunction(
        body.__name__, parameters, returns, body, vectorized
    )


def python_table_function(
    parameters: str, returns: str
) -> Callable[[Callable[..., Iterable[Sequence]]], PythonTableFunction]:
    """Declare a generator as a :class:`PythonTableFunction` of the same name."""
    return lambda body: PythonTableFunction(body.__name__, parameters, returns, body)


def _cast_arguments(
    name: str, columns: Sequence[pa.Array], input_types: list[pa.DataType]
) -> list[pa.Array]:
    if len(columns) != len(input_types):
        raise TypeError(
            f"{name} takes {len(input_types)} arguments, not {len(columns)}"
        )
    return [column.cast(arrow_type) for column, arrow_type in zip(columns, input_types)]


def _to_arrow_lossless(results: list, arrow_type: pa.DataType) -> pa.Array:
    """Build an Arrow array, raising where Arrow would silently drop a fraction or time of day."""
    converted = pa.array(results, arrow_type)
    if (
        pa.types.is_integer(arrow_type) or pa.types.is_date(arrow_type)
    ) and converted.to_pylist() != results:
        raise ValueError(f"A result does not fit its declared type, {arrow_type}")
    return converted
