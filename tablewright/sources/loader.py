"""Helpers for ingesting the output of a document loader.

The loader tags each document with a *load ID*: the load time in epoch seconds, as a string. It
normalizes nested lists into child rows, which reference their parent and have no load ID.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tablewright.expressions import (
    Expression,
    KeyPairs,
    Schema,
    as_column,
    as_key_mapping,
    as_schema,
)
from tablewright.functions.documents import parse_document, typed_member
from tablewright.functions.times import from_epoch_millis
from tablewright.operators.joins import lookup
from tablewright.operators.timerange import filter_time_range
from tablewright.periods import Period

_LOAD_ID_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def load_time(load_id: Expression) -> Column:
    """Convert a load ID to a timestamp rounded to the millisecond, or null if it is malformed."""
    load_id_col = as_column(load_id)
    epoch_seconds = when(
        load_id_col.rlike(_LOAD_ID_PATTERN), load_id_col.try_cast("decimal(14, 3)")
    )
    return from_epoch_millis((epoch_seconds * 1_000).cast("long"))


def filter_by_load_period(
    df: DataFrame, period: Period, load_id: str = "load_id"
) -> DataFrame:
    """Add a ``load_time`` column and keep the documents loaded within ``period``."""
    timestamped_df = df.withColumn("load_time", load_time(load_id))
    return filter_time_range(timestamped_df, "load_time", period)


def with_parent_load_time(
    child_df: DataFrame, parent_df: DataFrame, on: KeyPairs
) -> DataFrame:
    """Add the parent's ``load_time`` to each child row, dropping rows with no matching parent."""
    return lookup(
        child_df,
        parent_df.select(*as_key_mapping(on).values(), "load_time"),
        on,
        "inner",
    )


def with_json_fields(
    df: DataFrame,
    payload_col: str,
    schema: Schema,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract typed columns from a JSON payload, parsing it only once.

    ``paths`` maps column names to JSON paths; other columns use the top-level field of the same
    name. A type mismatch nulls only the affected column, while an invalid payload nulls all of them.
    """
    document = col("_document")
    extracted_columns = {
        field.name: typed_member(
            document,
            (paths or {}).get(field.name, f"$['{field.name}']"),
            field.dataType,
        )
        for field in as_schema(schema)
    }
    return (
        df.withColumn("_document", parse_document(payload_col))
        .withColumns(extracted_columns)
        .drop(document)
    )
