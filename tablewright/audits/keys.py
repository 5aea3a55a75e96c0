"""Cross-row audits: uniqueness, sequences, ranges and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tablewright.audits.base import Audit, CrossTableAudit, QueryAudit
from tablewright.expressions import Expression, KeyPairs, Names, as_list, as_key_mapping
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import following, previous_value, row_number, scan
from tablewright.operators.rows import union_all


def unique_values(*columns: str, order_by: Sequence[Expression] = ()) -> QueryAudit:
    """Flag duplicate values after their first occurrence, checking each column independently.

    Nulls are treated as equal. Violating rows are returned with ``column_name``, ``column_value``
    and their ``occurrence`` number in ``order_by`` order. Counting violations requires only one
    aggregation per column.
    """

    def find_duplicates(df: DataFrame, column: str) -> DataFrame:
        numbered_df = scan(
            df, column, as_list(order_by) or [column], {"occurrence": row_number()}
        )
        return numbered_df.filter("occurrence > 1").select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("column_value"),
            "*",
        )

    def find_violations(df: DataFrame) -> DataFrame:
        return union_all(find_duplicates(df, column) for column in columns)

    def count_violations(df: DataFrame) -> DataFrame:
        counts_df = union_all(
            df.groupBy(column).agg(count("*").alias("_rows")).select("_rows")
            for column in columns
        )
        return counts_df.selectExpr("coalesce(sum(_rows - 1), 0) AS violations")

    return QueryAudit("unique_values", find_violations, count_violations)


def unique_combination(*columns: str) -> QueryAudit:
    """Flag each duplicated combination of column values, along with its ``row_count``."""

    def find_violations(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*columns)
            .agg(count("*").alias("row_count"))
            .filter("row_count > 1")
        )

    return QueryAudit("unique_combination", find_violations)


def sequential_values(column: str, step: Any = 1) -> QueryAudit:
    """Flag gaps and duplicates: rows whose value is not ``previous_value`` plus ``step``.

    The whole table is treated as one sequence, but the sort is distributed across tasks.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        non_null_df = df.filter(col(column).isNotNull())
        lagged_df = scan(
            non_null_df, [], [column], {"previous_value": previous_value(column)}
        )
        return lagged_df.filter(col(column) != col("previous_value") + lit(step))

    return QueryAudit("sequential_values", find_violations)


def exclusive_ranges(lower: str, upper: str, key: Names = ()) -> QueryAudit:
    """Flag ranges that have a 'null_bound', are 'inverted' or 'overlap' the next range for the key.

    Adjacent ranges may share a boundary. Violating rows are returned with ``next_<lower>`` and
    ``problem`` columns. Without a key, the whole table is treated as one sequence. Ties between
    identical ranges are broken by the remaining scalar columns.
    """
    keys, next_lower = as_list(key), f"next_{lower}"

    def find_violations(df: DataFrame) -> DataFrame:
        tie_breakers = [
            col(name)
            for name, data_type in df.dtypes
            if name not in (*keys, lower, upper) and "<" not in data_type
        ]
        violation_type = (
            when(col(lower).isNull() | col(upper).isNull(), "null_bound")
            .when(col(lower) > col(upper), "inverted")
            .when(col(upper) > col(next_lower), "overlap")
        )
        lead_df = scan(
            df, keys, [lower, upper, *tie_breakers], {next_lower: following(lower)}
        )
        return lead_df.withColumn("problem", violation_type).filter(
            "problem IS NOT NULL"
        )

    return QueryAudit("exclusive_ranges", find_violations)


def foreign_key(parent: DataFrame | str, on: KeyPairs) -> Audit:
    """Flag rows whose non-null foreign key has no match in the parent table.

    When the audit is declared on a model, ``parent`` may be the name of another model or source in
    the project.
    """
    if isinstance(parent, str):
        return CrossTableAudit(
            "foreign_key", parent, lambda parent_df: foreign_key(parent_df, on)
        )
    join_keys = as_key_mapping(on)

    def find_violations(df: DataFrame) -> DataFrame:
        parent_keys_df = parent.select(*join_keys.values()).distinct()
        return lookup(
            df.dropna(subset=list(join_keys)), parent_keys_df, join_keys, "left_anti"
        )

    return QueryAudit("foreign_key", find_violations)
