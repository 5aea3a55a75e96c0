"""Deduplication, set operations and row generation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    inline,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, TimestampNTZType

from tablewright.errors import SchemaError
from tablewright.expressions import (
    Expression,
    Names,
    Schema,
    as_column,
    as_list,
    as_schema,
    quoted,
)
from tablewright.functions.predicates import is_not_true
from tablewright.functions.times import LOSSLESS_TIMESTAMP_FORMATS, timestamp_literal
from tablewright.session import get_parallelism

Order = Column | str | Sequence[Column | str]
"""Sort keys, such as ``[F.desc_nulls_last("end_ts"), "id"]``."""

_NUMBERS_PER_BLOCK = 4_096


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame embedded in the query plan from a few records, such as a run report."""
    struct_type = as_schema(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(ArrayType(as_schema(schema)))))
        .limit(0)
    )


def paginate_distinct_values(
    df: DataFrame, expr: Expression, size: int = 1_000
) -> Iterator[list]:
    """Yield the sorted distinct values of an expression in pages of at most ``size``.

    Intended for values that each identify a separate job, such as extracts or datasets. A row
    with a null value would not belong to any job, so it raises an error.
    """
    values_df = df.select(as_column(expr).alias("value"))
    is_timestamp = isinstance(values_df.schema[0].dataType, TimestampNTZType)
    remaining_df = values_df
    while page := [
        row.value for row in remaining_df.distinct().orderBy("value").take(size)
    ]:
        if page[0] is None:
            raise ValueError(
                "Some rows have a null in the column that assigns them to a batch"
            )
        yield page
        if len(page) < size:
            return
        remaining_df = values_df.filter(
            values_df.value > (timestamp_literal if is_timestamp else lit)(page[-1])
        )


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def deduplicate(df: DataFrame, key: Names, order_by: Order) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value.

    Spark optimizes this pattern into a window group limit before and after the shuffle. Each task
    emits one row per key, so the rows of a skewed key are never all sent to one partition.
    """
    sort_keys = as_list(order_by)
    if not sort_keys:
        raise ValueError("Without an order, the row that is kept would be arbitrary")
    rank = F.row_number().over(Window.partitionBy(*as_list(key)).orderBy(*sort_keys))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def fail_on_duplicates(df: DataFrame, is_duplicate: Column, key: Names) -> DataFrame:
    """Fail the job, reporting the key, if a window expression flags any row as a duplicate."""
    key_text = struct(*map(quoted, as_list(key))).cast("string")
    message = concat(lit("Repeated key with no order to choose a row by: "), key_text)
    is_valid = assert_true(is_not_true("_is_repeat"), message).isNull()
    return df.withColumn("_is_repeat", is_duplicate).filter(is_valid).drop("_is_repeat")


def ensure_unique_key(
    df: DataFrame, key: Names, order_by: Order | None = None
) -> DataFrame:
    """Keep the first row per key by ``order_by``, or fail on duplicates if no order is given.

    Each task emits at most two rows per key. A join on the same key reuses the shuffle and the
    sort, so the check adds little overhead.
    """
    if order_by is not None:
        return deduplicate(df, key, order_by)
    row_number = F.row_number().over(Window.partitionBy(*as_list(key)).orderBy(lit(0)))
    first_two_df = df.withColumn("_copy_number", row_number).filter("_copy_number <= 2")
    return fail_on_duplicates(first_two_df, col("_copy_number") > 1, key).drop(
        "_copy_number"
    )


def latest_per_key(df: DataFrame, key: Names, time_col: str) -> DataFrame:
    """Return the latest row per key. Exact duplicates count once; any other tie fails the job."""
    row_struct = struct(*map(quoted, df.columns))
    row_hash = xxhash64(to_json(row_struct, LOSSLESS_TIMESTAMP_FORMATS))
    by_max_hash = struct(quoted(time_col), "_digest")
    by_min_hash = struct(quoted(time_col), F.expr("~_digest"))
    latest_df = (
        df.withColumn("_digest", row_hash)
        .groupBy(*as_list(key))
        .agg(
            max_by(row_struct, by_max_hash).alias("_row"),
            (max_by("_digest", by_max_hash) != max_by("_digest", by_min_hash)).alias(
                "_is_tied"
            ),
        )
        .select("_row.*", "_is_tied")
    )
    return fail_on_duplicates(latest_df, col("_is_tied"), key).drop("_is_tied")


def union_common(
    first_df: DataFrame,
    *other_dfs: DataFrame,
    distinct: bool = False,
    enabled: bool = True,
) -> DataFrame:
    """Union DataFrames on the columns that have the same name and type in all of them.

    Column order follows ``first_df``. If ``enabled`` is false, only its rows are returned, so a
    flag can disable the other inputs without changing the output schema.
    """
    common_columns = [
        quoted(name)
        for name, data_type in first_df.dtypes
        if all((name, data_type) in other_df.dtypes for other_df in other_dfs)
    ]
    if not common_columns:
        raise SchemaError("The tables share no column of the same name and type")
    if not enabled:
        return first_df.select(*common_columns)
    union_df = union_all(df.select(*common_columns) for df in (first_df, *other_dfs))
    return union_df.distinct() if distinct else union_df


def set_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of two DataFrames with ``in_left`` and ``in_right`` flags.

    A single aggregation gives the intersection and both differences. Comparison is null-safe.
    """
    tagged_df = union_all(
        df.withColumn("_is_left", lit(is_left))
        for df, is_left in ((left, True), (right, False))
    )
    return tagged_df.groupBy(*map(quoted, left.columns)).agg(
        F.expr("max(_is_left) AS in_left"), F.expr("NOT min(_is_left) AS in_right")
    )


def expand_range(
    df: DataFrame, first: Expression, last: Expression, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in ``[first, last]``, stored in ``output_col``.

    Long ranges are split into blocks and repartitioned before they are exploded, so no single
    task builds a large array or generates an entire long range.
    """
    block_end = f"least(_block + {_NUMBERS_PER_BLOCK - 1}, _last)"
    return (
        df.withColumns({"_first": as_column(first), "_last": as_column(last)})
        .filter("_first <= _last")
        .selectExpr(
            "*", f"explode(sequence(_first, _last, {_NUMBERS_PER_BLOCK})) AS _block"
        )
        .repartition(get_parallelism(df.sparkSession))
        .selectExpr(
            "*", f"explode(sequence(_block, {block_end})) AS {quoted(output_col)}"
        )
        .drop("_first", "_last", "_block")
    )
