"""Run user-defined Python functions on executors: per group, per chunk or as partial aggregates."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice, pairwise
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    pandas_udf,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tablewright.expressions import (
    Expression,
    Names,
    Schema,
    as_column,
    as_list,
    as_schema,
)
from tablewright.operators.rows import Order
from tablewright.session import register_pickle_by_value

State = TypeVar("State")

_KEYS_PER_BATCH = 500


def transform_groups(
    df: DataFrame,
    key: Names,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    returns: Schema,
) -> DataFrame:
    """Apply a pandas function to each key's group of rows. It may return any number of rows.

    Input columns are Arrow-backed, which preserves nulls and 64-bit integers. The result is cast
    to the ``returns`` schema, with missing columns set to null. Each group must fit in one task's
    memory, so pre-aggregate any data the function does not need at row level.
    """
    schema = as_schema(returns)
    arrow_schema = to_arrow_schema(schema)

    def transform(group: pa.Table) -> pa.Table:
        return _cast_to_schema(
            func(group.to_pandas(types_mapper=pd.ArrowDtype)), arrow_schema
        )

    register_pickle_by_value()
    return df.groupBy(*as_list(key)).applyInArrow(transform, schema)


def transform_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
    returns: Schema,
    *,
    key: Names = (),
    order_by: Order = (),
    piece_rows: int = 10_000,
) -> DataFrame:
    """Apply a function that takes an iterator of pandas chunks and yields pandas chunks.

    The function is called once per partition and may keep state between chunks. Each chunk has 1
    to ``piece_rows`` rows. All rows of a ``key`` go to the same partition, contiguous and sorted,
    so a chunk may contain many keys or only part of one. Spark handles sorting and spilling, so a
    key of any size needs memory for only one chunk, although its rows are processed sequentially
    in a single task. Without a key, the existing partitions are used and there is no shuffle.

    Input and output columns are converted as in :func:`transform_groups`.
    """
    keys, schema = as_list(key), as_schema(returns)
    arrow_schema = to_arrow_schema(schema)
    if piece_rows < 1 or (as_list(order_by) and not keys):
        raise ValueError(
            "A piece has at least one row, and an order holds only within a key"
        )
    if keys:
        df = df.repartition(*keys).sortWithinPartitions(*keys, *as_list(order_by))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + piece_rows].to_pandas(types_mapper=pd.ArrowDtype)
            for batch in batches
            for start in range(0, len(batch), piece_rows)
        )
        for pdf in func(chunks):
            yield from _cast_to_schema(pdf, arrow_schema).to_batches()

    register_pickle_by_value()
    return df.mapInArrow(transform, schema)


def aggregate_groups(
    df: DataFrame,
    key: Names,
    *,
    summarize: Callable[[pa.RecordBatch], State],
    merge: Callable[[State, State], State],
    finish: Callable[[State], Sequence],
    returns: Schema,
) -> DataFrame:
    """Run a Python aggregate, returning one row per key with the key and ``returns`` columns.

    ``summarize`` reduces a batch of one key's rows to a partial state, which can be any picklable
    value. ``merge`` combines two states and must be associative and commutative. ``finish``
    converts the final state to output values. Rows are aggregated map-side and only one state per
    partition and key is shuffled, so even a skewed key is processed in parallel. Null keys are
    grouped like any other value.
    """

    def aggregate_partial(batches: Iterator[pa.RecordBatch]) -> Sequence:
        return [pickle.dumps(reduce(merge, map(summarize, batches)))]

    def aggregate_final(batches: Iterator[pa.RecordBatch]) -> Sequence:
        states = (
            pickle.loads(state.as_py())
            for batch in batches
            for state in batch["_state"]
        )
        return finish(reduce(merge, states))

    keys = as_list(key)
    states = _aggregate_partitions(
        df, keys, aggregate_partial, as_schema("_state BINARY")
    )
    return _aggregate_partitions(
        states.repartition(*keys), keys, aggregate_final, as_schema(returns)
    )


def _aggregate_partitions(
    df: DataFrame,
    keys: list[str],
    agg_func: Callable[[Iterator[pa.RecordBatch]], Sequence],
    agg_schema: StructType,
) -> DataFrame:
    """Return one row per key and partition by streaming each key's batches to ``agg_func``."""
    schema = StructType([*df.select(*keys).schema, *agg_schema])
    arrow_schema = to_arrow_schema(schema)

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        hashes = batch["_key_hash"].to_numpy()
        data = batch.drop_columns("_key_hash")
        boundaries = [0, *(np.flatnonzero(np.diff(hashes)) + 1).tolist(), len(batch)]
        return ((hashes[start], data[start:end]) for start, end in pairwise(boundaries))

    def aggregate_group(batches: Iterator[pa.RecordBatch]) -> dict:
        first_batch = next(batches)
        values = zip(
            agg_schema.names, agg_func(chain([first_batch], batches)), strict=True
        )
        return first_batch.select(keys)[:1].to_pylist()[0] | dict(values)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(split_by_key, batches)), lambda pair: pair[0]
        )
        results = (aggregate_group(batch for _, batch in group) for _, group in groups)
        while output_rows := list(islice(results, _KEYS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    register_pickle_by_value()
    # Spark's hash skips nulls, so add null flags to distinguish keys like (1, null) and (null, 1).
    key_hash = xxhash64(*keys, *(isnull(name) for name in keys))
    sorted_df = df.sortWithinPartitions(*keys).withColumn("_key_hash", key_hash)
    return sorted_df.mapInArrow(aggregate_partition, schema)


def _cast_to_schema(pdf: pd.DataFrame, arrow_schema: pa.Schema) -> pa.Table:
    columns = [
        pa.array(pdf[field.name]) if field.name in pdf else pa.nulls(len(pdf))
        for field in arrow_schema
    ]
    return pa.table(columns, arrow_schema.names).cast(arrow_schema)


def fit_per_key(
    df: DataFrame,
    key: Names,
    *,
    step: Expression,
    amount: Expression,
    length: int,
    fit: Callable[[np.ndarray], Sequence | None],
    returns: Schema,
) -> DataFrame:
    """Fit a model to each key's series and return the key and ``returns`` columns.

    Each series has ``length`` elements. Element ``i`` is the sum of ``amount`` over the key's rows
    where ``step`` equals ``i``, or 0 if there are none. Keys with no rows in that range are
    omitted, as are keys for which ``fit`` returns ``None``.

    The aggregation runs in Spark, so Python sees only ``length`` values per key regardless of its
    row count, and each Arrow batch holds thousands of keys.
    """
    keys, schema = as_list(key), as_schema(returns)

    @pandas_udf(ArrayType(schema))
    def fit_batch(steps: pd.Series, amounts: pd.Series) -> pd.Series:
        results = (fit(np.bincount(*points, length)) for points in zip(steps, amounts))
        return pd.Series(
            [[] if r is None else [dict(zip(schema.names, r))] for r in results]
        )

    register_pickle_by_value()
    return (
        df.withColumn("_step", as_column(step))
        .filter(col("_step").between(0, length - 1))
        .groupBy(*keys, "_step")
        .agg(coalesce(F.sum(as_column(amount)), lit(0)).cast("double").alias("_amount"))
        .groupBy(*keys)
        .agg(collect_list(struct("_step", "_amount")).alias("_series"))
        .select(*keys, inline(fit_batch("_series._step", "_series._amount")))
    )
