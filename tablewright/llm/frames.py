"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tablewright.expressions import Expression, as_column
from tablewright.llm.text import text_slices
from tablewright.session import shared_folder
from tablewright.tables.storage import BucketSpec, MetadataStore, StagedRows

MAX_BROADCAST_BYTES = 16 << 20
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
"""Makes Spark delete a query's shuffle files as soon as its result is materialized."""

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Store = Callable[..., DataFrame]

_storage_scope: ContextVar[ExitStack | None] = ContextVar(
    "owner of stored rows", default=None
)


def sanitize_text(text: Expression = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as tasks expect."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the columns the operators read: ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def release_memory() -> None:
    """Return this process's freed memory to the OS, which allocators rarely do on their own."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(func: BatchFunction) -> BatchFunction:
    """Wrap a ``mapInArrow`` function so idle workers do not hold memory while others are busy."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], returns: str, text: Expression
) -> Column:
    """Apply a function to a sanitized text column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])
        release_memory()
        return results

    return arrow_udf(apply_in_chunks, returns)(sanitize_text(text))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row regardless of optimizer inlining.

    Bind any array that a lambda indexes into, or it may be recomputed for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the rows total at most 16 MB as JSON. Larger inputs shuffle to join."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def uniform(*columns: Expression) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*map(as_column, columns)), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, key: Expression, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by the hash of ``key``.

    Pre-filters at twice the required sampling rate so that tasks do not each emit ``size`` rows.
    """
    key_hash = uniform(key)
    return (
        rows.filter(key_hash * rows.count() < 2 * size)
        .distinct()
        .orderBy(key_hash)
        .limit(size)
    )


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based ``rank`` column.

    Rows are first ranked within up to 1,024 salt buckets, so no task sorts all rows of a key.
    """

    def keep_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(col("rank") <= count)

    salted_df = rows.withColumn("_part", pmod(xxhash64(*rows.columns), lit(1_024)))
    return keep_top_n(keep_top_n(salted_df, key, "_part").drop("_part"), key)


def most_frequent_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``uses``, breaking ties by the hash of ``word``.

    A histogram of the counts locates the cutoff, so only about ``limit`` rows are sorted. The
    histogram is small: a corpus of n words has at most sqrt(2n) distinct counts.
    """
    histogram = (
        counts_df.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    bin_sizes = histogram["count"].to_numpy()
    word_hash = uniform("word")
    uses = col("uses")
    cutoff = int(bin_sizes.cumsum().searchsorted(limit))
    if cutoff < len(bin_sizes):
        min_uses = histogram["uses"][cutoff].as_py()
        remaining = limit - int(bin_sizes[:cutoff].sum())
        is_sampled = word_hash * int(bin_sizes[cutoff]) < 2 * remaining + 100
        counts_df = counts_df.filter(
            (uses > min_uses) | ((uses == min_uses) & is_sampled)
        )
    return counts_df.orderBy(uses.desc(), word_hash).limit(limit)


def _stage(
    rows: DataFrame, partition_by: str | None = None, buckets: BucketSpec | None = None
) -> StagedRows:
    spark = rows.sparkSession
    return StagedRows(
        MetadataStore(spark, shared_folder(spark)), rows, partition_by, buckets
    )


def _get_staged_rows(staged: StagedRows) -> DataFrame:
    if (scope := _storage_scope.get()) is not None:
        scope.callback(staged.discard)
    return staged.rows


def stored(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize rows as Parquet in the shared checkpoint directory and read them back."""
    return _get_staged_rows(_stage(rows, partition_by))


def materialize_bucketed(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Like :func:`stored`, but bucketed by ``key`` so that grouping by it later needs no shuffle.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    """
    return _get_staged_rows(_stage(rows, buckets=BucketSpec(key, count)))


@contextmanager
def owning_stored_rows() -> Iterator[ExitStack]:
    """Take ownership of the tables that operators materialize inside the ``with`` block.

    Operator results read these tables lazily, so only the caller knows when they can be deleted.
    They are deleted when the yielded stack is closed, or immediately if the block raises.
    """
    scope = ExitStack()
    token = _storage_scope.set(scope)
    try:
        yield scope
    except BaseException:
        scope.close()
        raise
    finally:
        _storage_scope.reset(token)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function like :func:`stored` for intermediate results that are deleted on exit."""
    with ExitStack() as cleanup:

        def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
            staged = _stage(rows, partition_by)
            cleanup.callback(staged.discard)
            return staged.rows

        yield materialize
