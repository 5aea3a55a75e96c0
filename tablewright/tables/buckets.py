"""Skew handling for queries over bucketed tables.

Spark reads each bucket in a single task and can split a hot key only at a shuffle. Bucketing
removes the shuffle from a join, so a hot key causes a straggler task. This module detects skewed
buckets from their file sizes. Only those are read as file splits and shuffled, which enables partial
aggregation and skew join optimization. All other buckets are processed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from tablewright.errors import SchemaError
from tablewright.expressions import quoted
from tablewright.sources.files import list_files
from tablewright.tables.table import Table

SKEWED_BUCKET_SETTING = "spark.tablewright.minHotBucketBytes"

_MIN_SKEWED_BUCKET_BYTES = 64 << 20
_SKEW_FACTOR = 3


def bucket_sizes(table: Table) -> DataFrame:
    """Return the file count and total ``bytes`` of each ``bucket`` with files, without opening any."""
    _get_bucket_spec(table)
    files_by_bucket = list_files(table.spark, table.location).groupBy(
        _extract_bucket_id("path").alias("bucket")
    )
    return files_by_bucket.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def hot_buckets(table: Table) -> set[int]:
    """Return the buckets that meet the size threshold and exceed three times the others' mean size."""
    sizes = dict(bucket_sizes(table).select("bucket", "bytes").collect())
    min_bytes = int(
        table.spark.conf.get(SKEWED_BUCKET_SETTING, str(_MIN_SKEWED_BUCKET_BYTES))
    )
    total_bytes = sum(sizes.values())
    num_other_buckets = table.layout.buckets - 1
    return {
        bucket
        for bucket, size in sizes.items()
        if size >= min_bytes
        and size * num_other_buckets > _SKEW_FACTOR * (total_bytes - size)
    }


def query_by_bucket(query: Callable[..., DataFrame], *tables: Table) -> DataFrame:
    """Apply ``query`` to identically bucketed tables, shuffling only the skewed buckets.

    The query runs separately on skewed and non-skewed buckets, so it must process each bucket key
    value independently, as joins and aggregations on that key do. All null keys hash to the same
    bucket. If no bucket is skewed, the query runs directly on the tables.
    """
    if len(set(map(_get_bucket_spec, tables))) != 1:
        table_names = [table.name for table in tables]
        raise SchemaError(
            f"{table_names} differ in their number of buckets or in their keys' types"
        )
    skewed_buckets = sorted(set().union(*map(hot_buckets, tables)))
    if not skewed_buckets:
        return query(*(table.read() for table in tables))
    non_skewed_df = query(
        *(_read_excluding_buckets(table, skewed_buckets) for table in tables)
    )
    return non_skewed_df.unionByName(
        query(*(_read_buckets_as_splits(table, skewed_buckets) for table in tables))
    )


def _get_bucket_spec(table: Table) -> tuple:
    """Return the bucket count and key data types, which determine how keys hash to buckets."""
    schema = table.schema
    if not table.layout.join_by:
        raise SchemaError(f"The table {table.name} is not bucketed")
    return table.layout.buckets, *(
        schema[name].dataType for name in table.layout.join_by
    )


def _extract_bucket_id(path_col: str) -> Column:
    """Parse the bucket ID from a Spark file name such as ``part-..._00007.c000.parquet``."""
    return substring_index(substring_index(path_col, "_", -1), ".", 1).cast("int")


def _read_excluding_buckets(table: Table, buckets: Collection[int]) -> DataFrame:
    df = table.spark.table(table.qualified_name)
    df = df.filter(~_extract_bucket_id("_metadata.file_name").isin(*buckets))
    return df.select(*map(quoted, table.schema.names))


def _read_buckets_as_splits(table: Table, buckets: Collection[int]) -> DataFrame:
    """Read the given buckets by path, bypassing bucketing metadata so Spark can split the files."""
    spark, layout = table.spark, table.layout
    schema = spark.table(table.qualified_name).schema
    df = spark.read.load(table.location, layout.format, schema, **layout.file_options)
    df = df.filter(_extract_bucket_id("_metadata.file_name").isin(*buckets))
    return df.select(*map(quoted, table.schema.names))
