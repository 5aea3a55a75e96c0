"""Table layout: partitioning, bucketing, clustering and file format."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    pmod,
    spark_partition_id,
    trunc,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampType,
)

from tablewright.errors import SchemaError
from tablewright.expressions import Names, as_list, quoted, sql_string_literal
from tablewright.functions.canonical import canonical_value
from tablewright.functions.times import LOSSLESS_TIMESTAMP_FORMATS
from tablewright.operators.timerange import TimeColumn, in_any_period
from tablewright.periods import Period, Periods, Unit
from tablewright.tables.storage import MAX_BUCKETS

Partition = str
"""A partition name as listed by the catalog, such as ``event_date=2024-01-05``."""

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# An unpartitioned table is stored as a single partition. Spark overwrites partitions only after
# the new files are complete, so it also survives a failed write and can be read while overwritten.
WHOLE_TABLE_COLUMN = "whole_table"
WHOLE_TABLE_PARTITION: Partition = f"{WHOLE_TABLE_COLUMN}=true"

_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,63}\z"

# Options that let the text formats round-trip every value without loss.
_LOSSLESS_OPTIONS = {
    "json": LOSSLESS_TIMESTAMP_FORMATS,
    "csv": {
        **LOSSLESS_TIMESTAMP_FORMATS,
        "nullValue": "__tablewright_null__",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Layout:
    """The partitioning, clustering and file format of a table.

    A derived partition value, such as the month of a timestamp, is stored as an extra column in
    the catalog table. :meth:`Table.read` and published views exclude these columns.
    """

    time: TimeColumn | None = None
    grain: Unit = Unit.DAY
    """Time partition granularity: day, month or year."""
    partition_by: Names = ()
    bucket_by: str | None = None
    """Column to hash-partition by, so a merge rewrites only the partitions containing its keys."""
    buckets: int = 16
    cluster_by: Names = ()
    """Columns to range-partition and sort files by, so filters on them can skip most files."""
    format: str = "parquet"
    max_rows_per_file: int = 10_000_000
    """Row limit per file. Scans are split by bytes, so highly compressible data needs this cap."""
    join_by: Names = ()
    """Columns to bucket and sort by using native Spark bucketing; see :meth:`bucketed`."""

    def __post_init__(self) -> None:
        if self.grain not in (Unit.DAY, Unit.MONTH, Unit.YEAR):
            raise ValueError(
                f"A partition holds a day, a month or a year, not {self.grain}"
            )
        for name in ("partition_by", "cluster_by", "join_by"):
            object.__setattr__(self, name, tuple(as_list(getattr(self, name))))
        if self.join_by and (self.cluster_by or self.bucket_by or self.buckets < 2):
            raise ValueError(
                "A bucketed table has two buckets or more, and no other hash or order"
            )

    @classmethod
    def bucketed(cls, key: Names, buckets: int, **options: Any) -> Layout:
        """Create a layout bucketed by ``key``, with the bucket spec registered in the catalog.

        Tables with the same bucket count and key types can be joined and grouped on those keys
        without a shuffle, using one task per bucket, and a point lookup reads a single bucket.
        All writers preserve the bucketing. See :func:`bucket_count` for choosing ``buckets``.
        """
        return cls(join_by=key, buckets=buckets, **options)

    @classmethod
    def daily(cls, time: TimeColumn | str, **options: Any) -> Layout:
        return cls(TimeColumn.of(time), Unit.DAY, **options)

    @classmethod
    def monthly(cls, time: TimeColumn | str, **options: Any) -> Layout:
        return cls(TimeColumn.of(time), Unit.MONTH, **options)

    @classmethod
    def from_json(cls, document: dict[str, Any]) -> Layout:
        time = document["time"] and TimeColumn(**document["time"])
        return cls(**{**document, "time": time, "grain": Unit(document["grain"])})

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def partitioning_columns(self) -> list[str]:
        """The source columns that determine a row's partition."""
        names = [self.time and self.time.name, *self.partition_by, self.bucket_by]
        return list(dict.fromkeys(name for name in names if name))

    @property
    def is_fine_grained(self) -> bool:
        """Whether even a small batch is likely to touch dozens of partitions."""
        return bool(
            self.bucket_by or self.join_by or (self.time and self.grain is Unit.DAY)
        )

    @property
    def file_options(self) -> dict[str, str]:
        return {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": str(self.max_rows_per_file),
            **_LOSSLESS_OPTIONS.get(self.format, {}),
        }

    def check_columns(self, schema: StructType, table_name: str) -> None:
        """Raise ``SchemaError`` if the schema is missing a column that the layout requires."""
        required = {*self.partitioning_columns, *self.cluster_by, *self.join_by}
        if missing := sorted(required - set(schema.names)):
            raise SchemaError(
                f"{table_name} cannot be laid out by {missing} without such columns"
            )

    def partition_values(self, schema: StructType) -> dict[str, Column]:
        """Map each catalog partition column to its expression over the source columns."""
        exprs = {}
        if self.time:
            day = self.time.day(schema)
            start = day if self.grain is Unit.DAY else trunc(day, self.grain.value)
            exprs[self._time_partition(schema)] = start
        for name in self.partition_by:
            data_type = schema[name].dataType
            if isinstance(data_type, IntegralType | DateType | BooleanType):
                exprs[name] = col(quoted(name))
            else:
                exprs[f"{name}_key"] = _encode_partition_value(
                    col(quoted(name)), data_type
                )
        if self.bucket_by:
            exprs[f"{self.bucket_by}_bucket"] = pmod(
                F.hash(self.bucket_by), lit(self.buckets)
            )
        return exprs or {WHOLE_TABLE_COLUMN: lit(True)}

    def arrange(self, df: DataFrame, partition_columns: list[str]) -> DataFrame:
        """Repartition for writing, to avoid small files and split large partitions across tasks."""
        shuffle_keys = partition_columns if self.partitioning_columns else []
        if self.join_by:
            # Shuffle by bucket, or every task writes to every bucket. Skewed buckets still split.
            bucket = pmod(F.hash(*map(quoted, self.join_by)), lit(self.buckets))
            rebalanced_df = df.withColumn("_bucket", bucket).hint(
                "rebalance", *shuffle_keys, "_bucket"
            )
            return rebalanced_df.drop("_bucket")
        if self.cluster_by:
            # Use the input partition ID as a tiebreaker so that a hot key can span several files.
            return df.repartitionByRange(
                *shuffle_keys, *self.cluster_by, spark_partition_id()
            )
        return df.hint("rebalance", *shuffle_keys) if shuffle_keys else df

    def may_hold(self, periods: Periods, schema: StructType) -> Column:
        """Build a partition pruning filter for the partitions that may overlap the periods."""
        name = quoted(self._time_partition(schema))
        null_clause = f" OR {name} IS NULL" if self.time.is_formatted(schema) else ""

        def build_overlap_predicate(period: Period) -> str:
            first, last = self._partition_span(period, schema)
            return (
                f"({name} >= DATE '{first}' AND {name} <= DATE '{last}'){null_clause}"
            )

        return in_any_period(periods, build_overlap_predicate)

    def reached_by(
        self, period: Period, schema: StructType, partitions: Iterable[Partition]
    ) -> set[Partition]:
        """Return the partitions that match the :meth:`may_hold` filter for the period."""
        first, last = map(str, self._partition_span(period, schema))

        def overlaps_period(partition: Partition) -> bool:
            value = _get_first_partition_value(partition)
            return (
                self.time.is_formatted(schema)
                if value is None
                else first <= value <= last
            )

        return set(filter(overlaps_period, partitions))

    def straddling(
        self, period: Period, schema: StructType, overlapping: Iterable[Partition]
    ) -> set[Partition]:
        """Return the overlapping partitions that may also contain rows outside the period."""
        is_formatted = self.time.is_formatted(schema)
        if is_formatted and isinstance(schema[self.time.name].dataType, NumericType):
            # A number with extra digits is partitioned by its date prefix but sorts far from it.
            return set(overlapping)
        boundaries = {None} | {
            str(day)
            for day, bound in zip(
                self._partition_span(period, schema), (period.start, period.end)
            )
            if is_formatted or self.grain.floor(bound) != bound
        }
        return {
            partition
            for partition in overlapping
            if _get_first_partition_value(partition) in boundaries
        }

    def keeps_apart(self, periods: Iterable[Period], schema: StructType) -> bool:
        """Return whether each period's partitions can contain only rows from that period."""
        if self.time is None or self.time.is_formatted(schema):
            return False
        return all(period.widened(self.grain) == period for period in periods)

    def _time_partition(self, schema: StructType) -> str:
        name = self.time.name
        is_daily_date = self.grain is Unit.DAY and isinstance(
            schema[name].dataType, DateType
        )
        return name if is_daily_date and len(schema) > 1 else f"{name}_{self.grain}"

    def _partition_span(self, period: Period, schema: StructType) -> tuple[date, date]:
        # A malformed string that sorts just before the period end may have the end date as prefix.
        last = period.end if self.time.is_formatted(schema) else period.last_instant
        return self.grain.floor(period.start).date(), self.grain.floor(last).date()


def bucket_count(*tables: DataFrame, bucket_bytes: int = 256 << 20) -> int:
    """Estimate a bucket count from the largest file-backed table, with at least one per core.

    The result is a power of two, so Spark can still do a bucketed join with a smaller table.
    """
    plans = (table._jdf.queryExecution().optimizedPlan() for table in tables)
    max_bytes = max(int(str(plan.stats().sizeInBytes())) for plan in plans)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return min(
        1 << (max(max_bytes // bucket_bytes, cores, 2) - 1).bit_length(), MAX_BUCKETS
    )


def _encode_partition_value(value: Column, data_type: DataType) -> Column:
    """Encode a value as a directory name, hashing unsafe ones (Spark would store "" as null)."""
    is_tz_aware = isinstance(data_type, TimestampType)
    text = canonical_value(value, data_type) if is_tz_aware else value.cast("string")
    return when(text.rlike(_SAFE_PARTITION_VALUE_PATTERN), text).otherwise(
        concat(lit("-"), md5(text))
    )


def partition_of(values: Row) -> Partition:
    """Build the partition name from a row of partition column values."""

    def format_value(value: Any) -> str:
        if value is None:
            return NULL_PARTITION_VALUE
        return str(value).lower() if isinstance(value, bool) else str(value)

    return "/".join(
        f"{name}={format_value(value)}" for name, value in values.asDict().items()
    )


def parse_partition(partition: Partition) -> dict[str, str | None]:
    """Parse a partition name into a mapping of column name to string value, or ``None`` if null."""
    parts = (part.split("=", 1) for part in partition.split("/"))
    return {
        name: None if value == NULL_PARTITION_VALUE else value for name, value in parts
    }


def _get_first_partition_value(partition: Partition) -> str | None:
    return next(iter(parse_partition(partition).values()))


def build_partition_filter(
    partitions: Iterable[Partition], schema: StructType
) -> Column:
    """Build a filter on the partition columns of ``schema`` matching exactly the given partitions.

    Literals are cast to each column's type so that the metastore can prune partitions.
    """
    specs = [parse_partition(partition) for partition in sorted(partitions)]
    if not specs:
        return lit(False)
    names = list(specs[0])

    def to_literal(name: str, value: str | None) -> str:
        literal = "NULL" if value is None else sql_string_literal(value)
        return f"CAST({literal} AS {schema[name].dataType.simpleString()})"

    def build_in_predicate(name: str) -> str:
        values = dict.fromkeys(spec[name] for spec in specs)
        in_list = ", ".join(
            to_literal(name, value) for value in values if value is not None
        )
        conditions = [
            in_list and f"{quoted(name)} IN ({in_list})",
            None in values and f"{quoted(name)} IS NULL",
        ]
        return f"({' OR '.join(filter(None, conditions))})"

    predicates = list(map(build_in_predicate, names))
    if len(names) > 1:
        rows = (
            ", ".join(f"{to_literal(n, spec[n])} AS {quoted(n)}" for n in names)
            for spec in specs
        )
        structs = ", ".join(f"struct({row})" for row in rows)
        predicates.append(
            f"array_contains(array({structs}), ({', '.join(map(quoted, names))}))"
        )
    return expr(" AND ".join(predicates))
