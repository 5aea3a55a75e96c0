"""A managed catalog table that is updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from enum import StrEnum
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, raise_error, struct, when
from pyspark.sql.types import StructField, StructType

from tablewright.errors import SchemaError
from tablewright.expressions import quoted, sql_string_literal
from tablewright.functions.predicates import is_not_true
from tablewright.operators.columns import conform
from tablewright.operators.rows import create_empty_df, union_all
from tablewright.operators.timerange import TimeColumn
from tablewright.periods import Periods
from tablewright.session import is_local, session_settings
from tablewright.tables.layout import (
    WHOLE_TABLE_PARTITION,
    Layout,
    Partition,
    build_partition_filter,
    parse_partition,
    partition_of,
)
from tablewright.tables.progress import Progress

if TYPE_CHECKING:
    from tablewright.tables.warehouse import Warehouse

_WRITE_SETTINGS = {
    # Adaptive query execution (AQE) is required to split a large partition across write tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# A small batch may still touch many partitions, whose files should be written in parallel.
_MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
# In local mode, listing directories on the driver is faster than launching a Spark job.
_LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}


def use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies the session settings for table writes."""
    return session_settings(
        spark, _WRITE_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else {})
    )


class PartitionHints(StrEnum):
    """Hints describing how the rows being written map to the listed target partitions."""

    ANYWHERE = "anywhere"
    """Rows may belong to unlisted partitions, which are then overwritten too."""
    CONFINED = "confined"
    """A row for an unlisted partition fails the write instead of overwriting that partition."""
    IN_PLACE = "in_place"
    """The rows were just read from their partitions, so they are written without a shuffle."""
    IN_BUCKETS = "in_buckets"
    """Like ``CONFINED``, but the rows are already bucketed and are written without a shuffle."""
    ADDING = "adding"
    """Rows for unlisted partitions are appended in a second write."""


@dataclass(frozen=True)
class Documentation:
    """The table description, column comments and table properties shown in the catalog."""

    description: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableDefinition:
    """The schema, layout and documentation needed to register a table in a catalog."""

    schema: StructType
    layout: Layout
    docs: Documentation

    @classmethod
    def from_json(cls, document: dict[str, Any]) -> TableDefinition:
        return cls(
            StructType.fromJson(document["schema"]),
            Layout.from_json(document["layout"]),
            Documentation(**document["docs"]),
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "schema": self.schema.jsonValue(),
            "layout": self.layout.to_json(),
            "docs": vars(self.docs),
        }

    def column_list(self, columns: Collection[StructField]) -> str:
        """Render columns as DDL, making each nullable and including its comment."""
        metadata = {
            name: {"comment": comment} for name, comment in self.docs.columns.items()
        }
        fields = [
            StructField(c.name, c.dataType, True, metadata.get(c.name)) for c in columns
        ]
        return StructType(fields).toNullable().toDDL()

    def create(self, spark: SparkSession, qualified_name: str) -> None:
        def format_options(options: Mapping[str, str]) -> str:
            return ", ".join(
                f"{sql_string_literal(key)} = {sql_string_literal(value)}"
                for key, value in options.items()
            )

        partition_exprs = self.layout.partition_values(self.schema)
        columns = list(self.schema)
        if set(partition_exprs) - set(self.schema.names):
            columns = list(
                create_empty_df(spark, self.schema).withColumns(partition_exprs).schema
            )
        bucket_key = ", ".join(map(quoted, self.layout.join_by))
        num_buckets = self.layout.buckets
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({self.column_list(columns)})",
            f"USING {self.layout.format} OPTIONS ({format_options(self.layout.file_options)})",
            f"PARTITIONED BY ({', '.join(map(quoted, partition_exprs))})",
            bucket_key
            and f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS",
            self.docs.description
            and f"COMMENT {sql_string_literal(self.docs.description)}",
            self.docs.properties
            and f"TBLPROPERTIES ({format_options(self.docs.properties)})",
        ]
        spark.sql(" ".join(clause for clause in clauses if clause))


class Table:
    """A table in a :class:`Warehouse`, created on first write.

    A failed write leaves the table unchanged, because Spark commits the new files only after all
    of them are complete. The commit is not atomic across partitions, and only one process may
    write to a table at a time.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, layout: Layout, docs: Documentation
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.qualified_name = warehouse.qualified(name)
        self.layout = layout
        self.docs = docs
        self.progress = Progress(warehouse.folder, name)

    @property
    def exists(self) -> bool:
        return self.warehouse.definition(self.name) is not None

    @property
    def schema(self) -> StructType:
        """The stored schema. Also refreshes ``layout``, so reads and writes see layout changes."""
        definition = self.warehouse.definition(self.name)
        if definition is None:
            raise LookupError(f"The table {self.name} has not been written yet")
        self.layout = definition.layout
        return definition.schema

    @property
    def location(self) -> str:
        return f"{self.warehouse.location}/{self.name}"

    @property
    def time_column(self) -> TimeColumn:
        if self.layout.time is None:
            raise ValueError(f"The table {self.name} is not laid out by time")
        return self.layout.time

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        with self.warehouse.folder.lock:
            if not self.exists:
                definition = TableDefinition(
                    schema.toNullable(), self.layout, self.docs
                )
                definition.create(self.spark, self.qualified_name)
                self.warehouse.record(self.name, definition)

    def read(self, period: Periods | None = None) -> DataFrame:
        """Read the table, optionally filtered to one or more periods on its time column."""
        schema = self.schema
        df = self.spark.table(self.qualified_name)
        if period is not None:
            in_period = self.time_column.claimed_by(period, schema)
            df = df.filter(self.layout.may_hold(period, schema) & in_period)
        return df.selectExpr(*map(quoted, schema.names))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        df = self.spark.table(self.qualified_name)
        df = df.filter(build_partition_filter(partitions, df.schema))
        return df.selectExpr(*map(quoted, self.schema.names))

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.qualified_name}")
        return {row.partition for row in partitions_df.collect()}

    def partitions_of(self, *dfs: DataFrame) -> set[Partition]:
        """Return the partitions the rows belong to, collecting only distinct partition values."""
        schema = self.schema
        key_schema = StructType(
            [c for c in schema if c.name in self.layout.partitioning_columns]
        )
        if not key_schema:
            return {WHOLE_TABLE_PARTITION}
        partition_exprs = self.layout.partition_values(schema)
        keys_df = union_all(conform(df, key_schema) for df in dfs).withColumns(
            partition_exprs
        )
        return set(
            map(partition_of, keys_df.select(*partition_exprs).distinct().collect())
        )

    def matched(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table's column order and types. The column names must match."""
        self.create(rows.schema)
        schema = self.schema
        if sorted(map(str.lower, rows.columns)) != sorted(map(str.lower, schema.names)):
            raise SchemaError(
                f"{self.name} has the columns {schema.names}, not {rows.columns}"
            )
        return conform(rows, schema)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not idempotent: appending the same rows again creates duplicates."""
        self._insert(self._placed(rows, PartitionHints.ANYWHERE, ()), overwrite=False)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. The rows may come from a query that reads this table."""
        self.rewrite(rows, self.partitions() if self.exists else set())

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] = (),
        hint: PartitionHints = PartitionHints.ANYWHERE,
    ) -> None:
        """Overwrite ``partitions`` with the rows, dropping any that receive no rows."""
        rows = self._placed(rows, hint, partitions)
        if hint == PartitionHints.ADDING:
            partition_filter = build_partition_filter(partitions, rows.schema)
            self._overwrite(rows.filter(partition_filter), partitions)
            self._insert(rows.filter(is_not_true(partition_filter)), overwrite=False)
        else:
            self._overwrite(rows, partitions)

    def _overwrite(self, rows: DataFrame, partitions: Collection[Partition]) -> None:
        if not partitions:
            self._insert(rows, overwrite=True)
            return
        observation = Observation()
        written_partitions = collect_set(struct(*self._partition_columns)).alias(
            "partitions"
        )
        self._insert(rows.observe(observation, written_partitions), overwrite=True)
        self.drop_partitions(
            set(partitions) - set(map(partition_of, observation.get["partitions"]))
        )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        def build_partition_clause(partition: Partition) -> str:
            spec = parse_partition(partition).items()
            conditions = (
                f"{quoted(k)} = {'NULL' if v is None else sql_string_literal(v)}"
                for k, v in spec
            )
            return f"PARTITION ({', '.join(conditions)})"

        if partitions:
            clauses = ", ".join(map(build_partition_clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} DROP IF EXISTS {clauses}"
            )

    @property
    def _partition_columns(self) -> list[str]:
        return list(self.layout.partition_values(self.schema))

    def _placed(
        self, rows: DataFrame, hint: PartitionHints, partitions: Collection[Partition]
    ) -> DataFrame:
        """Add the partition columns, then validate and repartition as the hint requires."""
        rows = self.matched(rows)
        partition_exprs = self.layout.partition_values(rows.schema)
        rows = rows.withColumns(partition_exprs)
        if hint == PartitionHints.IN_PLACE:
            return rows
        is_bucketed = hint == PartitionHints.IN_BUCKETS
        if (
            is_bucketed or hint == PartitionHints.CONFINED
        ) and self.layout.partitioning_columns:
            message = f"A row for {self.name} lies outside the partitions that were read for it"
            # As a filter, this check would be pushed down and run on partitions that are not read.
            partition_filter = build_partition_filter(partitions, rows.schema)
            name = next(iter(partition_exprs))
            validated_col = when(partition_filter, col(quoted(name))).otherwise(
                raise_error(message)
            )
            rows = rows.withColumn(name, validated_col)
        return rows if is_bucketed else self.layout.arrange(rows, list(partition_exprs))

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        if self.layout.cluster_by:
            rows = rows.sortWithinPartitions(
                *self._partition_columns, *self.layout.cluster_by
            )
        catalog_columns = map(quoted, self.spark.table(self.qualified_name).columns)
        extra_settings = _MANY_FILES_SETTINGS if self.layout.is_fine_grained else {}
        with use_write_settings(rows.sparkSession), session_settings(
            rows.sparkSession, extra_settings
        ):
            rows.selectExpr(*catalog_columns).write.insertInto(
                self.qualified_name, overwrite
            )
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.qualified_name)
