"""Model kinds: materialization strategies that define what a run computes and how it is stored."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tablewright.functions.times import floor_time
from tablewright.operators.columns import conform
from tablewright.operators.evolution import (
    ALLOW_ALL_CHANGES,
    DEFAULT_POLICY,
    SchemaPolicy,
)
from tablewright.operators.history import ScdStrategy
from tablewright.operators.maintenance import Merge, replace_by_key
from tablewright.operators.timerange import TimeColumn
from tablewright.periods import ALL_TIME, Period, Periods, Unit, span, merge_periods
from tablewright.plans.digests import OPERATIONAL_METADATA
from tablewright.tables import writes
from tablewright.tables.batches import apply_once, to_batch_number
from tablewright.tables.history import (
    HISTORY_LAYOUT,
    conform_snapshots,
    extend_history,
    compute_updated_history,
    build_history_schema,
    read_history,
)
from tablewright.tables.layout import Layout
from tablewright.tables.progress import Progress
from tablewright.tables.table import Table
from tablewright.tables.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """The execution context passed to a model for one batch."""

    spark: SparkSession
    period: Period
    execution_time: datetime
    stored: Table | None = None
    """The model's target table, or ``None`` before the first load."""
    parts: Sequence[Period] = ()
    """The individual ranges of a non-contiguous batch, in which case ``period`` spans them all."""

    @property
    def periods(self) -> Sequence[Period]:
        return self.parts or [self.period]

    def narrowed(self, period: Period) -> Run:
        return replace(self, period=period, parts=())


def _non_versioned_field(default: Any) -> Any:
    """Declare an option that can change without creating a new version of the model's table."""
    return field(default=default, metadata=OPERATIONAL_METADATA)


@dataclass(frozen=True)
class Kind:
    """Base class for all model kinds."""

    @property
    def streamed_inputs(self) -> list[str]:
        """The inputs passed to the query as streaming DataFrames."""
        return []

    def prepare_input(self, df: DataFrame, time_column: TimeColumn) -> DataFrame:
        """Transform an input after it has been filtered to the batch by event time."""
        return df

    def isolated_parts(self, period: Period) -> list[Period]:
        """Split a batch into the periods for which the query must be evaluated separately."""
        return [period]


@dataclass(frozen=True)
class Embedded(Kind):
    """An ephemeral model: its query is inlined into every model that reads it."""

    stands_for: Kind = field(default_factory=Kind)
    """The kind the query was originally written for, which still determines its inputs."""

    def prepare_input(self, df: DataFrame, time_column: TimeColumn) -> DataFrame:
        return self.stands_for.prepare_input(df, time_column)

    def isolated_parts(self, period: Period) -> list[Period]:
        return self.stands_for.isolated_parts(period)


class View(Kind):
    """A SQL model stored as a catalog view, with its variables substituted."""


@dataclass(frozen=True)
class Stored(Kind, ABC):
    """Base class for kinds materialized as tables. Implement ``write`` to create a custom kind."""

    _: KW_ONLY
    layout: Layout = field(default_factory=Layout)
    unit: Unit = Unit.DAY
    """The interval size. A run computes only intervals that are complete at its execution time."""
    allow_partials: bool = _non_versioned_field(False)
    """Also compute the current interval. It is not marked complete, so later runs recompute it."""
    batch_size: int | None = _non_versioned_field(None)
    """The maximum number of intervals to compute in one job."""
    lookback: int = _non_versioned_field(0)
    """The number of completed intervals to reprocess before new ones, for late-arriving data."""
    restatable: bool = _non_versioned_field(True)
    on_schema_change: SchemaPolicy = _non_versioned_field(DEFAULT_POLICY)

    widens_dependents: ClassVar[bool] = False
    """Whether restating this model makes downstream models recompute its entire expanded range."""

    @abstractmethod
    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        """Apply a batch to the table."""

    @property
    def needs_order(self) -> bool:
        """Whether batches must be written in chronological order."""
        return True

    def table_layout(self) -> Layout:
        return self.layout

    def table_schema(self, batch: DataFrame) -> StructType:
        """Return the table schema needed to store this batch."""
        return batch.schema

    def wanted(self, start: datetime, execution_time: datetime) -> Period:
        """Return the period that the table should cover after a run."""
        end = execution_time if self.allow_partials else self.unit.floor(execution_time)
        return Period(self.unit.floor(start), end)

    def due(self, target: Period, completed: Sequence[Period]) -> list[Period]:
        """Return the periods within ``target`` that a run must compute."""
        missing = target.without(completed)
        if not missing or not self.lookback:
            return missing
        end = self.unit.ceil(target.end)
        pending = [*missing, Period(end, self.unit.shift(end, self.lookback))]
        lookback_periods = [
            period.shifted(self.unit, -self.lookback) for period in pending
        ]
        return merge_periods(
            period.clipped(target) for period in [*missing, *lookback_periods]
        )

    def runnable(
        self, ready: Sequence[Period], blocked: Sequence[Period]
    ) -> list[Period]:
        """Return the ready periods that can be computed without waiting for the blocked ones."""
        if blocked and self.needs_order:
            return [period for period in ready if period < blocked[0]]
        return list(ready)

    def batches(self, periods: Sequence[Period]) -> list[list[Period]]:
        """Split sorted periods into batches, each a list of ranges that are written together."""
        return [
            [part]
            for period in periods
            for part in period.batches(self.unit, self.batch_size)
        ]

    def check_reload(self, period: Period, other_periods: Sequence[Period]) -> None:
        """Raise if loading a period that overlaps past or future loads would corrupt the table."""

    def concurrency(self, batches: Sequence[Period], schema: StructType) -> int:
        """Return how many of these batches can be written concurrently."""
        return 1

    def restated_range(self, requested: Period, completed: Sequence[Period]) -> Period:
        """Return the range to recompute when restating a period. Defaults to the full history."""
        return span([requested.widened(self.unit), *completed])

    def withdraw(self, progress: Progress, period: Period) -> None:
        """Invalidate a restated period so it is recomputed. Defaults to a full refresh."""
        progress.reset()

    def next_schema(self, table: Table, batch: DataFrame) -> StructType:
        """Return the table's schema after a batch, evolved according to the schema policy."""
        target_schema = self.table_schema(batch)
        if not table.exists:
            return target_schema
        return self.on_schema_change.resolve(table.schema, target_schema, table.name)

    def fit(self, batch: DataFrame, schema: StructType, run: Run) -> DataFrame:
        """Conform a batch to the table schema before writing."""
        return conform(batch, schema)

    def written_rows(self, table: Table, period: Periods) -> DataFrame:
        """Return the stored rows to audit after a batch is written."""
        return table.read()

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        """Return what :meth:`written_rows` would return after a batch, without modifying the table.

        ``existing_df`` holds the table's rows in the evolved schema. By default the batch is written
        to a copy in the shared scratch directory. Subclasses can avoid the copy by expressing the
        result as a query.
        """
        scratch_table = Warehouse.scratch(run.spark, "rehearsal").table(
            table.name, table.layout
        )
        if table.exists:
            scratch_table.replace(existing_df)
        self.write(
            scratch_table, batch, replace(run, stored=run.stored and scratch_table)
        )
        return self.written_rows(scratch_table, run.periods)


@dataclass(frozen=True)
class Full(Stored):
    """Full refresh: each run overwrites the entire table."""

    _: KW_ONLY
    on_schema_change: SchemaPolicy = _non_versioned_field(ALLOW_ALL_CHANGES)

    def due(self, target: Period, completed: Sequence[Period]) -> list[Period]:
        return [target] if target.without(completed) else []

    def withdraw(self, progress: Progress, period: Period) -> None:
        progress.withdraw(progress.done)

    def runnable(
        self, ready: Sequence[Period], blocked: Sequence[Period]
    ) -> list[Period]:
        return [] if blocked else list(ready)

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        table.replace(batch)

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        return batch


@dataclass(frozen=True)
class Refreshed(Full):
    """A full refresh that runs only when an input has changed since the last build.

    An upstream model counts as changed when it is reloaded. A source counts as changed when a file
    is added, modified or removed, so sources must be provided as ``Files`` or as tables.
    """


@dataclass(frozen=True)
class TimeRange(Stored):
    """Each batch overwrites its time ranges in the table. Batch rows outside them are dropped.

    Non-contiguous ranges are combined into one batch, up to the batch size, so that backfilling any
    number of gaps takes one scan and one write.
    """

    time: TimeColumn | str
    _: KW_ONLY
    depends_on_past: bool = False
    """The model reads its own earlier rows, so batches run in order and restating a period also
    restates all later ones."""
    batch_concurrency: int = _non_versioned_field(4)

    widens_dependents: ClassVar[bool] = True

    @property
    def needs_order(self) -> bool:
        return self.depends_on_past

    def table_layout(self) -> Layout:
        return replace(self.layout, time=TimeColumn.of(self.time))

    def due(self, target: Period, completed: Sequence[Period]) -> list[Period]:
        due = super().due(target, completed)
        return (
            [Period(due[0].start, target.end)] if due and self.depends_on_past else due
        )

    def batches(self, periods: Sequence[Period]) -> list[list[Period]]:
        if self.needs_order:
            return super().batches(periods)
        if self.batch_size is None:
            return [list(periods)] if periods else []
        packed_batches, remaining_capacity = [], 0
        for (part,) in super().batches(periods):
            num_intervals = len(part.batches(self.unit, 1))
            if num_intervals > remaining_capacity:
                packed_batches.append([])
                remaining_capacity = self.batch_size
            packed_batches[-1].append(part)
            remaining_capacity -= num_intervals
        return packed_batches

    def concurrency(self, batches: Sequence[Period], schema: StructType) -> int:
        partitions_disjoint = self.table_layout().keeps_apart(batches, schema)
        return (
            self.batch_concurrency
            if partitions_disjoint and not self.needs_order
            else 1
        )

    def restated_range(self, requested: Period, completed: Sequence[Period]) -> Period:
        aligned = requested.widened(self.unit)
        if self.depends_on_past:
            return Period(aligned.start, span([aligned, *completed]).end)
        return aligned

    def withdraw(self, progress: Progress, period: Period) -> None:
        progress.withdraw([period])

    def fit(self, batch: DataFrame, schema: StructType, run: Run) -> DataFrame:
        return self.confine(super().fit(batch, schema, run), run.periods)

    def confine(self, df: DataFrame, periods: Periods) -> DataFrame:
        return df.filter(TimeColumn.of(self.time).claimed_by(periods, df.schema))

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        writes.overwrite_range(table, batch, run.periods)

    def written_rows(self, table: Table, period: Periods) -> DataFrame:
        return table.read(period)

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        return batch


@dataclass(frozen=True)
class Microbatch(TimeRange):
    """Computes each interval from only that interval's input rows, regardless of batch size.

    Each input with an event time gets the ``time`` column, set to the start of the row's interval,
    so the model needs no date logic. The query is evaluated once per interval, by default in a
    separate job.
    """

    _: KW_ONLY
    keyed_by_time: bool = False
    """All join and grouping keys include ``time``, so one query can process multiple intervals."""

    def __post_init__(self) -> None:
        if self.batch_size is None and not self.keyed_by_time:
            object.__setattr__(self, "batch_size", 1)

    def isolated_parts(self, period: Period) -> list[Period]:
        skip_split = self.keyed_by_time or period == ALL_TIME or period.is_empty
        return [period] if skip_split else period.batches(self.unit, 1)

    def prepare_input(self, df: DataFrame, time_column: TimeColumn) -> DataFrame:
        start = floor_time(time_column.timestamp(df.schema), self.unit)
        is_date_unit = self.unit in (Unit.DAY, Unit.MONTH, Unit.YEAR)
        name = TimeColumn.of(self.time).name
        return df.withColumn(name, start.cast("date") if is_date_unit else start)


@dataclass(frozen=True)
class Partitions(Stored):
    """Dynamic partition overwrite: each batch replaces the ``layout`` partitions it has rows in."""

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        if run.stored is None:
            table.replace(batch)
        else:
            writes.overwrite_partitions(table, batch)

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        if run.stored is None:
            return batch
        values = self.layout.partition_values(batch.schema)
        partition_key = struct(*(value.alias(name) for name, value in values.items()))
        return replace_by_key(existing_df, batch, partition_key)


@dataclass(frozen=True)
class UniqueKey(Stored):
    """Batches are upserted into the table by key, in order."""

    merge: Merge
    _: KW_ONLY
    idempotent: bool = _non_versioned_field(False)
    """Reapplying a batch does not change the values the merge clauses compute, such as a maximum."""

    widens_dependents: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if self._accumulates and (self.lookback or self.allow_partials):
            raise ValueError(
                "With lookback or partial units, this merge would count rows twice"
            )

    @property
    def _accumulates(self) -> bool:
        return bool(self.merge.computed_columns) and not self.idempotent

    @property
    def _applies_once(self) -> bool:
        """Merge clauses may increment stored values, so a retry must not reapply a batch."""
        return bool(self.merge.when_matched) and not (
            self.lookback or self.allow_partials
        )

    def check_reload(self, period: Period, other_periods: Sequence[Period]) -> None:
        if self._accumulates and period.without(other_periods) != period.without([]):
            raise ValueError(f"This merge would count part of {period} twice")

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        upsert = partial(writes.upsert, merge=self.merge)
        if run.stored is None:
            table.replace(self.merge.first_contents(batch))
        elif self._applies_once:
            apply_once(
                table, batch, to_batch_number(run.period.end), upsert, ascending=False
            )
        else:
            upsert(table, batch)

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        if run.stored is None:
            return self.merge.first_contents(batch)
        is_replay = table.progress.last_batch == to_batch_number(run.period.end)
        return (
            existing_df
            if self._applies_once and is_replay
            else self.merge.apply(existing_df, batch)
        )


@dataclass(frozen=True)
class Append(Stored):
    """Batches are appended to the table. The model is responsible for selecting only new rows.

    A run that fails just after a write repeats that write on retry, so the model should deduplicate
    against ``run.stored``.
    """

    _: KW_ONLY
    restatable: bool = _non_versioned_field(False)

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        if run.stored is None:
            table.replace(batch)
        else:
            table.append(batch)

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        return batch if run.stored is None else existing_df.unionByName(batch)


@dataclass(frozen=True)
class History(Stored):
    """SCD Type 2: the model returns source snapshots and the table keeps every version of each key.

    Without a snapshot time column, each batch is treated as one snapshot at the execution time.
    """

    tracking: ScdStrategy
    _: KW_ONLY
    layout: Layout = HISTORY_LAYOUT
    restatable: bool = _non_versioned_field(False)

    def table_schema(self, batch: DataFrame) -> StructType:
        return build_history_schema(batch, self.tracking)

    def fit(self, batch: DataFrame, schema: StructType, run: Run) -> DataFrame:
        return conform_snapshots(batch, schema, self.tracking)

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        extend_history(table, batch, self.tracking, taken_at=run.execution_time)

    def written_rows(self, table: Table, period: Periods) -> DataFrame:
        return read_history(table)

    def rows_after(
        self, table: Table, existing_df: DataFrame, batch: DataFrame, run: Run
    ) -> DataFrame:
        return compute_updated_history(
            table, existing_df, batch, self.tracking, taken_at=run.execution_time
        )


@dataclass(frozen=True)
class Custom(Stored):
    """Batches are written by a user-supplied ``rule(table, batch, is_first_write)`` callback."""

    rule: Callable[[Table, DataFrame, bool], None]

    def next_schema(self, table: Table, batch: DataFrame) -> StructType:
        return table.schema if table.exists else batch.schema

    def fit(self, batch: DataFrame, schema: StructType, run: Run) -> DataFrame:
        return batch

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        self.rule(table, batch, run.stored is None)
