"""Streaming sinks that apply each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.expressions import Names, Schema, as_list
from tablewright.functions.times import timestamp_literal
from tablewright.operators.history import ScdStrategy
from tablewright.operators.maintenance import Merge
from tablewright.periods import END_OF_TIME, Period, Unit, to_utc_datetime
from tablewright.session import is_local, get_parallelism, session_settings
from tablewright.tables import (
    Table,
    add_totals,
    extend_history,
    overwrite_partitions,
    overwrite_range,
    upsert,
)
from tablewright.tables.batches import Writer, apply_once


def read_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory with an explicit schema, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(path, file_format, schema, **options)


@dataclass(frozen=True)
class TableSink:
    """Writes the micro-batches of one stream to one table.

    Spark replays a batch if the query stopped before committing it. For non-idempotent writes, the
    table tracks the batches it has applied, so a replay is a no-op. The stream's checkpoint is
    stored alongside this progress metadata because neither is valid without the other.
    """

    table: Table
    write: Writer
    repeatable: bool = False
    """Whether the write is idempotent, in which case no staging copy is needed."""
    output_mode: str = "append"
    state_partitions: int | None = None
    """Number of state store partitions, fixed on first start. Defaults to at least one per core."""
    then: TableSink | None = None
    """A downstream sink that receives each batch after this sink has written it."""
    generation: str = ""
    """Checkpoint path suffix. A new value makes the stream start from the beginning."""

    def after(self, transform: Callable[[DataFrame], DataFrame]) -> TableSink:
        """Return a copy of this sink that first applies ``transform``, which may be any batch query."""
        return replace(
            self, write=lambda table, batch: self.write(table, transform(batch))
        )

    def receive(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and forward it to the downstream sink, if any."""
        if self.repeatable:
            self.write(self.table, batch)
        elif not apply_once(self.table, batch, batch_id, self.write):
            # Evaluate the skipped batch anyway, or a stateful query will not commit its state.
            batch.write.format("noop").mode("overwrite").save()
        if self.then:
            self.then.receive(batch, batch_id)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        spark = stream.sparkSession
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.receive
        )
        writer = writer.trigger(**trigger) if trigger else writer
        parallelism = (
            spark.sparkContext.defaultParallelism
            if is_local(spark)
            else get_parallelism(spark)
        )
        num_partitions = self.state_partitions or parallelism
        checkpoint_path = f"{self.table.warehouse.location}/_streams/{self.table.name}{self.generation}"
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


def append_sink(table: Table) -> TableSink:
    """Create a sink that appends each batch exactly once."""
    return TableSink(table, lambda target, batch: target.append(batch))


def upsert_sink(table: Table, merge: Merge) -> TableSink:
    """Create a sink that upserts each batch by key, e.g. to maintain a streaming aggregate."""
    return TableSink(table, partial(upsert, merge=merge), output_mode="update")


def partition_sink(table: Table) -> TableSink:
    """Create a sink that overwrites partitions. Each partition must arrive in a single batch."""
    return TableSink(table, overwrite_partitions, repeatable=True)


def history_sink(table: Table, tracking: ScdStrategy) -> TableSink:
    """Create a sink that updates an SCD history table from an ordered stream of full snapshots."""
    return TableSink(table, partial(extend_history, tracking=tracking), repeatable=True)


def totals_sink(table: Table, key: Names) -> TableSink:
    """Create a sink that keeps per-key running totals of all non-key columns, including late data.

    The table itself holds the state: each batch is summed and added to the affected partitions, so
    nothing accumulates in a state store.
    """
    return TableSink(table, partial(add_totals, key=key))


def refresh_sink(table: Table, query: Callable[[], DataFrame]) -> TableSink:
    """Create a sink that fully refreshes a table on each batch, for queries that cannot stream."""
    return TableSink(table, lambda target, _: target.replace(query()), repeatable=True)


def view_sink(
    source: Table, view: Table, query: Callable[[DataFrame], DataFrame]
) -> TableSink:
    """Create a sink that maintains a materialized view of a batch query over all rows received.

    Each batch is appended to ``source`` exactly once, then the view is refreshed from that table.
    """
    return replace(
        append_sink(source), then=refresh_sink(view, lambda: query(source.read()))
    )


def open_interval_sink(
    table: Table, key: Names, unit: Unit, lateness: timedelta
) -> TableSink:
    """Create a sink that upserts windowed aggregates and sets ``is_closed`` on finalized rows.

    The table's time column must be the window start. A window closes once another starts at least
    ``lateness`` after its end. This cutoff is stored in the table's progress metadata, so each batch
    reads and writes only the open windows, regardless of how much history the table holds.
    """
    time_column = table.time_column

    def write_batch(target: Table, batch: DataFrame) -> None:
        closed_before = to_utc_datetime(
            target.progress.get("closed_before") or datetime.min
        )
        window_start = time_column.timestamp(batch.schema)
        # A replayed batch may have closed some of its own windows on the first attempt.
        flagged_df = batch.withColumn(
            "is_closed", window_start < timestamp_literal(closed_before)
        )
        upsert(target, flagged_df, Merge([time_column.name, *as_list(key)]))
        latest_start = (
            target.read(Period(closed_before, END_OF_TIME))
            .agg(F.max(window_start))
            .first()[0]
        )
        period_to_close = Period(
            closed_before,
            unit.floor(latest_start - lateness) if latest_start else closed_before,
        )
        if not period_to_close.is_empty:
            closed_df = target.read(period_to_close).withColumn("is_closed", lit(True))
            overwrite_range(target, closed_df, period_to_close)
            target.progress.update(closed_before=str(period_to_close.end))

    return TableSink(table, write_batch, repeatable=True, output_mode="update")
