"""Models maintained incrementally by Structured Streaming, so each run reads only new files."""

from __future__ import annotations

import uuid
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.expressions import Names, as_list
from tablewright.operators.maintenance import sum_by_key
from tablewright.operators.rows import create_empty_df
from tablewright.periods import Period
from tablewright.plans.kinds import Refreshed, Run
from tablewright.streaming import TableSink
from tablewright.tables import Table, add_totals, replace_groups
from tablewright.tables.progress import Progress


@dataclass(frozen=True)
class Managed(Refreshed):
    """A table updated incrementally as files land in its sources. The query needs no date filters.

    The inputs in ``streams`` must be append-only ``Files`` and are passed as streaming DataFrames.
    Other inputs are read as of the time a row is processed. Each run processes all new files exactly
    once and then stops, or is skipped if there are none. Without a ``key``, the output is appended.
    Audits run after the write, so a failed blocking audit only blocks downstream models.

    Restating or changing the model reprocesses all files and overwrites the table.
    """

    streams: Names
    _: KW_ONLY
    key: Names = ()
    """The query's grouping key. Spark keeps the aggregation state; updated groups are replaced."""
    adds_up: bool = False
    """The query does not aggregate; its non-key columns are summed by ``key`` in the table itself.
    This needs no state store and also works after a stream-stream join."""

    @property
    def streamed_inputs(self) -> list[str]:
        return as_list(self.streams)

    def table_schema(self, batch: DataFrame) -> StructType:
        return self._contents(batch).schema

    def fit(self, batch: DataFrame, schema: StructType, run: Run) -> DataFrame:
        return batch

    def withdraw(self, progress: Progress, period: Period) -> None:
        progress.reset()

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        if table.progress.get("generation") is None:
            table.progress.update(generation=f"-{uuid.uuid4().hex[:8]}")
        mode = "update" if self.key and not self.adds_up else "append"
        generation = table.progress.get("generation")
        TableSink(table, self._apply, output_mode=mode, generation=generation).catch_up(
            batch
        )
        if table.progress.last_batch is None:
            table.replace(create_empty_df(table.spark, self.table_schema(batch)))

    def _contents(self, df: DataFrame) -> DataFrame:
        return sum_by_key(df, self.key) if self.adds_up else df

    def _apply(self, table: Table, batch_df: DataFrame) -> None:
        if table.progress.last_batch is None:
            table.replace(self._contents(batch_df))
        elif self.key:
            (add_totals if self.adds_up else replace_groups)(table, batch_df, self.key)
        else:
            table.append(batch_df)
