"""Restatement of only the periods affected by new, modified or deleted source files.

A lookback reprocesses recent days whether or not they received data, and misses data that arrives
later. Instead, each model that filters a ``Files`` source by event time has a *ledger*: a manifest
table of the source's files and the time units each one contains. Comparing it with the directory
listing identifies the changed files, and only their time column is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tablewright.expressions import as_schema
from tablewright.functions.times import floor_time
from tablewright.operators.timerange import TimeColumn, filter_time_range
from tablewright.periods import Period, TimeLike, Unit, to_utc_datetime, merge_periods
from tablewright.plans.digests import digest
from tablewright.plans.kinds import Stored
from tablewright.plans.project import Project
from tablewright.sources.files import Files, list_files
from tablewright.tables import Table, plain_name
from tablewright.tables.storage import staged

_LEDGER_SCHEMA = (
    "path STRING, length BIGINT, modified_micros BIGINT, unit_start TIMESTAMP_NTZ"
)
_FILE_COLUMNS = ["path", "length", "modified_micros"]


def restate_changed_files(
    project: Project, execution_time: TimeLike
) -> dict[str, list[Period]]:
    """Mark periods whose files changed since the last call as due, including in downstream models.

    Call this before each run; the run then reprocesses non-contiguous periods in a single load.
    Returns the changed periods for each model that reads such files. The first call treats every
    file as new. Models that cannot be restated are skipped. If a call is interrupted, the next one
    detects the same changes again.
    """
    periods_by_model: dict[str, list[Period]] = {}
    for model in project.models.values():
        is_stored = isinstance(model.kind, Stored)
        if is_stored and not model.kind.restatable:
            continue
        unit = model.kind.unit if is_stored else Unit.HOUR
        covered = Period(
            project.start_of(model.name), to_utc_datetime(execution_time)
        ).widened(unit)
        for source, time_col in model.event_times.items():
            if not isinstance(files := project.sources.get(source), Files):
                continue
            ledger_name = plain_name(
                f"{model.name}__files_{digest(files, time_col, unit)}"
            )
            ledger = project.warehouse.table(ledger_name)
            with _track_changed_periods(
                ledger, files, TimeColumn.of(time_col), unit, covered
            ) as periods:
                for period in periods:
                    project.restate(model.name, period)
            periods_by_model[model.name] = merge_periods(
                [*periods_by_model.get(model.name, []), *periods]
            )
    return periods_by_model


@contextmanager
def _track_changed_periods(
    ledger: Table, files: Files, time: TimeColumn, unit: Unit, covered: Period
) -> Iterator[list[Period]]:
    """Yield the periods whose files differ from the ledger, then update it if the block succeeds."""
    ledger.create(as_schema(_LEDGER_SCHEMA))
    folder = ledger.warehouse.folder
    ledger_df = ledger.read()
    with staged(folder, list_files(ledger.spark, files.path)) as listing_df:
        new_df = listing_df.join(ledger_df, _FILE_COLUMNS, "left_anti")
        removed_df = ledger_df.join(listing_df, _FILE_COLUMNS, "left_anti")
        (min_mtime,) = new_df.agg(F.min("modified_micros")).first()
        if min_mtime is None and removed_df.isEmpty():
            yield []
            return
        entries_df = (
            ledger_df.limit(0)
            if min_mtime is None
            else _read_file_units(new_df, min_mtime, files, time, unit)
        )
        with staged(folder, entries_df) as added_df:
            affected_df = filter_time_range(
                added_df.unionByName(removed_df), "unit_start", covered
            )
            unit_starts = affected_df.select("unit_start").distinct().collect()
            yield merge_periods(
                Period(start, unit.shift(start, 1)) for (start,) in unit_starts
            )
            ledger.replace(
                ledger_df.join(listing_df, _FILE_COLUMNS, "left_semi").unionByName(
                    added_df
                )
            )


def _read_file_units(
    new_df: DataFrame, min_mtime: int, files: Files, time: TimeColumn, unit: Unit
) -> DataFrame:
    """Return each new file with its time units. Spark skips files modified before ``min_mtime``."""
    source_df = files.read(new_df.sparkSession)
    unit_start = floor_time(time.timestamp(source_df.schema), unit)
    units_df = (
        source_df.filter(
            col("_metadata.file_modification_time") >= timestamp_micros(lit(min_mtime))
        )
        .select(
            col("_metadata.file_path").alias("path"), unit_start.alias("unit_start")
        )
        .distinct()
    )
    return new_df.join(units_df, "path", "left")
