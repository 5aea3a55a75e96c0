"""Calendar slot scheduling for many tables at once: coverage, due slots, readiness and batching.

Times are epoch milliseconds. ``unit`` is a column of :class:`~tablewright.periods.Unit` values;
rows with any other value produce no slots.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    when,
)

from tablewright.expressions import Expression, Names, as_column, as_list
from tablewright.functions.times import SlotCalendar
from tablewright.operators.joins import lookup
from tablewright.operators.maintenance import sum_by_key
from tablewright.operators.rows import expand_range
from tablewright.periods import Period


class Alignment(StrEnum):
    """How a range that starts or ends inside a slot is aligned to slot boundaries."""

    OUTWARD = "outward"
    """Include every slot that overlaps the range."""
    INWARD = "inward"
    """Include only slots that are fully contained in the range."""
    PARTIAL = "partial"
    """Include every slot that overlaps the range, truncating the last one at the range's end."""


def split_into_slots(
    ranges_df: DataFrame, unit: Expression, alignment: Expression
) -> DataFrame:
    """Split ranges (``start_ts``, ``end_ts``) into one row per slot (``slot_start``, ``slot_end``)."""
    calendar = SlotCalendar(unit)
    mode = as_column(alignment)
    start = col("start_ts")
    end = col("end_ts")
    slot = col("_slot")
    is_inward = mode == Alignment.INWARD.value
    first_slot = when(is_inward, calendar.first_from(start)).otherwise(
        calendar.containing(start)
    )
    stop_slot = when(is_inward, calendar.containing(end)).otherwise(
        calendar.first_from(end)
    )
    bounds = {
        "slot_start": calendar.start_of(slot),
        "slot_end": least(
            calendar.start_of(slot + 1), when(mode == Alignment.PARTIAL.value, end)
        ),
    }
    slots_df = expand_range(
        ranges_df.filter(start < end), first_slot, stop_slot - 1, "_slot"
    )
    return slots_df.withColumns(bounds).drop("_slot")


def _coverage_changes(
    requested_df: DataFrame,
    covered_df: DataFrame,
    keys: list[str],
    calendar: SlotCalendar,
) -> DataFrame:
    """Return the slots (``_from``) where a key's covered or settled ranges start (+1) or end (-1).

    A slot is settled if the slot ``_lookback`` positions later is covered. The result has at most
    one row per key and slot, regardless of how many ranges were logged for the key.
    """

    def explode_deltas(df: DataFrame, *deltas: tuple[str, int, int]) -> DataFrame:
        structs_sql = ", ".join(
            f"({slot} AS _from, {covered_delta} AS _covers, {settled_delta} AS _settles)"
            for slot, covered_delta, settled_delta in deltas
        )
        return df.select(*requested_df.columns, expr(f"inline(array({structs_sql}))"))

    start, end = col("start_ts"), col("end_ts")
    covered_bounds = {
        "_low": greatest(calendar.first_from(start), "_first"),
        "_high": least(calendar.containing(end), "_stop"),
    }
    clipped_df = lookup(
        covered_df.select(*keys, start, end), requested_df, keys, "inner"
    ).withColumns(covered_bounds)
    range_endpoints_df = explode_deltas(
        clipped_df.filter("_low < _high"),
        ("_low", 1, 0),
        ("_high", -1, 0),
        ("greatest(_low - _lookback, _first)", 0, 1),
        ("greatest(_high - _lookback, _first)", 0, -1),
    )
    schedule_endpoints_df = explode_deltas(
        requested_df, ("_first", 0, 0), ("_stop", 0, 0)
    )
    return sum_by_key(
        schedule_endpoints_df.unionByName(range_endpoints_df),
        [*requested_df.columns, "_from"],
    )


def _due_runs(
    schedules_df: DataFrame,
    covered_df: DataFrame,
    keys: list[str],
    unit: str,
    lookback: Expression,
) -> DataFrame:
    """Return runs of due slots (``_from``, ``_until``, ``reason``) with the other schedule columns.

    Operates on range endpoints, so covered slots are never enumerated.
    """
    calendar = SlotCalendar(unit)
    bounds = {
        "_first": calendar.containing(col("start_ts")),
        "_stop": calendar.containing(col("end_ts")),
        "_lookback": greatest(as_column(lookback), lit(0)),
    }
    requested_df = (
        schedules_df.withColumns(bounds)
        .drop("start_ts", "end_ts")
        .filter("_first < _stop")
    )
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("_from")
    state_columns = {
        "_until": lead("_from").over(ordered_window),
        "_is_missing": F.sum("_covers").over(ordered_window) == 0,
        "_is_settled": F.sum("_settles").over(ordered_window) > 0,
    }
    return (
        _coverage_changes(requested_df, covered_df, keys, calendar)
        .withColumns(state_columns)
        .filter("_until IS NOT NULL")
        .withColumn("_any_missing", F.max("_is_missing").over(key_window))
        .filter("_is_missing OR (_any_missing AND NOT _is_settled)")
        .select(
            *(name for name in requested_df.columns if name not in bounds),
            "_from",
            "_until",
            expr("if(_is_missing, 'missing', 'lookback') AS reason"),
        )
    )


def due_slots(
    schedules_df: DataFrame,
    covered_df: DataFrame,
    key: Names,
    unit: str,
    lookback: Expression = "0",
) -> DataFrame:
    """Return the slots to compute for each key, as ``slot_start``, ``slot_end`` and ``reason``.

    ``schedules_df`` has one row per key and requests the slots from the one containing
    ``start_ts`` to the last one that ends by ``end_ts``. ``covered_df`` holds merged ranges. A slot
    that is not fully covered is 'missing'. If a key has missing slots, a covered slot is due as
    'lookback' when the slot ``lookback`` positions later is missing or beyond the schedule's end.
    """
    keys = as_list(key)
    calendar = SlotCalendar(unit)
    slot = col("_slot")
    runs_df = _due_runs(schedules_df, covered_df, keys, unit, lookback)
    return expand_range(runs_df, "_from", "_until - 1", "_slot").select(
        *keys,
        calendar.start_of(slot).alias("slot_start"),
        calendar.start_of(slot + 1).alias("slot_end"),
        "reason",
    )


def missing_batches(
    schedules_df: DataFrame,
    covered_df: DataFrame,
    key: Names,
    unit: str,
    batch_size: Expression,
) -> DataFrame:
    """Split each contiguous run of missing slots into batches of at most ``batch_size`` slots.

    Takes the same inputs as :func:`due_slots`. A size that is null or below 1 means no limit.
    Returns ``batch_no`` (from 1 per key), ``batch_start``, ``batch_end`` and ``slot_count``.
    """
    keys = as_list(key)
    calendar = SlotCalendar(unit)
    size = as_column(batch_size)
    cumulative_batches = F.sum("_batches").over(
        Window.partitionBy(*keys).orderBy("_from")
    )
    runs_df = (
        _due_runs(schedules_df, covered_df, keys, unit, lookback="0")
        .withColumn("_size", when(size >= 1, size).otherwise(expr("_until - _from")))
        .withColumn("_batches", expr("(_until - _from + _size - 1) div _size"))
        .withColumn("_earlier", cumulative_batches - col("_batches"))
    )
    first_slot = expr("_from + (_batch - 1) * _size")
    stop_slot = expr("least(_from + _batch * _size, _until)")
    return expand_range(runs_df, "1L", "_batches", "_batch").select(
        *keys,
        expr("int(_earlier + _batch) AS batch_no"),
        calendar.start_of(first_slot).alias("batch_start"),
        calendar.start_of(stop_slot).alias("batch_end"),
        (stop_slot - first_slot).alias("slot_count"),
    )


def ready_days(
    arrivals_df: DataFrame,
    key: Names,
    day_col: str,
    period: Period,
    is_ready: Expression,
) -> DataFrame:
    """Return the days in a period that satisfy ``is_ready``, for each key.

    ``arrivals_df`` has one row per key and day, with the metrics the predicate needs; a day without
    a row is not ready. ``in_order`` indicates whether all earlier days are also ready, which is
    required for a table that depends on its own previous output.
    """
    ready_df = arrivals_df.filter(
        col(day_col).between(period.first_day, period.last_day)
    ).filter(is_ready)
    ready_day_count = row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(day_col)
    )
    elapsed_days = datediff(day_col, lit(period.first_day)) + 1
    return ready_df.withColumn("in_order", ready_day_count == elapsed_days)
