"""Date spines and gap-filled aggregations over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    lead,
    lit,
    month,
    pmod,
    sequence,
    struct,
    transform,
    year,
)

from tablewright.expressions import Expression, Names, as_column, as_list
from tablewright.functions.arithmetic import floor_div
from tablewright.periods import Period

_STEP_DAYS = {"day": 1, "week": 7}
_STEP_MONTHS = {"month": 1, "quarter": 3, "year": 12}
STEPS = (*_STEP_DAYS, *_STEP_MONTHS)


def spine_dates(step: str, start: date, end: date) -> Column:
    """Return an array of dates from ``start`` through ``end`` at intervals of ``step``.

    Dates are offsets from ``start``, so monthly steps from January 31 give the last day of
    February, then March 31.
    """
    if step not in STEPS:
        raise ValueError(f"The step must be one of {STEPS}, not {step!r}")
    if start > end:
        raise ValueError(f"The spine starts on {start}, after its end on {end}")
    interval = (
        f"{_STEP_DAYS[step]} DAY"
        if step in _STEP_DAYS
        else f"{_STEP_MONTHS[step]} MONTH"
    )
    return expr(f"sequence(DATE '{start}', DATE '{end}', INTERVAL {interval})")


def date_spine(spark: SparkSession, step: str, start: date, end: date) -> DataFrame:
    """Return one row per date of :func:`spine_dates`, in the column ``date_<step>``."""
    return spark.range(1).select(
        explode(spine_dates(step, start, end)).alias(f"date_{step}")
    )


def _floor_to_spine_date(day: Column, step: str, start: date) -> Column:
    """Round ``day`` down to the nearest date that is a whole number of steps from ``start``."""
    origin = lit(start)
    if step in _STEP_DAYS:
        return date_sub(day, pmod(datediff(day, origin), lit(_STEP_DAYS[step])))
    step_months = _STEP_MONTHS[step]
    month_diff = year(day) * 12 + month(day) - (start.year * 12 + start.month)
    complete_months = month_diff - (add_months(origin, month_diff) > day).cast("int")
    return add_months(
        origin, (floor_div(complete_months, step_months) * step_months).cast("int")
    )


def sum_over_spines(
    df: DataFrame,
    key: Names,
    day: Expression,
    amounts: Mapping[str, Expression],
    *,
    steps: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Sum amounts per key over every period of several date spines, zero-filling empty periods.

    The result has ``step_unit``, ``spine_date``, the key and the sums. A period runs from its
    spine date up to the next step, even past ``end``. Facts are pre-aggregated to one row per key
    and day, and zero rows are generated per key, which avoids a join with the spine.
    """
    keys = as_list(key)
    daily_df = df.groupBy(*keys, as_column(day).cast("date").alias("_day")).agg(
        *(F.sum(as_column(amount)).alias(name) for name, amount in amounts.items())
    )

    def build_slot(step: str, spine_date: Column) -> Column:
        return struct(lit(step).alias("step_unit"), spine_date.alias("spine_date"))

    def build_spine_slots(step: str) -> Column:
        return transform(
            spine_dates(step, start, end),
            lambda spine_date: build_slot(step, spine_date),
        )

    row_slots = array(
        *(
            build_slot(step, _floor_to_spine_date(col("_day"), step, start))
            for step in steps
        )
    )
    facts_df = daily_df.select(inline(row_slots), *keys, *amounts)
    zero_fill_df = (
        df.select(*keys)
        .distinct()
        .select(inline(concat(*map(build_spine_slots, steps))), *keys)
        .withColumns({name: lit(0) for name in amounts})
    )
    return (
        facts_df.filter(col("spine_date").between(start, end))
        .unionByName(zero_fill_df)
        .groupBy("step_unit", "spine_date", *keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )


def daily_balances(
    changes_df: DataFrame,
    key: Names,
    day: str,
    amount_col: str,
    period: Period,
    opening_df: DataFrame | None = None,
) -> DataFrame:
    """Compute a daily running total per key, forward-filling days without changes.

    A key appears from its first change in the period, or from the period's start if ``opening_df``
    holds its balance for the previous day. All days are computed at once rather than iteratively,
    and the window processes at most one row per key and day regardless of the number of changes.
    """
    keys = as_list(key)
    entries_df = changes_df.select(*keys, day, amount_col)
    entries_df = entries_df.filter(col(day).between(period.first_day, period.last_day))
    if opening_df is not None:
        opening_entries_df = opening_df.select(
            *keys, lit(period.first_day).alias(day), amount_col
        )
        entries_df = entries_df.unionByName(opening_entries_df)

    window = Window.partitionBy(*keys).orderBy(day)
    valid_until = coalesce(date_sub(lead(day).over(window), 1), lit(period.last_day))
    return (
        entries_df.groupBy(*keys, day)
        .agg(coalesce(F.sum(amount_col), lit(0)).alias(amount_col))
        .withColumns(
            {amount_col: F.sum(amount_col).over(window), "_until": valid_until}
        )
        .select(*keys, explode(sequence(day, "_until")).alias(day), amount_col)
    )
