"""Streaming aggregation over calendar-aligned tumbling windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_add, timestamp_micros, window

from tablewright.expressions import Names, as_list
from tablewright.functions.times import (
    epoch_micros,
    floor_time,
    from_epoch_micros,
    utc_timestamp,
)
from tablewright.periods import UNIT_LENGTHS, Unit


def aggregate_by_interval(
    stream: DataFrame,
    time_col: str,
    unit: Unit,
    aggregates: Sequence[Column],
    *,
    key: Names = (),
    lateness: timedelta,
    arrived_at: str | None = None,
) -> DataFrame:
    """Aggregate by key and tumbling UTC window, identified by ``interval_start`` in the output.

    A window closes and its state is evicted once an event time is at least ``lateness`` past its
    end. In append mode, the sink receives each window once, when it closes. In update mode, it also
    receives partial results for open windows.

    With only a watermark, whether a late row is dropped depends on micro-batch boundaries. For
    deterministic results, pass ``arrived_at``, an arrival time column the stream must be ordered
    by. A row is then included if and only if it arrived between its event time and ``lateness``
    after the end of its window.
    """
    if unit not in UNIT_LENGTHS:
        raise ValueError(
            f"A stream is cut into intervals of a day or less, not of a {unit}"
        )
    window_duration = UNIT_LENGTHS[unit]

    def to_utc(col_name: str) -> Column:
        return utc_timestamp(col(col_name), stream.schema[col_name].dataType)

    def to_millis(duration: timedelta) -> int:
        return duration // timedelta(milliseconds=1)

    event_time = to_utc(time_col)
    if arrived_at:
        deadline_offset_ms = lit(to_millis(window_duration + lateness))
        deadline = timestamp_add(
            "MILLISECOND", deadline_offset_ms, floor_time(event_time, unit)
        )
        stream = stream.filter(
            (to_utc(arrived_at) >= event_time) & (to_utc(arrived_at) < deadline)
        )
    return (
        stream.withColumn("_event_time", timestamp_micros(epoch_micros(event_time)))
        .withWatermark("_event_time", f"{to_millis(lateness)} milliseconds")
        .groupBy(
            window("_event_time", f"{to_millis(window_duration)} milliseconds"),
            *as_list(key),
        )
        .agg(*aggregates)
        .select(
            from_epoch_micros("unix_micros(window.start)").alias("interval_start"), "*"
        )
        .drop("window")
    )
