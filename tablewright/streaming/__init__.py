"""Incremental table updates with Structured Streaming."""

from tablewright.streaming.joins import join_streams
from tablewright.streaming.sinks import (
    TableSink,
    append_sink,
    history_sink,
    open_interval_sink,
    partition_sink,
    read_files,
    refresh_sink,
    totals_sink,
    upsert_sink,
    view_sink,
)
from tablewright.streaming.windows import aggregate_by_interval

__all__ = [
    "TableSink",
    "aggregate_by_interval",
    "append_sink",
    "history_sink",
    "join_streams",
    "open_interval_sink",
    "partition_sink",
    "read_files",
    "refresh_sink",
    "totals_sink",
    "upsert_sink",
    "view_sink",
]
