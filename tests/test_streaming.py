"""Test that streams match their batch results across micro-batches, restarts and replays."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, median

from tablewright import Unit, streaming
from tablewright.jobs import streams
from tablewright.jobs.datasets import SCHEMAS
from tablewright.operators.maintenance import Merge
from tablewright.periods import EPOCH
from tablewright.streaming import TableSink
from tablewright.tables import read_history
from tablewright.tables.progress import Progress
from tests.support import at, bag, list_data_files, day, values


def run_with_batch_replay(monkeypatch, run_stream):
    """Fail a stream after the sink write but before the checkpoint commit, then restart it."""
    original_receive = TableSink.receive

    def receive_then_fail(self, batch, batch_id):
        original_receive(self, batch, batch_id)
        raise OSError("made to stop")

    with monkeypatch.context() as patch:
        patch.setattr(TableSink, "receive", receive_then_fail)
        with pytest.raises(StreamingQueryException, match="made to stop"):
            run_stream()
    return run_stream()


def test_latest_orders_replay_is_idempotent_and_moves_rows_between_partitions(
    warehouse, land, monkeypatch
):
    def make_order(order_id, business_day, loaded_day):
        return order_id, None, None, None, None, day(business_day), at(loaded_day)

    source_dir = land(SCHEMAS["dine_orders"], make_order(1, 1, 1), make_order(2, 2, 5))
    streams.stream_latest_orders(warehouse, source_dir)
    land(
        SCHEMAS["dine_orders"],
        make_order(1, 3, 3),
        make_order(1, 3, 3),
        make_order(2, 9, 2),
    )
    table = run_with_batch_replay(
        monkeypatch, lambda: streams.stream_latest_orders(warehouse, source_dir)
    )
    assert bag(table.read()) == bag(
        [(*make_order(1, 3, 3), 3), (*make_order(2, 2, 5), 2)]
    )
    assert table.partitions() == {"event_date=2024-01-02", "event_date=2024-01-03"}


def test_totals_count_late_rows_exactly_once(warehouse, land, frame, monkeypatch):
    menu_df = frame(SCHEMAS["menu_days"], (7, "tea", 1.5, day(1)))
    order_items = [(1, 1, 7, 2, day(1), at(1)), (2, 1, None, None, day(1), at(1))]
    source_dir = land(SCHEMAS["order_items"], *order_items)
    streams.stream_item_revenue(warehouse, source_dir, menu_df)
    land(SCHEMAS["order_items"], *order_items)
    table = run_with_batch_replay(
        monkeypatch, lambda: streams.stream_item_revenue(warehouse, source_dir, menu_df)
    )
    assert bag(table.read()) == bag(
        [(day(1), 7, 2, 4, 6.0), (day(1), None, 2, None, None)]
    )


def test_history_handles_one_or_more_extracts_per_batch(warehouse, land, monkeypatch):
    schema = SCHEMAS["marketing_extracts"]
    source_dir = land(schema, (1, "a", at(1), at(1)), (2, "a", at(1), at(1)))
    streams.stream_status_history(warehouse, source_dir)
    land(schema, (1, "b", at(1), at(2)), (1, "b", at(1), at(3)), (2, "a", at(1), at(3)))
    table = run_with_batch_replay(
        monkeypatch, lambda: streams.stream_status_history(warehouse, source_dir)
    )
    assert bag(read_history(table).drop("updated_at")) == bag(
        [(1, "a", EPOCH, at(2)), (1, "b", at(2), None)]
        + [(2, "a", EPOCH, at(2)), (2, "a", at(3), None)]
    )


def test_daily_window_is_written_once_when_it_closes(warehouse, land, monkeypatch):
    def make_purchase(event_time, loaded_at):
        return "t", "p", "c", Decimal(1), event_time, None, None, loaded_at

    schema = SCHEMAS["purchases"]
    source_dir = land(
        schema, make_purchase(at(1, 5), at(1, 6)), make_purchase(at(3, 23), at(3, 23))
    )
    assert streams.stream_daily_sales(warehouse, source_dir).read().isEmpty()

    just_in_time = make_purchase(at(1), at(3, 23))
    too_late = make_purchase(at(1), at(4))
    land(
        schema,
        just_in_time,
        too_late,
        make_purchase(at(4), at(4)),
        make_purchase(at(30), at(4)),
    )
    table = run_with_batch_replay(
        monkeypatch, lambda: streams.stream_daily_sales(warehouse, source_dir)
    )
    assert bag(table.read()) == bag([(day(1), "p", 2, Decimal(2))])

    files_before = list_data_files(table)
    land(schema, make_purchase(at(6), at(6)))
    assert files_before < list_data_files(
        streams.stream_daily_sales(warehouse, source_dir)
    )


def test_update_mode_includes_open_window(spark, warehouse, land, monkeypatch):
    land("t TIMESTAMP_NTZ", (at(1, 1),))
    source_dir = land("t TIMESTAMP_NTZ", (at(1, 1),), (at(1, 2),))
    stream_df = streaming.read_files(
        spark, source_dir, "t TIMESTAMP_NTZ", files_per_batch=1
    )
    hourly_df = streaming.aggregate_by_interval(
        stream_df, "t", Unit.HOUR, [count("*").alias("n")], lateness=timedelta(days=1)
    )
    sink = streaming.upsert_sink(warehouse.table("hourly"), Merge("interval_start"))
    run_with_batch_replay(monkeypatch, lambda: sink.catch_up(hourly_df))
    assert bag(sink.table.read()) == bag([(at(1, 1), 2), (at(1, 2), 1)])


def test_refresh_sink_recomputes_batch_query_on_new_data(spark, warehouse, land):
    source_dir = land("v INT", (1,), (9,), (5,))
    sink = streaming.refresh_sink(
        warehouse.table("middle"),
        lambda: spark.read.parquet(source_dir).agg(median("v").alias("v")),
    )
    sink.catch_up(streaming.read_files(spark, source_dir, "v INT"))
    assert bag(sink.table.read()) == bag([(5.0,)])


def test_stream_join_matches_in_any_order_and_evicts_state(
    spark, warehouse, land, monkeypatch
):
    left_schema = "k INT, t TIMESTAMP_NTZ"
    right_schema = "j INT, u TIMESTAMP_NTZ, v INT"
    epsilon = timedelta(microseconds=1)
    left_dir = land(
        left_schema, (1, at(5)), (2, at(5)), (None, at(5)), (1, at(20)), folder="left"
    )
    right_dir = land(
        right_schema,
        (1, at(3) - epsilon, 1),
        (1, at(3), 2),
        (1, at(7), 4),
        folder="right",
    )
    joined_df = streaming.join_streams(
        streaming.read_files(spark, left_dir, left_schema),
        streaming.read_files(spark, right_dir, right_schema),
        {"k": "j"},
        times=("t", "u"),
        within=timedelta(days=2),
        spread=2,
    ).drop("u")
    sink = replace(
        streaming.totals_sink(warehouse.table("sums"), ["k", "t"]), state_partitions=2
    )
    sink.catch_up(joined_df)
    assert bag(sink.table.read()) == bag([(1, at(5), 6)])

    # The first rows tie with the previous batch's latest event time; key 3 precedes its match.
    late_rows = [
        (2, at(7), 8),
        (2, at(7), 8),
        (None, at(7), 1),
        (1, at(7) + epsilon, 1),
    ]
    land(right_schema, *late_rows, (1, at(21), 16), (3, at(29), 32), folder="right")
    run_with_batch_replay(monkeypatch, lambda: sink.catch_up(joined_df))
    land(left_schema, (3, at(30)), folder="left")
    land(right_schema, (4, at(29), 64), folder="right")
    query = sink.start(joined_df, availableNow=True)
    query.awaitTermination()
    expected = [(1, at(5), 6), (2, at(5), 16), (1, at(20), 16), (3, at(30), 32)]
    assert bag(sink.table.read()) == bag(expected)
    # Join state retains only the two copies of the last left row and the last two right rows.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4


def test_unmatched_row_is_emitted_after_join_window_closes(warehouse, land):
    def run_stream(orders, items):
        orders = (
            (order_id, None, None, None, None, day(n), at(n)) for order_id, n in orders
        )
        items = ((1, order_id, None, None, day(n), at(n)) for order_id, n in items)
        source_dirs = (
            land(SCHEMAS["dine_orders"], *orders, folder="orders"),
            land(SCHEMAS["order_items"], *items, folder="lines"),
        )
        return values(
            streams.stream_unserved_orders(warehouse, *source_dirs).read(), "id"
        )

    # The orders stream is far ahead, but an item could still arrive on the window's last day.
    assert run_stream([(1, 1), (2, 1), (3, 1), (4, 20)], [(1, 4)]) == []
    assert run_stream([(5, 20)], [(2, 4), (9, 5)]) == [3]


def test_closed_days_survive_restart_and_are_not_reread(warehouse, land, monkeypatch):
    def run_stream(*days):
        purchases = (
            ("t", "p", "c", Decimal(1), at(n), None, None, at(n)) for n in days
        )
        return streams.stream_provisional_sales(
            warehouse, land(SCHEMAS["purchases"], *purchases)
        )

    original_update = Progress.update

    def update_then_fail(progress, **kwargs):
        original_update(progress, **kwargs)
        raise OSError("made to stop")

    with monkeypatch.context() as patch:
        patch.setattr(Progress, "update", update_then_fail)
        with pytest.raises(StreamingQueryException, match="made to stop"):
            run_stream(1, 1, 2, 4)
    table = run_stream()
    columns = ["sale_date", "purchase_count", "is_closed"]
    expected = [(day(1), 2, True), (day(2), 1, False), (day(4), 1, False)]
    assert bag(table.read().select(*columns)) == bag(expected)

    # Corrupt the closed day's file so that any attempt to read it fails.
    (closed_file,) = Path(urlparse(table.location).path).glob(
        "sale_date=2024-01-01/part-*"
    )
    closed_file.write_bytes(b"unreadable")
    later_days_df = (
        run_stream(5).read().filter("sale_date > '2024-01-01'").select(*columns)
    )
    assert bag(later_days_df) == bag(
        [(day(2), 1, True), (day(4), 1, False), (day(5), 1, False)]
    )


def test_view_sink_recovers_from_failure_between_write_and_refresh(
    spark, warehouse, land
):
    def failing_query(df):
        raise OSError("made to stop")

    stream_df = streaming.read_files(spark, land("v INT", (1,), (2,)), "v INT")
    source = warehouse.table("source")
    view = warehouse.table("view")
    with pytest.raises(StreamingQueryException, match="made to stop"):
        streaming.view_sink(source, view, failing_query).catch_up(stream_df)
    assert source.exists and not view.exists
    streaming.view_sink(source, view, lambda df: df.selectExpr("sum(v) v")).catch_up(
        stream_df
    )
    assert bag(view.read()) == bag([(3,)])
