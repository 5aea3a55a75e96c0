"""Test job edge cases on small hand-written inputs with manually computed results.

The malformed values below are synthetic test data.
"""

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tablewright.jobs import (
    beer_hall,
    incremental,
    ingestion,
    marts,
    reports,
    storage,
    streams,
)
from tablewright.jobs.datasets import SCHEMAS, get_table_path
from tests.support import at, bag, day

SHIFT_HEADER = "shift_id;waiter_id;work_date;clock_in;on_call;station;tips;note"
SHIFT_RECORD = "1;3;2024-01-05;2024-01-05T09:30:00;YES;007;1.5; x "


@pytest.fixture
def data_of(frame, tmp_path):
    """Return a function that writes each table's rows as Parquet and returns the data directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            frame(SCHEMAS[name], *rows).write.parquet(get_table_path(tmp_path, name))
        return str(tmp_path)

    return write_tables


def make_csv_line_rows(folder, *lines):
    return [
        (folder, "a.csv", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def test_valid_shift_is_loaded_without_trimming(spark, data_of):
    data_dir = data_of(
        csv_lines=make_csv_line_rows("staff_shifts", SHIFT_HEADER, SHIFT_RECORD)
    )
    expected_shift = (
        1,
        3,
        day(5),
        datetime(2024, 1, 5, 9, 30),
        True,
        "007",
        Decimal("1.50"),
        " x ",
    )
    assert bag(ingestion.csv_typed_load(spark, data_dir)) == bag([expected_shift])


@pytest.mark.parametrize(
    ("sound", "unsound", "column"),
    [
        (";2024-01-05;", ";2024;", "work_date"),
        (";2024-01-05;", ";2024-01-05 junk;", "work_date"),
        ("T09:30:00", "", "clock_in"),
        ("09:30:00", "09:30:00+05:00", "clock_in"),
        (";3;", "; 3 ;", "waiter_id"),
    ],
)
def test_rejects_shift_with_malformed_value(spark, data_of, sound, unsound, column):
    lines = make_csv_line_rows(
        "staff_shifts", SHIFT_HEADER, SHIFT_RECORD.replace(sound, unsound)
    )
    with pytest.raises(Exception, match=f"Column {column} holds"):
        ingestion.csv_typed_load(spark, data_of(csv_lines=lines))


def test_json_parsing_allows_duplicate_keys_but_not_trailing_content(spark, data_of):
    payloads = {
        "repeats": '{"id":1,"name":"a","value":"v","x":1,"x":2,"details":{"y":1,"y":2,"price":3}}',
        "mistyped": '{"details":[],"id":"1","name":"c","value":5,"x":1,"x":2}',
        "junk": '{"id":2,"name":"b","value":"w"},0] junk',
    }
    dishes = [
        (k, "dishes", None, None, "1704067200", p, None, None)
        for k, p in payloads.items()
    ]
    parts = [
        (f"{k}.0", "dishes__parts", k, 0, None, p, None, None)
        for k, p in payloads.items()
    ]
    data_dir = data_of(loader_rows=dishes + parts)
    parents_df = ingestion.loader_parent_ingest(spark, data_dir)
    assert bag(parents_df.select("row_id", "dish_id", "dish_name", "price")) == bag(
        [
            ("repeats", 1, "a", 3.0),
            ("mistyped", None, "c", None),
            ("junk", None, None, None),
        ]
    )
    children_df = ingestion.loader_child_ingest(spark, data_dir).select(
        "parent_id", "element"
    )
    assert dict(children_df.collect()) == {
        "repeats": "v",
        "mistyped": None,
        "junk": None,
    }


def test_menu_ids_preserve_leading_zeros(spark, data_of):
    data_dir = data_of(
        csv_lines=make_csv_line_rows(
            "menu_items", "id,item_name,item_group,item_price", "007,Ale,Beer,2.50"
        ),
        order_item_details=[
            (item, None, item, 2, 1, "2024-01-05") for item in ("7", "007")
        ],
    )
    expected_line = ("007", None, "007", 2, 5.0, "2024-01-05")
    assert bag(beer_hall.order_item_fact(spark, data_dir)) == bag([expected_line])
    expected_order = (
        "007",
        None,
        "2024-01-05",
        Decimal("5.00"),
        Decimal("0.50"),
        Decimal("5.50"),
    )
    assert bag(beer_hall.order_fact(spark, data_dir)) == bag([expected_order])


@pytest.mark.parametrize("job", [beer_hall.order_item_fact, beer_hall.order_fact])
def test_empty_inputs_produce_empty_fact_table(spark, data_of, job):
    assert job(spark, data_of(csv_lines=[], order_item_details=[])).isEmpty()


def test_streaming_revenue_is_computed_per_line_item(frame, warehouse, data_of):
    lines = [(n, 1, 1, quantity, day(1), at(1)) for n, quantity in enumerate([0, 2])]
    landing_path = get_table_path(data_of(order_items=lines), "order_items")
    menu_df = frame(SCHEMAS["menu_days"], (1, "Soup", math.inf, day(1)))
    table = streams.stream_item_revenue(warehouse, landing_path, menu_df)
    assert bag(table.read()) == bag([(day(1), 1, 2, 2, math.nan)])


def test_shifts_preserve_nulls_and_large_integers(spark, data_of):
    large_int, seconds_per_hour = 2**62 + 1, 3_600
    orders = [
        (2, 5, 0, None),
        (1, None, 0, None),
        (3, 5, 8 * seconds_per_hour - 1, None),
        (4, large_int, 8 * seconds_per_hour, large_int),
    ]
    rows = [
        (n, customer, large_int, start, end, day(1), at(1))
        for n, customer, start, end in orders
    ]
    assert bag(marts.waiter_shifts_python(spark, data_of(dine_orders=rows))) == bag(
        [
            (large_int, 1, datetime(1970, 1, 1), None, 3, None),
            (large_int, 2, datetime(1970, 1, 1, 8), large_int, 1, large_int),
        ]
    )


def test_view_counts_only_latest_version_of_corrected_order(spark, data_of):
    corrected_at = datetime(2024, 3, 5)
    orders = [
        (1, None, 7, 0, 600, day(1), at(1)),
        *[(1, None, 8, 0, 119, day(1), corrected_at)] * 2,
        (2, None, 8, 50, 50, day(1), at(1)),
        (3, None, 9, 50, 49, day(1), at(1)),
        (4, None, 9, 0, 60, day(2), at(2)),
        (4, None, None, 0, 60, day(2), corrected_at),
    ]
    result_df = marts.view_over_embedded_model(spark, data_of(dine_orders=orders))
    assert bag(result_df) == bag([(8, day(1), 2, 2, 1), (9, day(1), 1, 0, None)])


def test_one_day_range_frame_includes_both_bounds_and_ties(spark, data_of):
    times = [at(1), at(2), at(2), at(2) + timedelta(microseconds=1)]
    purchases = [
        (f"t{n}", "p", "c", Decimal(10**n), time, method, None, at(3))
        for n, (time, method) in enumerate(zip(times, [None, "", "card", None]))
    ]
    assert bag(
        reports.trailing_purchase_frames(spark, data_of(purchases=purchases))
    ) == bag(
        [
            ("t0", "p", 1, None, None, 1, 1, None, None),
            ("t1", "p", 11, None, "", 3, 111, None, ""),
            ("t2", "p", 111, None, "", 3, 111, None, ""),
            ("t3", "p", 1111, None, "", 3, 1110, "", ""),
        ]
    )


def test_repair_loads_late_rows_only_for_invalidated_hours(spark, data_of):
    # January 3 is a Wednesday, so the hour starting at 19:00 is invalidated.
    purchases = [
        ("t", "p", "c", Decimal(1), at(3, hour), None, None, loaded_at)
        for hour in (18, 19)
        for loaded_at in (at(3, hour), at(9))
    ]
    result_df = incremental.repair_scattered_hours(spark, data_of(purchases=purchases))
    assert bag(result_df) == bag(
        [(at(3, 18), "p", 1, 1, "earlier"), (at(3, 19), "p", 2, 2, "repair")]
    )


def test_order_totals_keep_orders_without_lines_and_ignore_null_prices(spark, data_of):
    def make_line(order_key, price, ship_date):
        return (
            order_key,
            None,
            None,
            None,
            None,
            price,
            0.5,
            None,
            None,
            None,
            ship_date,
        )

    orders = [
        (order_key, 10 * order_key, None, None, None, None) for order_key in (1, 2, 3)
    ]
    lines = [
        make_line(1, 8.0, datetime(1997, 1, 1)),
        make_line(1, -2.0, None),
        make_line(2, None, at(1)),
    ]
    data_dir = data_of(orders=orders, lineitem=[*lines, make_line(9, 1.0, None)])
    expected = [(1, 10, 2, 3.0), (2, 20, 1, None), (3, 30, 0, None)]
    assert bag(storage.bucketed_order_totals(spark, data_dir)) == bag(expected)
