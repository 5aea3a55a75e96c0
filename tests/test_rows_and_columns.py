from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc_nulls_first, desc_nulls_last

from tablewright import Period, TimeColumn, Unit
from tablewright.errors import SchemaError
from tablewright.operators import columns, rows, spines
from tablewright.operators.fitting import fit_per_key
from tablewright.operators.joins import lookup
from tablewright.operators.timerange import (
    EPOCH_MILLIS,
    EPOCH_SECONDS,
    filter_time_range,
)
from tests.support import at, bag, day, values


def test_star_excludes_columns_and_applies_prefix_and_suffix(frame):
    df = frame("a INT, b INT, `c.d` INT", (1, 2, 3))
    selected_df = df.select(*columns.star(df, exclude="B", prefix="p_", suffix="_s"))
    assert selected_df.first().asDict() == {"p_a_s": 1, "p_c.d_s": 3}


def test_conform_reorders_casts_and_adds_missing_columns(frame):
    df = frame("extra INT, B STRING, a INT", (0, "2024-01-02", 1))
    conformed_df = columns.conform(df, "a STRING, b DATE, c INT")
    assert conformed_df.first().asDict() == {"a": "1", "b": day(2), "c": None}


def test_conform_fails_on_invalid_cast_unless_lenient(frame):
    df = frame("n STRING, d STRING", ("x", "2024-01-02 00:00"), ("1", "2024-02-30"))
    lenient_df = columns.conform(df, "n INT, d DATE", lenient=True)
    assert bag(lenient_df) == bag([(None, None), (1, None)])
    with pytest.raises(
        PySparkException, match="Column n holds a value that is no int: x"
    ):
        columns.conform(df, "n INT").collect()


def test_require_columns_reports_all_schema_mismatches(frame):
    with pytest.raises(
        SchemaError, match="a should be bigint but is int; b .* missing"
    ):
        columns.require_columns(frame("a INT"), "a BIGINT, b STRING")


@pytest.mark.parametrize(
    ("order", "kept"), [(desc_nulls_last, 2), (desc_nulls_first, None)]
)
def test_deduplicate_respects_null_ordering(frame, order, kept):
    df = frame("k INT, v INT", (None, 1), (None, 2), (None, None), (None, 2))
    assert bag(rows.deduplicate(df, "k", order("v"))) == bag([(None, kept)])


def test_ensure_unique_key_rejects_duplicates_even_on_count(frame):
    with pytest.raises(PySparkException, match="Repeated key"):
        rows.ensure_unique_key(frame("k INT, v INT", (1, 1), (1, 1)), "k").count()


def test_paginate_distinct_values_returns_sorted_pages(frame):
    names_df = frame("name STRING", *zip(["d", "b", None, "a", "b", "c"]))
    assert list(rows.paginate_distinct_values(names_df.dropna(), "name", size=2)) == [
        ["a", "b"],
        ["c", "d"],
    ]
    with pytest.raises(ValueError, match="null"):
        next(rows.paginate_distinct_values(names_df, "name"))


def test_union_common_drops_columns_with_mismatched_types(frame):
    first_df = frame("b INT, t INT, a INT, x INT", (1, 0, 2, 0), (1, 0, 2, 0))
    second_df = frame("a INT, t STRING, b INT", (4, "0", 3))
    assert rows.union_common(first_df, second_df).columns == ["b", "a"]
    assert bag(rows.union_common(first_df, second_df, distinct=True)) == bag(
        [(1, 2), (3, 4)]
    )
    assert bag(rows.union_common(first_df, second_df, enabled=False)) == bag(
        [(1, 2), (1, 2)]
    )
    with pytest.raises(SchemaError):
        rows.union_common(first_df, frame("z INT"))


def test_expand_range_handles_long_ranges_and_skips_empty_ones(frame):
    ranges_df = frame("low BIGINT, high BIGINT", (-5, 10_000), (3, 2), (None, 4))
    expanded_df = rows.expand_range(ranges_df, "low", "high", "n")
    assert values(expanded_df, "n") == list(range(-5, 10_001))


def test_lookup_preserves_column_order_and_never_matches_null_keys(frame):
    facts_df = frame("v INT, k INT", (1, 1), (2, None))
    names_df = frame("id INT, name STRING", (1, "one"), (None, "none"))
    assert bag(lookup(facts_df, names_df, {"k": "id"})) == bag(
        [(1, 1, "one"), (2, None, None)]
    )
    assert bag(lookup(facts_df, names_df, {"k": "id"}, "left_anti")) == bag([(2, None)])


def epoch(moment):
    return int(moment.replace(tzinfo=UTC).timestamp())


TIME_COLUMN_CASES = {
    "TIMESTAMP_NTZ": (TimeColumn("t"), lambda t: t),
    "TIMESTAMP": (TimeColumn("t"), lambda t: t.replace(tzinfo=UTC)),
    "INT": (TimeColumn("t", EPOCH_SECONDS), epoch),
    "DOUBLE": (TimeColumn("t", EPOCH_SECONDS), epoch),
    "BIGINT": (TimeColumn("t", EPOCH_MILLIS), lambda t: epoch(t) * 1000),
    "LONG": (TimeColumn("t", "%Y%m%d%H"), lambda t: int(f"{t:%Y%m%d%H}")),
    "STRING": (TimeColumn("t", "%Y/%m/%dT%H"), lambda t: f"{t:%Y/%m/%dT%H}"),
}


@pytest.mark.parametrize("data_type", TIME_COLUMN_CASES)
def test_all_time_formats_are_filtered_and_decoded_consistently(frame, data_type):
    time_column, encode = TIME_COLUMN_CASES[data_type]
    timestamps = [at(1, 23), at(2), at(3, 11), at(3, 12)]
    df = frame(
        f"t {data_type}", (None,), *((encode(timestamp),) for timestamp in timestamps)
    )
    filtered_df = filter_time_range(df, time_column, Period(at(2), at(3, 12)))
    decoded_df = filtered_df.select(
        time_column.timestamp(df.schema), time_column.day(df.schema)
    )
    assert bag(decoded_df) == bag([(at(2), day(2)), (at(3, 11), day(3))])


def test_malformed_time_strings_match_exactly_one_consecutive_period(frame):
    time_strings = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-02 00:00",
        "2024-01-02x",
        "2024-01-03",
    ]
    df = frame("t STRING", *zip(time_strings))
    time_column = TimeColumn("t")
    batches = Period.of(day(1), day(4)).batches(Unit.DAY, 2)
    values_per_batch = [
        values(df.filter(time_column.claimed_by(b, df.schema)), "t") for b in batches
    ]
    assert values_per_batch == [time_strings[:4], time_strings[4:]]
    assert values(filter_time_range(df, "t", batches[0]), "t") == time_strings[:2]


def test_numeric_time_column_requires_numeric_format(frame):
    with pytest.raises(SchemaError, match="cannot hold times"):
        filter_time_range(frame("t BIGINT"), "t", Period(at(1), at(2)))


def test_monthly_spine_is_anchored_to_start_date(spark):
    spine_df = spines.date_spine(spark, "month", day(31), date(2024, 4, 29))
    assert values(spine_df, "date_month") == [
        day(31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    with pytest.raises(ValueError, match="after its end"):
        spines.date_spine(spark, "day", day(2), day(1))


def test_daily_balances_start_from_opening_balances(frame):
    changes_df = frame(
        "k INT, d DATE, v INT", (1, day(3), 5), (1, day(3), 1), (2, day(4), None)
    )
    opening_df = frame("k INT, v INT", (1, 10), (3, 7))
    balances_df = spines.daily_balances(
        changes_df, "k", "d", "v", Period.of(day(2), day(4)), opening_df
    )
    assert bag(balances_df) == bag(
        [(1, day(2), 10), (1, day(3), 16), (1, day(4), 16), (2, day(4), 0)]
        + [(3, day(day_number), 7) for day_number in (2, 3, 4)]
    )


def test_sum_over_spines_clamps_to_month_end(frame):
    facts_df = frame(
        "k INT, t TIMESTAMP_NTZ", (1, datetime(2024, 2, 28)), (1, datetime(2024, 2, 29))
    )
    sums_df = spines.sum_over_spines(
        facts_df,
        "k",
        "t",
        {"n": "1"},
        steps=["month"],
        start=day(31),
        end=date(2024, 3, 31),
    )
    expected = [(day(31), 1), (date(2024, 2, 29), 1), (date(2024, 3, 31), 0)]
    assert bag(sums_df.select("spine_date", "n")) == bag(expected)


def test_fit_per_key_passes_dense_summed_series_and_skips_none_results(frame):
    points_df = frame(
        "k INT, x INT, y INT", (1, 0, 2), (1, 0, 3), (1, 2, 1), (None, 1, 4), (2, 1, 0)
    )

    def format_series(series):
        return (str(series.tolist()),) if series.any() else None

    fitted_df = fit_per_key(
        points_df,
        "k",
        step="x",
        amount="y",
        length=3,
        fit=format_series,
        returns="s STRING",
    )
    assert bag(fitted_df) == bag([(1, "[5.0, 0.0, 1.0]"), (None, "[0.0, 4.0, 0.0]")])
