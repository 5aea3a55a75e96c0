import hashlib
import math
import operator
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from tablewright import Unit, functions
from tablewright.periods import to_epoch_millis
from tests.support import bag

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 500_000)


def column(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_safe_arithmetic(frame):
    df = frame("a INT, b INT", (6, 3), (6, None), (None, 3), (None, None), (6, 0))
    assert column(df, functions.safe_add("a", "b")) == [9, 6, 3, None, 6]
    assert column(df, functions.safe_sub("a", "b")) == [3, 6, -3, None, 6]
    assert column(df, functions.safe_div("a", "b")) == [2.0, None, None, None, None]


def test_haversine_handles_antipodes_and_non_finite_input(frame):
    df = frame(
        "lat DOUBLE, lon DOUBLE",
        (40, -100),
        (-40, 80),
        (None, 0),
        (math.nan, 0),
        (0, math.inf),
    )
    miles = column(df, functions.haversine("lat", "lon", "40", "-100"))
    assert miles == [0, pytest.approx(math.pi * 3961), None, None, None]
    kilometres = column(df, functions.haversine("lat", "lon", "40", "-100", unit="km"))
    assert kilometres[1] == pytest.approx(miles[1] * 1.60934)
    with pytest.raises(ValueError, match="unit"):
        functions.haversine("lat", "lon", "0", "0", unit="ft")


def test_all_of_and_any_of_skip_none_and_default_to_true(frame):
    df = frame("a BOOLEAN", (False,))
    assert column(df, functions.all_of(None, "a")) == [False]
    assert column(df, functions.any_of(None, "a")) == [False]
    assert (
        column(df, functions.all_of(None)) == column(df, functions.any_of()) == [True]
    )


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256", "sha512"])
def test_surrogate_key_distinguishes_null_from_empty_string(frame, algorithm):
    df = frame("a INT, b STRING", (1, None), (1, ""), (1, "é"))
    keys = column(
        df, functions.surrogate_key("a", "b", algorithm=algorithm, null_marker="?")
    )
    assert keys == [
        hashlib.new(algorithm, t.encode()).hexdigest() for t in ("1|?", "1|", "1|é")
    ]


def test_mask_preserves_null_and_applies_salt(frame):
    masked = column(
        frame("a STRING", ("x",), (None,)), functions.mask("a", "sha256", salt="s")
    )
    assert masked == [hashlib.sha256(b"sx").hexdigest(), None]


def test_pivot_with_custom_comparison_and_distinct_counts(frame):
    df = frame(
        "size INT, who STRING", (1, "a"), (5, "a"), (9, "a"), (9, "b"), (None, "c")
    )
    counts = functions.pivot_columns(
        "size", [5, 9], compare=operator.ge, prefix="from_"
    )
    distinct_counts = functions.pivot_columns(
        "size",
        [9],
        then="who",
        otherwise="NULL",
        aggregate=count_distinct,
        suffix="_people",
    )
    assert df.agg(*counts, *distinct_counts).first().asDict() == {
        "from_5": 3,
        "from_9": 2,
        "9_people": 2,
    }


def test_time_encodings_ignore_session_time_zone(frame):
    df = frame("t TIMESTAMP_NTZ", (DST_GAP_TIMESTAMP,), (datetime(1969, 12, 31, 23),))
    dst_gap_row, whole_second_row = df.withColumns(
        functions.time_encodings("t", "at")
    ).collect()
    assert dst_gap_row.asDict() == {
        "t": DST_GAP_TIMESTAMP,
        "at_dt": DST_GAP_TIMESTAMP,
        "at_date": date(2024, 3, 10),
        "at_ds": "2024-03-10",
        "at_ts": "2024-03-10 02:30:00.500000",
        "at_tstz": "2024-03-10 02:30:00.500000+00:00",
        "at_millis": 1_710_037_800_500,
        "at_epoch": 1_710_037_800.5,
        "at_hour": 2,
    }
    assert (whole_second_row.at_ts, whole_second_row.at_millis) == (
        "1969-12-31 23:00:00",
        -3_600_000,
    )


@pytest.mark.parametrize("unit", list(Unit))
def test_calendar_expressions_match_python_floor_and_ceil(frame, unit):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    df = frame(
        "t TIMESTAMP_NTZ, ms BIGINT", *((t, to_epoch_millis(t)) for t in timestamps)
    )
    calendar = functions.SlotCalendar(lit(unit.value))
    millis = col("ms")
    result_df = df.select(
        functions.floor_time("t", unit),
        functions.from_epoch_millis(calendar.start_of(calendar.containing(millis))),
        functions.from_epoch_millis(calendar.start_of(calendar.first_from(millis))),
    )
    assert bag(result_df) == bag(
        (unit.floor(t), unit.floor(t), unit.ceil(t)) for t in timestamps
    )


def test_canonical_row_serializes_every_type(frame):
    df = frame(
        """b BOOLEAN, big DOUBLE, odd DOUBLE, whole DECIMAL(5, 0), small DECIMAL(5, 2),
        zoned TIMESTAMP, missing STRING, m MAP<STRING, INT>, raw BINARY""",
        (
            True,
            1e7,
            math.inf,
            Decimal(12),
            Decimal("-0.5"),
            DST_GAP_TIMESTAMP.replace(tzinfo=UTC),
            None,
            {"z": 1, "a": 2},
            b"\xab",
        ),
    )
    serialized = column(
        df, functions.canonical_row(df.schema, timestamp_digits=3, delimiter="|")
    )
    assert serialized[0].split("|") == [
        "1",
        "10000000.000",
        "Infinity",
        "12",
        "-0.500",
        "2024-03-10 02:30:00.500",
        "",
        '[{"key":"a","value":2},{"key":"z","value":1}]',
        "ab",
    ]


def test_text_is_true_accepts_only_known_truthy_strings(frame):
    df = frame("a STRING", ("YES",), ("t",), ("1",), ("yes ",), ("2",), (None,))
    assert column(df, functions.text_is_true("a")) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ('{"a": 7}', (7, 7.0, None, None)),
        ('{"a": 7.5}', (None, 7.5, None, None)),
        ('{"a": "7\\u00e9"}', (None, None, "7é", None)),
        ('{"a": "true"}', (None, None, "true", None)),
        ('{"a": true}', (None, None, None, True)),
        ('{"a": {"b": 1}}', (None,) * 4),
        ('{"a": null}', (None,) * 4),
        # The remaining payloads are intentionally malformed.
        ('{"a": 7, "b": "cut', (None,) * 4),
        ('{"a": 7} junk', (None,) * 4),
        ('{"a": 7}, {"a": 8}', (None,) * 4),
        ("{'a': 7}", (None,) * 4),
        ('{"a": 7}, 0] junk', (None,) * 4),
        ('{"a": 7, "b": 1, "b": tru}', (None,) * 4),
        ('{"a": 7, "b": 1, "b": 2}]} junk', (None,) * 4),
        ("", (None,) * 4),
    ],
)
def test_json_field_extraction_requires_matching_type(frame, payload, expected):
    document = functions.parse_document("payload")
    data_types = [LongType(), DoubleType(), StringType(), BooleanType()]
    fields = [
        functions.typed_member(document, "$.a", data_type) for data_type in data_types
    ]
    assert (
        tuple(frame("payload STRING", (payload,)).select(*fields).first()) == expected
    )
