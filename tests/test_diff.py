import math

import pytest
from pyspark.errors import PySparkException

from tablewright.operators import diff
from tablewright.operators.diff import TableDiff
from tests.support import bag, values


@pytest.mark.parametrize(("decimals", "matching"), [(3, [1, 2, 3, 4]), (4, [2, 3, 4])])
def test_compares_floats_at_given_precision(frame, decimals, matching):
    source_values = [3.1233, math.nan, 1e40, None, math.inf, math.nan, 1e40]
    target_values = [3.1234321, math.nan, 1e40, None, -math.inf, None, 2e40]
    dfs = (
        frame("k INT, v DOUBLE", *enumerate(side, start=1))
        for side in (source_values, target_values)
    )
    diff_df = TableDiff(*dfs, "k", decimals=decimals).rows
    assert values(diff_df.filter("full_match"), "k") == matching


def test_key_join_is_null_safe_and_percentages_count_both_sides(frame):
    common_rows = [(n, n or None, n) for n in range(6)] + [(None, None, 0)]
    source = frame("a INT, b INT, v INT", *common_rows)
    target = frame(
        "a INT, b INT, v INT", *common_rows, (1, 6, 1), (1, 5, 3), (None, 0, 3)
    )
    summary = TableDiff(source, target, ["a", "b"]).summary().first()
    assert (summary.full_match_count, summary.t_only_count, summary.s_only_count) == (
        7,
        3,
        0,
    )
    assert (summary.full_match_pct, summary.t_only_pct) == pytest.approx(
        (82.35, 17.65), abs=0.01
    )
    assert tuple(diff.check_grain(target, ["a", "b"]).first()) == (10, 10, 3, False)


def test_column_report_with_renamed_key_skip_filter_and_ignore_case(frame):
    source = frame(
        "ID INT, Same INT, gone INT, t INT, noise INT",
        (1, 1, 0, 0, 1),
        (2, 2, 0, 0, 1),
        (3, 9, 0, 0, 1),
    )
    target = frame(
        "k LONG, same INT, t STRING, new INT",
        (1, 1, "0", 0),
        (2, 3, "0", 0),
        (3, 1, "0", 0),
    )
    table_diff = TableDiff(
        source, target, {"ID": "k"}, skip="noise", where="same < 9", ignore_case=True
    )
    assert bag(table_diff.columns()) == bag(
        [
            ("same", "same", 1, 50.0),
            ("gone", "removed", None, None),
            ("t", "retyped", None, None),
            ("new", "added", None, None),
        ]
    )


def test_samples_return_lowest_keys_per_sample_type(frame):
    source = frame("k INT, v INT", *((k, 0) for k in range(0, 8)))
    target = frame("k INT, v INT", *((k, int(k > 3)) for k in range(3, 12)))
    samples = TableDiff(source, target, "k").samples(limit=2).select("sample_type", "k")
    expected = {"source_only": (0, 1), "common_rows": (4, 5), "target_only": (8, 9)}
    assert bag(samples) == bag(
        (sample_type, k) for sample_type, keys in expected.items() for k in keys
    )


def test_duplicate_keys_are_rejected_or_matched_one_to_one(frame, any_key_size):
    source = frame("k INT, v INT", *[(None, 1)] * 20, (None, 2))
    target = frame("k INT, v INT", *[(None, 1)] * 20, (None, 0), (None, 4))
    with pytest.raises(PySparkException, match="Repeated key"):
        TableDiff(source, target, "k").summary().collect()
    summary = TableDiff(source, target, "k", pair_repeats=True).summary().first()
    assert (summary.full_match_count, summary.partial_match_count) == (20, 1)
    assert (summary.s_only_count, summary.t_only_count) == (0, 1)


def test_percentages_are_null_for_empty_tables(frame):
    summary = TableDiff(frame("k INT"), frame("k INT"), "k").summary().first()
    assert (summary.s_count, summary.full_match_pct) == (0, None)


def test_column_report_is_empty_for_key_only_tables(frame):
    assert TableDiff(frame("k INT", (1,)), frame("k INT"), "k").columns().isEmpty()


def test_multiset_diff_counts_duplicates_and_compares_maps_by_content(frame):
    schema = "m MAP<STRING, INT>, s STRING"
    expected = frame(
        schema, ({"a": 1, "b": 2}, None), ({"a": 1, "b": 2}, None), ({}, "")
    )
    actual = frame(schema, ({"b": 2, "a": 1}, None), *[({}, "")] * 3)
    mismatches = sorted(
        map(tuple, diff.diff_multiset(expected, actual).collect()), key=lambda r: r[2]
    )
    assert mismatches == [
        ({"a": 1, "b": 2}, None, "missing", 1),
        ({}, "", "unexpected", 2),
    ]


@pytest.mark.parametrize("few", [100, 1])
def test_consecutive_versions_skip_gaps(frame, monkeypatch, few):
    monkeypatch.setattr(diff, "FEW_TABLE_VERSIONS", few)
    df = frame("v INT, name STRING", (1, "a"), (4, "b"), (9, "c"), (None, "x"))
    columns = ["source_version", "target_version", "name"]
    source, target = (
        side.select(columns) for side in diff.consecutive_versions(df, "v")
    )
    assert bag(source) == bag([(1, 4, "a"), (4, 9, "b")])
    assert bag(target) == bag([(1, 4, "b"), (4, 9, "c")])


def test_samples_support_large_limit(spark):
    samples = TableDiff(spark.range(6_000), spark.range(5_990, 6_003), "id").samples(
        5_000
    )
    counts = dict(samples.groupBy("sample_type").count().collect())
    assert counts == {"source_only": 5_000, "target_only": 3}
