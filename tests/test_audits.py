import math
from datetime import timedelta

import pytest

from tablewright import audits
from tablewright.errors import AuditError
from tests.support import bag, day, get_physical_plan, values

# The identifiers and addresses below are synthetic test data.
UUID = "123e4567-e89b-42d3-a456-426614174000"

VALUE_CASES = [
    (audits.accepted_values("v", ["a"]), ["a"], ["A", "a "]),
    (audits.not_accepted_values("v", ["a", ""]), ["b"], ["", "a"]),
    (audits.accepted_range("v", "b", "d"), ["b", "d"], ["a", "e"]),
    (audits.accepted_range("v", "b", "d", inclusive=False), ["c"], ["b", "d"]),
    (audits.forall("v != 'a'", "length(v) = 1"), ["b"], ["a", "bb"]),
    (audits.not_empty_string("v"), [" "], [""]),
    (audits.string_length_equal("v", 2), ["ab", "🍜🍜"], ["a", "ab "]),
    (audits.string_length_between("v", high=2), ["", "ab"], ["abc"]),
    (audits.match_regex("v", ["^a", "z$"]), ["ab", "bz"], ["b"]),
    (audits.not_match_regex("v", ["^a", "z$"]), ["b"], ["ab", "bz"]),
    (audits.match_like("v", ["a%", "_z"]), ["a\n", "bz"], ["bbz"]),
    (audits.not_match_like("v", ["a%"]), ["ba"], ["ab"]),
    (
        audits.valid_uuid("v"),
        [UUID, UUID.upper()],
        [UUID + "\n", UUID.replace("-42", "-62")],
    ),
    (
        audits.valid_email("v"),
        ["a+b@example.com"],
        ["", "a@example", "a@example.com\n"],
    ),
    (audits.valid_url("v"), ["ftp://a.test/b"], ["HTTP://a.test", "http://a.test/ b"]),
    (audits.valid_http_method("v"), ["GET", "TRACE"], ["FETCH", "get"]),
]


@pytest.mark.parametrize(
    ("audit", "good", "bad"), VALUE_CASES, ids=[case[0].name for case in VALUE_CASES]
)
def test_value_audits_flag_invalid_values_and_ignore_nulls(frame, audit, good, bad):
    df = frame("v STRING", *zip([*good, *bad, None]))
    assert values(audit.violations(df), "v") == sorted(bad)


def test_where_filters_audited_rows(frame):
    df = frame("a INT, b INT", (1, None), (2, None), (None, None))
    assert bag(audits.not_null("a", "b").where("a > 1").violations(df)) == bag(
        [(2, None)]
    )


def test_rejects_audits_without_bounds_columns_or_conditions():
    for build_audit in (
        lambda: audits.accepted_range("v"),
        audits.not_null,
        audits.forall,
    ):
        with pytest.raises(ValueError, match="needs"):
            build_audit()


@pytest.mark.parametrize(
    ("audit", "passing", "failing"),
    [
        (audits.number_of_rows(2), [1, 1, None], [1, 1]),
        (audits.at_least_one("v"), [], [None]),
        (audits.not_constant("v"), [1, 2], [1, 1, None]),
        (audits.not_null_proportion("v", 0.5), [1, 1, None], [1, None]),
        (audits.not_null_proportion("v", 0), [1], []),
        (audits.mean_in_range("v", 1, 2), [None], [2, 3]),
        (audits.mean_in_range("v", 1, 2).where("v < 9"), [2, 9], [0, 9]),
        (audits.stddev_in_range("v", high=1), [1, 2, 3], [1, 3]),
    ],
)
def test_statistic_audits(frame, audit, passing, failing):
    assert audit.violations(frame("v INT", *zip(passing))).count() == 0
    assert audit.violations(frame("v INT", *zip(failing))).count() == 1


def test_unique_values_checks_each_column_and_counts_nulls(frame, any_key_size):
    df = frame("n INT, a INT, b INT", *((n, None, n // 2) for n in range(12)))
    audit = audits.unique_values("a", "b", order_by=["n"])
    expected = [("a", n, n + 1) for n in range(1, 12)] + [
        ("b", n, 2) for n in range(1, 12, 2)
    ]
    assert bag(audit.violations(df).select("column_name", "n", "occurrence")) == bag(
        expected
    )
    assert audit.count(df).first().violations == len(expected)


def test_sequential_values_finds_gaps_and_duplicates_across_partitions(
    frame, any_key_size
):
    numbers = [*range(20), 19, 19, *range(50, 70), None]
    violations_df = audits.sequential_values("v").violations(
        frame("v INT", *zip(numbers))
    )
    assert bag(violations_df) == bag([(19, 19), (19, 19), (50, 19)])


def test_sequential_dates(frame):
    df = frame("v DATE", (day(1),), (day(2),), (day(4),))
    violations_df = audits.sequential_values("v", step=timedelta(days=1)).violations(df)
    assert bag(violations_df) == bag([(day(4), day(2))])


def test_exclusive_ranges_without_key(frame, any_key_size):
    adjacent_ranges = [(n, n + 1) for n in range(20)]
    df = frame(
        "a INT, b INT",
        *adjacent_ranges,
        (None, 1),
        (30, 29),
        (40, 45),
        (44, 46),
        (46, 46)
    )
    violations_df = (
        audits.exclusive_ranges("a", "b").violations(df).select("a", "problem")
    )
    assert bag(violations_df) == bag(
        [(None, "null_bound"), (30, "inverted"), (40, "overlap")]
    )


def test_z_score_filter_applies_only_to_statistics(frame):
    df = frame("v INT", (1,), (2,), (3,), (-50,), (None,))
    assert bag(audits.z_score("v", 3).where("v > 0").violations(df)) == bag(
        [(-50, -52.0)]
    )
    assert audits.z_score("v", 3).where("v = 1").violations(df).isEmpty()


def test_divergence_counts_nulls_only_in_total(frame):
    df = frame("a INT, b INT", (1, 1), (1, 2), (1, 2), (None, None))
    expected = pytest.approx((3 / 4 - 1 / 4) * math.log(3))
    assert tuple(audits.symmetric_divergence(df, "a", "b").first()) == (1, expected)
    assert audits.kl_divergence("a", "b", 0.5).violations(df).count() == 1
    assert audits.kl_divergence("a", "b", 0.6).violations(df).count() == 0


def test_chi_square_sums_observed_cells(frame):
    df = frame("a INT, b INT", *[(1, 1)] * 4, *[(2, 2)] * 4, (None, 1))
    assert tuple(audits.chi_square_statistic(df, "a", "b").first()) == (1, 4.0)
    assert audits.chi_square("a", "b", 4.0).violations(df).count() == 1
    assert audits.chi_square("a", "b", 4.0, dependent=False).violations(df).count() == 0
    assert audits.chi_square("a", "b", 4.0).violations(df.limit(0)).count() == 0


@audits.user_audit
def below(rows, limit=10):
    return rows.filter(rows.v >= limit)


def test_user_audits_accept_parameters_with_defaults(frame):
    df = frame("v INT", (5,), (10,))
    sql_audit = audits.sql_audit(
        "in_sql", "SELECT * FROM {rows} WHERE v >= :limit", limit=10
    )
    results = audits.run_audits(
        df, [below(), below(limit=5), sql_audit(), sql_audit(limit=5)]
    )
    assert results.violations == {"below": 1, "below_2": 2, "in_sql": 1, "in_sql_2": 2}
    with pytest.raises(TypeError):
        below(limt=5)


def test_enforce_raises_for_all_blocking_failures_and_logs_non_blocking(frame, caplog):
    suite = [
        audits.not_null("v"),
        audits.number_of_rows(5),
        audits.unique_values("v").non_blocking(),
        audits.forall("no_such_column").skipped(),
    ]
    results = audits.run_audits(frame("v INT", (None,), (None,)), suite)
    with pytest.raises(AuditError) as exc_info:
        results.enforce("orders")
    assert exc_info.value.violations == {"not_null": 2, "number_of_rows": 1}
    assert "unique_values found 1" in caplog.text
    assert (results.row_count, results.violations["forall"]) == (2, None)


def test_row_and_statistic_audits_share_one_scan(spark):
    suite = [
        audits.not_null("id"),
        audits.accepted_range("id", 1),
        audits.mean_in_range("id", 1),
    ]
    assert (
        get_physical_plan(audits.audit_report(spark.range(9), suite)).count("Range (")
        == 1
    )
