"""Value-level audits: nulls, accepted values, ranges, string patterns and common formats."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.audits.base import RowAudit
from tablewright.expressions import Expression, as_column
from tablewright.functions.predicates import any_of

# Accepted formats for UUIDs (versions 1 to 5), email addresses, URLs and HTTP methods.
UUID_PATTERN = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"
URL_PATTERN = r"(https?|ftp)://[^\s/$.?#].[^\s]*"
HTTP_METHODS = (
    "GET",
    "POST",
    "PUT",
    "DELETE",
    "PATCH",
    "HEAD",
    "OPTIONS",
    "TRACE",
    "CONNECT",
)


def outside(low: Any, high: Any, inclusive: bool) -> Callable[[Column], Column]:
    """Build an out-of-range predicate. Either bound may be None, but not both.

    Values equal to a bound are out of range unless ``inclusive`` is true.
    """
    if low is None and high is None:
        raise ValueError("A range needs a lower or an upper bound")

    def out_of_range(value: Column) -> Column:
        too_low = None if low is None else (value < low if inclusive else value <= low)
        too_high = (
            None if high is None else (value > high if inclusive else value >= high)
        )
        return any_of(too_low, too_high)

    return out_of_range


def _make_column_audit(
    name: str, column: str, is_invalid: Callable[[Column], Column]
) -> RowAudit:
    return RowAudit(name, lambda: is_invalid(as_column(column)), column)


def _require_non_empty(items: Sequence, item_label: str) -> list:
    if isinstance(items, str) or not items:
        raise ValueError(f"The audit needs a list of at least one {item_label}")
    return list(items)


def not_null(*columns: str) -> RowAudit:
    """Flag rows with a null in any of the columns."""
    column_names = _require_non_empty(columns, "column")
    return RowAudit(
        "not_null", lambda: any_of(*(as_column(c).isNull() for c in column_names))
    )


def forall(*criteria: Expression) -> RowAudit:
    """Flag rows for which any criterion is false."""
    conditions = _require_non_empty(criteria, "criterion")
    return RowAudit("forall", lambda: any_of(*(~as_column(c) for c in conditions)))


def accepted_values(column: str, values: Sequence[Any]) -> RowAudit:
    """Flag values that are not in the given list."""
    allowed = _require_non_empty(values, "value")
    return _make_column_audit(
        "accepted_values", column, lambda value: ~value.isin(allowed)
    )


def not_accepted_values(column: str, values: Sequence[Any]) -> RowAudit:
    """Flag values that are in the given list."""
    disallowed = _require_non_empty(values, "value")
    return _make_column_audit(
        "not_accepted_values", column, lambda value: value.isin(disallowed)
    )


def accepted_range(
    column: str, low: Any = None, high: Any = None, inclusive: bool = True
) -> RowAudit:
    """Flag values outside the given range."""
    return _make_column_audit("accepted_range", column, outside(low, high, inclusive))


def not_empty_string(column: str) -> RowAudit:
    """Flag empty strings."""
    return _make_column_audit("not_empty_string", column, lambda text: text == "")


def string_length_equal(column: str, length: int) -> RowAudit:
    """Flag strings whose length in code points differs from ``length``."""
    return _make_column_audit(
        "string_length_equal", column, lambda text: F.length(text) != length
    )


def string_length_between(
    column: str, low: int | None = None, high: int | None = None, inclusive: bool = True
) -> RowAudit:
    """Flag strings whose length in code points is outside the given range."""
    out_of_range = outside(low, high, inclusive)
    return _make_column_audit(
        "string_length_between", column, lambda text: out_of_range(F.length(text))
    )


def _rlike_any(patterns: Sequence[str]) -> Callable[[Column], Column]:
    pattern_list = _require_non_empty(patterns, "pattern")
    return lambda text: any_of(*map(text.rlike, pattern_list))


def _like_any(patterns: Sequence[str]) -> Callable[[Column], Column]:
    pattern_list = _require_non_empty(patterns, "pattern")
    return lambda text: any_of(*map(text.like, pattern_list))


def _negate(predicate: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: ~predicate(value)


def whole(pattern: str) -> str:
    """Anchor a regex to match the entire string. Avoids ``$``, which allows a trailing newline."""
    return rf"\A(?:{pattern})\z"


def match_regex(column: str, patterns: Sequence[str]) -> RowAudit:
    """Flag strings that contain no match for any of the regular expressions."""
    return _make_column_audit("match_regex", column, _negate(_rlike_any(patterns)))


def not_match_regex(column: str, patterns: Sequence[str]) -> RowAudit:
    """Flag strings that contain a match for any of the regular expressions."""
    return _make_column_audit("not_match_regex", column, _rlike_any(patterns))


def match_like(column: str, patterns: Sequence[str]) -> RowAudit:
    """Flag strings that match none of the LIKE patterns."""
    return _make_column_audit("match_like", column, _negate(_like_any(patterns)))


def not_match_like(column: str, patterns: Sequence[str]) -> RowAudit:
    """Flag strings that match any of the LIKE patterns."""
    return _make_column_audit("not_match_like", column, _like_any(patterns))


def valid_uuid(column: str) -> RowAudit:
    """Flag strings that are not valid UUIDs (case-insensitive)."""
    return match_regex(column, ["(?i)" + whole(UUID_PATTERN)]).named("valid_uuid")


def valid_email(column: str) -> RowAudit:
    """Flag strings that do not match the ``local@domain.tld`` format."""
    return match_regex(column, [whole(EMAIL_PATTERN)]).named("valid_email")


def valid_url(column: str) -> RowAudit:
    """Flag strings that are not HTTP, HTTPS or FTP URLs."""
    return match_regex(column, ["(?d)" + whole(URL_PATTERN)]).named("valid_url")


def valid_http_method(column: str) -> RowAudit:
    """Flag strings that are not uppercase HTTP methods."""
    return accepted_values(column, HTTP_METHODS).named("valid_http_method")
