"""Data quality audits.

Create an audit with a factory such as :func:`not_null`, and configure it with ``named``, ``where``,
``non_blocking`` or ``skipped``. Its ``violations`` method returns a DataFrame; use
:func:`run_audits` to count violations for several audits at once.
"""

from tablewright.audits.base import (
    Audit,
    QueryAudit,
    RowAudit,
    StatisticAudit,
    sql_audit,
    user_audit,
)
from tablewright.audits.keys import (
    exclusive_ranges,
    foreign_key,
    sequential_values,
    unique_combination,
    unique_values,
)
from tablewright.audits.statistics import (
    at_least_one,
    chi_square,
    chi_square_statistic,
    contradicts,
    kl_divergence,
    mean_in_range,
    not_constant,
    not_null_proportion,
    number_of_rows,
    stddev_in_range,
    symmetric_divergence,
    z_score,
)
from tablewright.audits.suite import (
    AuditResults,
    audit_report,
    flagged_rows,
    run_audits,
    statistics_by,
)
from tablewright.audits.values import (
    accepted_range,
    accepted_values,
    forall,
    match_like,
    match_regex,
    not_accepted_values,
    not_empty_string,
    not_match_like,
    not_match_regex,
    not_null,
    string_length_between,
    string_length_equal,
    valid_email,
    valid_http_method,
    valid_url,
    valid_uuid,
    whole,
)

__all__ = [
    "Audit",
    "AuditResults",
    "QueryAudit",
    "RowAudit",
    "StatisticAudit",
    "accepted_range",
    "accepted_values",
    "at_least_one",
    "audit_report",
    "chi_square",
    "chi_square_statistic",
    "contradicts",
    "exclusive_ranges",
    "flagged_rows",
    "forall",
    "foreign_key",
    "kl_divergence",
    "match_like",
    "match_regex",
    "mean_in_range",
    "not_accepted_values",
    "not_constant",
    "not_empty_string",
    "not_match_like",
    "not_match_regex",
    "not_null",
    "not_null_proportion",
    "number_of_rows",
    "run_audits",
    "sequential_values",
    "sql_audit",
    "statistics_by",
    "stddev_in_range",
    "string_length_between",
    "string_length_equal",
    "symmetric_divergence",
    "unique_combination",
    "unique_values",
    "user_audit",
    "valid_email",
    "valid_http_method",
    "valid_url",
    "valid_uuid",
    "whole",
    "z_score",
]
