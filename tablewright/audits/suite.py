"""Run multiple audits together in as few scans as possible."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from tablewright.audits.base import Audit, RowAudit, StatisticAudit
from tablewright.errors import AuditError
from tablewright.expressions import as_column, sql_string_literal
from tablewright.operators.rows import union_all

logger = logging.getLogger(__name__)

_OUTCOME_SQL = """
    CASE WHEN violations IS NULL THEN 'skipped' WHEN violations = 0 THEN 'passed'
         WHEN blocking THEN 'failed' ELSE 'warned' END AS outcome
"""
_ROW_COUNT_AUDIT = RowAudit("_every_row", lambda: lit(True))


def _make_names_unique(audits: Sequence[Audit]) -> list[Audit]:
    """Add a numeric suffix to duplicate audit names, leaving the first occurrence unchanged."""
    seen: Counter[str] = Counter()
    renamed = []
    for audit in audits:
        seen[audit.name] += 1
        is_duplicate = seen[audit.name] > 1
        renamed.append(
            audit.named(f"{audit.name}_{seen[audit.name]}") if is_duplicate else audit
        )
    return renamed


def audit_report(df: DataFrame, audits: Sequence[Audit]) -> DataFrame:
    """Return one row per audit with ``audit_name``, ``blocking``, ``violations`` and ``outcome``.

    The outcome is 'passed', 'failed', 'warned' or 'skipped'. All row and statistic audits share
    a single scan, which reads only the columns they check.
    """

    def build_entry(audit: Audit, violation_count: Column) -> Column:
        return struct(
            expr(f"{sql_string_literal(audit.name)} AS audit_name"),
            expr(f"{audit.blocking} AS blocking"),
            violation_count.cast("long").alias("violations"),
        )

    shared_aggs, reports = [], []
    for audit in _make_names_unique(audits):
        if audit.skip:
            reports.append(
                df.sparkSession.sql("SELECT 1").select(build_entry(audit, lit(None)))
            )
        elif (count_expr := audit.tally()) is not None:
            shared_aggs.append(build_entry(audit, count_expr))
        else:
            reports.append(
                audit.count(df).select(build_entry(audit, col("violations")))
            )
    if shared_aggs:
        reports.append(
            df.agg(array(*shared_aggs).alias("entries")).select(explode("entries"))
        )
    entries_df = union_all(report.toDF("entry") for report in reports)
    return entries_df.select("entry.*").selectExpr("*", _OUTCOME_SQL)


@dataclass(frozen=True)
class AuditResults:
    """The collected rows of an :func:`audit_report` and the number of rows audited."""

    row_count: int
    entries: Sequence[Row]

    @property
    def violations(self) -> dict[str, int | None]:
        return {entry.audit_name: entry.violations for entry in self.entries}

    @property
    def failed(self) -> dict[str, int]:
        return self._with_outcome("failed")

    @property
    def warned(self) -> dict[str, int]:
        return self._with_outcome("warned")

    def enforce(self, subject: str) -> None:
        """Log any warnings and, if blocking audits failed, raise one error listing all of them."""
        for name, count in self.warned.items():
            logger.warning("Audit %s found %d violations in %s", name, count, subject)
        if self.failed:
            raise AuditError(subject, self)

    def _with_outcome(self, outcome: str) -> dict[str, int]:
        return {
            e.audit_name: e.violations for e in self.entries if e.outcome == outcome
        }


def run_audits(df: DataFrame, audits: Sequence[Audit]) -> AuditResults:
    """Run all audits, even if some fail, and collect their violation counts."""
    entries = {
        e.audit_name: e for e in audit_report(df, [_ROW_COUNT_AUDIT, *audits]).collect()
    }
    return AuditResults(
        entries.pop(_ROW_COUNT_AUDIT.name).violations, list(entries.values())
    )


def flagged_rows(df: DataFrame, audits: Sequence[RowAudit]) -> DataFrame:
    """Return each row once per audit it violates, with ``audit_name`` and ``checked_value``."""

    def build_finding(audit: RowAudit) -> Column:
        value = as_column(audit.column or "NULL").cast("string").alias("checked_value")
        return when(audit.flags(), struct(lit(audit.name).alias("audit_name"), value))

    findings = explode(array(*map(build_finding, _make_names_unique(audits)))).alias(
        "_finding"
    )
    flagged_df = df.select(findings, "*").filter("_finding IS NOT NULL")
    return flagged_df.select("_finding.*", "*").drop("_finding")


def statistics_by(
    df: DataFrame, audits: Sequence[StatisticAudit], groups: DataFrame
) -> DataFrame:
    """Run statistic audits per group, such as per loaded day, in a single aggregation.

    ``groups`` defines the grouping columns and lists groups to report even if they have no rows.
    Returns the grouping columns with ``audit_name``, ``observed`` and ``failed``.
    """

    def build_entry(audit: StatisticAudit) -> Column:
        observed, failed = audit.measure(among=col("_is_row").isNotNull())
        name = lit(audit.name).alias("audit_name")
        return struct(name, observed.alias("observed"), failed.alias("failed"))

    return (
        union_all([df.withColumn("_is_row", lit(True)), groups], fill_missing=True)
        .groupBy(*groups.columns)
        .agg(array(*map(build_entry, _make_names_unique(audits))).alias("entries"))
        .select(*groups.columns, inline("entries"))
    )
