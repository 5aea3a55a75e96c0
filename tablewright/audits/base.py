"""The three shapes that an audit can have, and audits written by the user."""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass, fields, replace
from functools import partial, wraps
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tablewright.expressions import Expression
from tablewright.functions.predicates import all_of


@dataclass(frozen=True)
class Audit(ABC):
    """A check that returns its violations and passes when there are none.

    Audits build their expressions only when they run, so they can be declared at import time.
    """

    name: str
    _: KW_ONLY
    blocking: bool = True
    skip: bool = False
    condition: Expression | None = None

    def named(self, name: str) -> Self:
        return replace(self, name=name)

    def non_blocking(self) -> Self:
        """The same audit, but its violations only warn."""
        return replace(self, blocking=False)

    def skipped(self) -> Self:
        """The same audit, listed in reports but not run."""
        return replace(self, skip=True)

    def where(self, condition: Expression) -> Self:
        """The same audit on just the rows for which a condition is true."""
        return replace(self, condition=condition)

    @property
    def reads(self) -> tuple[str, ...]:
        """The names of the other models and sources that the audit needs."""
        return ()

    def bound(self, read: Callable[[str], DataFrame]) -> Audit:
        """The audit ready to run, given a way to read those."""
        return self

    @abstractmethod
    def violations(self, rows: DataFrame) -> DataFrame:
        """One row per violation."""

    def tally(self) -> Column | None:
        """The number of violations as an aggregate, if it can share a scan with other audits."""
        return None

    def count(self, rows: DataFrame) -> DataFrame:
        """One row with the number of ``violations``."""
        return self.violations(rows).agg(F.count("*").alias("violations"))


@dataclass(frozen=True)
class RowAudit(Audit):
    """Judges each row by itself. A test that a null leaves unknown is no violation."""

    breaks: Callable[[], Column]
    column: str | None = None
    """The column that is tested, if it is just one."""

    def flags(self) -> Column:
        return all_of(self.condition, self.breaks())

    def violations(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.flags())

    def tally(self) -> Column:
        return count_if(self.flags())


@dataclass(frozen=True)
class StatisticAudit(Audit):
    """Judges one figure of the whole table, and so has at most one violation."""

    statistic: Callable[[Column], Column]
    """The figure as an aggregate, given the condition that selects the audited rows."""
    fails: Callable[[Column, Column], Column]
    """The verdict, given the figure and the number of audited rows."""

    def measure(self, among: Column | None = None) -> tuple[Column, Column]:
        """The observed figure and whether it fails, as aggregates."""
        audited = all_of(self.condition, among)
        observed = self.statistic(audited)
        return observed.cast("double"), self.fails(
            observed, count_if(audited)
        ).eqNullSafe(True)

    def violations(self, rows: DataFrame) -> DataFrame:
        observed, failed = self.measure()
        measured = rows.agg(observed.alias("observed"), failed.alias("failed"))
        return measured.filter("failed").drop("failed")

    def tally(self) -> Column:
        return self.measure()[1].cast("long")


@dataclass(frozen=True)
class QueryAudit(Audit):
    """Finds its violations with a query of its own."""

    query: Callable[[DataFrame], DataFrame]
    counter: Callable[[DataFrame], DataFrame] | None = None
    """A cheaper query for when only the number of violations is wanted."""

    def violations(self, rows: DataFrame) -> DataFrame:
        return self.query(rows.filter(all_of(self.condition)))

    def count(self, rows: DataFrame) -> DataFrame:
        if self.counter is None:
            return super().count(rows)
        return self.counter(rows.filter(all_of(self.condition)))


@dataclass(frozen=True)
class CrossTableAudit(Audit):
    """Compares rows with another model or source, which a project looks up by name."""

    other: str
    against: Callable[[DataFrame], Audit]

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.other,)

    def bound(self, read: Callable[[str], DataFrame]) -> Audit:
        settings = {field.name: getattr(self, field.name) for field in fields(Audit)}
        return replace(self.against(read(self.other)), **settings)

    def violations(self, rows: DataFrame) -> DataFrame:
        raise ValueError(
            f"The audit {self.name} reads {self.other}, so only a project can run it"
        )


def user_audit(query: Callable[..., DataFrame]) -> Callable[..., QueryAudit]:
    """Turn ``query(rows, parameter=default, ...)`` into an audit that is used like a built-in."""

    @wraps(query)
    def with_parameters(**parameters: Any) -> QueryAudit:
        inspect.signature(query).bind(None, **parameters)
        return QueryAudit(query.__name__, partial(query, **parameters))

    return with_parameters


def sql_audit(name: str, sql: str, **defaults: Any) -> Callable[..., QueryAudit]:
    """Like :func:`user_audit` for SQL text, which reads ``{rows}`` and takes ``:parameters``."""

    def with_parameters(**parameters: Any) -> QueryAudit:
        values = {**defaults, **parameters}
        return QueryAudit(
            name, lambda rows: rows.sparkSession.sql(sql, values, rows=rows)
        )

    return with_parameters
