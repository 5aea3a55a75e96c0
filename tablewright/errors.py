"""Exceptions raised by tablewright."""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tablewright.audits import AuditResults


class TablewrightError(Exception):
    """Base class for all tablewright exceptions."""


class AuditError(TablewrightError):
    """One or more blocking audits found violations."""

    def __init__(self, subject: str, results: AuditResults):
        self.results = results
        self.violations = results.failed
        summary = ", ".join(
            f"{name} ({count})" for name, count in self.violations.items()
        )
        super().__init__(f"Blocking audits failed on {subject}: {summary}")


class SchemaError(TablewrightError):
    """Columns are missing, have the wrong type, or violate the schema change policy."""


class JoinPathError(TablewrightError):
    """No join path over the declared keys connects two tables without fan-out."""


class RestatementError(TablewrightError):
    """A table contains rows that could not be recomputed if they were discarded."""


class PromotionError(TablewrightError):
    """Writing or publishing would expose stale data or mix rows from two model definitions."""


class RecursionLimitError(TablewrightError):
    """A recursive query exceeded its model's recursion limit."""

    def __init__(self, model: str, limit: str, value: int | None):
        super().__init__(
            f"The recursion of {model} passed {limit}={value}, so none of its rows were stored. "
            f"If its links have no cycle, raise the limit with Recursion({limit}=...)"
        )


class RunError(TablewrightError):
    """Some models in a project failed; models that do not depend on them were still built."""

    def __init__(self, failures: dict[str, Exception], skipped: list[str]):
        self.failures = failures
        self.held_back = skipped
        reasons = "; ".join(f"{name}: {error}" for name, error in failures.items())
        super().__init__(
            f"Models failed ({reasons}). Held back: {', '.join(skipped) or 'none'}"
        )
