"""Freshness checks that determine whether a table is up to date with its inputs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from enum import StrEnum

from tablewright.tables.progress import Progress


class Reason(StrEnum):
    """Why a model that refreshes on input changes is built or skipped, in order of precedence."""

    NEVER_BUILT = "never_built"
    UPSTREAM_DUE = "upstream_due"
    SOURCE_CHANGED = "source_changed"
    RESTATED = "restated"
    FRESH = "fresh"


def get_build_reason(
    progress: Progress, states: Mapping[str, str | None], sources: Collection[str]
) -> Reason:
    """Compare the current input states with those captured just before the last build.

    This is unaffected by clock skew, and a file that lands during a build counts as a change.
    """
    previous_states = progress.get("built_from")
    if previous_states is None:
        return Reason.NEVER_BUILT
    changed = {
        name for name, state in states.items() if state != previous_states.get(name)
    }
    if changed:
        return Reason.SOURCE_CHANGED if changed <= set(sources) else Reason.UPSTREAM_DUE
    return Reason.RESTATED if progress.withdrawn else Reason.FRESH
