"""Persistent checkpoints that track what has been loaded into a table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from tablewright.periods import (
    Period,
    Periods,
    as_periods,
    to_utc_datetime,
    subtract_periods,
    merge_periods,
)
from tablewright.tables.storage import MetadataStore


class Progress:
    """Tracks a table's completed periods and the ID of its last batch.

    Progress is recorded only after the data is written, so an interruption can cause work to be
    repeated but never skipped. Periods are merged to keep the checkpoint small.
    """

    def __init__(self, folder: MetadataStore, table_name: str):
        self._folder = folder
        self._document = f"_progress/{table_name}"

    def get(self, name: str) -> Any:
        return (self._folder.read(self._document) or {}).get(name)

    def update(self, **values: Any) -> None:
        with self._folder.lock:
            state = self._folder.read(self._document) or {}
            self._folder.keep(self._document, {**state, **values})

    @property
    def last_batch(self) -> int | None:
        return self.get("last_batch")

    @property
    def has_begun(self) -> bool:
        """Whether any period has been loaded, even if it has since been invalidated."""
        return self.get("done") is not None

    @property
    def done(self) -> list[Period]:
        return _deserialize_periods(self.get("done"))

    @property
    def withdrawn(self) -> list[Period]:
        """Previously completed periods that were invalidated, so their stored rows are stale."""
        return _deserialize_periods(self.get("withdrawn"))

    def mark_done(self, periods: Periods, **metadata: Any) -> None:
        completed = as_periods(periods)
        with self._folder.lock:
            still_stale = _serialize_periods(
                subtract_periods(self.withdrawn, completed)
            )
            self.update(
                done=_serialize_periods([*self.done, *completed]),
                withdrawn=still_stale,
                **metadata,
            )

    def withdraw(self, periods: Periods) -> None:
        """Invalidate periods for reprocessing. Their rows remain until a run overwrites them."""
        with self._folder.lock:
            if completed := self.done:
                remaining = subtract_periods(completed, as_periods(periods))
                stale = _serialize_periods(
                    [*self.withdrawn, *subtract_periods(completed, remaining)]
                )
                self.update(done=_serialize_periods(remaining), withdrawn=stale)

    def reset(self) -> None:
        """Invalidate all progress, as if the table had never been loaded."""
        with self._folder.lock:
            stale = _serialize_periods([*self.withdrawn, *self.done])
            self._folder.write(self._document, {"withdrawn": stale})


def _serialize_periods(periods: Iterable[Period]) -> list[list[str]]:
    return [[str(period.start), str(period.end)] for period in merge_periods(periods)]


def _deserialize_periods(pairs: list[list[str]] | None) -> list[Period]:
    return [
        Period(to_utc_datetime(start), to_utc_datetime(end))
        for start, end in pairs or []
    ]
