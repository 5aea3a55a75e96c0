"""A mergeable Misra-Gries summary for finding frequent keys (heavy hitters) in a stream."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import find_run_offsets


@dataclass(frozen=True)
class MisraGriesSummary:
    """Approximate counts for at most ``capacity`` keys, sorted by key.

    Each counter underestimates its key's true count by at most ``error``; untracked keys count as zero.
    Each unit of error comes from decrementing more than ``capacity`` counters, so the error is at most
    the stream length divided by ``capacity + 1``, regardless of merge order.
    """

    capacity: int
    keys: np.ndarray
    counters: np.ndarray
    error: int

    @classmethod
    def of(cls, stream: np.ndarray, capacity: int) -> MisraGriesSummary:
        return cls._reduced(capacity, *np.unique(stream, return_counts=True), error=0)

    def merged(self, other: MisraGriesSummary) -> MisraGriesSummary:
        """Return a summary of both streams combined."""
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_offsets(keys[order])[:-1]
        counters = np.add.reduceat(
            np.concatenate([self.counters, other.counters])[order], run_starts
        )
        return self._reduced(
            self.capacity, keys[order[run_starts]], counters, self.error + other.error
        )

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return all keys that occur at least ``threshold`` times, possibly with false positives."""
        if self.error >= threshold:
            raise ValueError(
                f"A capacity of {self.capacity} may have lost keys of that count"
            )
        return self.keys[self.counters + self.error >= threshold]

    @classmethod
    def _reduced(
        cls, capacity: int, keys: np.ndarray, counters: np.ndarray, error: int
    ) -> MisraGriesSummary:
        num_excess = len(keys) - capacity
        decrement = (
            int(np.partition(counters, num_excess - 1)[num_excess - 1])
            if num_excess > 0
            else 0
        )
        keep_mask = counters > decrement
        return cls(
            capacity,
            keys[keep_mask],
            counters[keep_mask] - decrement,
            error + decrement,
        )
