"""Invalidate a period in every downstream table of a warehouse so that it is recomputed.

This includes tables from other environments and earlier model definitions, which may be promoted
later. Their code is not available, so each table stores a small lineage record with its inputs
and the restatement behavior of its kind.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from graphlib import TopologicalSorter
from typing import NamedTuple

from tablewright.periods import Period, Unit, span
from tablewright.plans.kinds import Full, Partitions, Stored, TimeRange
from tablewright.tables import Warehouse
from tablewright.tables.progress import Progress

_LINEAGE_FOLDER = "_derivations"


class TableLineage(NamedTuple):
    """Lineage metadata for a materialized table."""

    kind: Stored
    models: list[str]
    """The table's model, plus the views and embedded models it reads through."""
    inputs: list[str]
    """The upstream materialized tables."""

    def record(self, warehouse: Warehouse, table: str) -> None:
        kind = self.kind
        path = f"{_LINEAGE_FOLDER}/{table}"
        previous = warehouse.folder.read(path) or {"inputs": []}
        record = {
            "models": self.models,
            "inputs": sorted({*self.inputs, *previous["inputs"]}),
            "unit": kind.unit.value,
            "restatable": kind.restatable,
            "by_period": isinstance(kind, TimeRange),
            "whole": isinstance(kind, Full) and not kind.streamed_inputs,
            "needs_order": kind.needs_order,
        }
        warehouse.folder.keep(path, record)

    @classmethod
    def recorded(cls, warehouse: Warehouse, table: str) -> TableLineage:
        """Load a table's lineage, using a stand-in kind with the same restatement behavior."""
        record = warehouse.folder.read(f"{_LINEAGE_FOLDER}/{table}")
        options = {"unit": Unit(record["unit"]), "restatable": record["restatable"]}
        if record["by_period"]:
            kind = TimeRange("time", depends_on_past=record["needs_order"], **options)
        else:
            kind = (Full if record["whole"] else Partitions)(**options)
        return cls(kind, record["models"], record["inputs"])


def invalidate_with_downstream(
    warehouse: Warehouse,
    known_lineage: Mapping[str, TableLineage],
    models: Collection[str],
    period: Period,
    force: bool,
) -> dict[str, Period]:
    """Invalidate a period in all tables of the given models and in their downstream tables.

    Returns the invalidated range for each table.
    """
    metadata_only = set(warehouse.folder.names(_LINEAGE_FOLDER)) - set(known_lineage)
    tables = {
        name: TableLineage.recorded(warehouse, name) for name in sorted(metadata_only)
    } | dict(known_lineage)
    order = TopologicalSorter(
        {name: lineage.inputs for name, lineage in tables.items()}
    ).static_order()

    propagated: dict[str, Period] = {}
    invalidated: dict[str, Period] = {}
    for name in filter(tables.__contains__, order):
        kind, table_models, inputs = tables[name]
        upstream_ranges = [
            propagated[parent] for parent in inputs if parent in propagated
        ]
        if (force or kind.restatable) and (
            upstream_ranges or set(table_models) & set(models)
        ):
            requested = span([period, *upstream_ranges])
            invalidated[name] = kind.restated_range(
                requested, Progress(warehouse.folder, name).done
            )
            # If only the lineage record is available, conservatively propagate the wider range.
            propagated[name] = (
                invalidated[name]
                if kind.widens_dependents or name in metadata_only
                else requested
            )

    # Invalidate downstream tables first, so an interruption cannot leave one marked up to date
    # while its inputs are due to change.
    for name in reversed(invalidated):
        tables[name].kind.withdraw(Progress(warehouse.folder, name), invalidated[name])
    return invalidated
