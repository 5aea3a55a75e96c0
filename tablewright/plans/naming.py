"""Map model definitions to physical table names.

A model's *versioned name* is its name plus a hash of its definition and input tables. Changing a
query, variable or upstream model therefore never writes to another definition's table, and
reverting to an earlier definition reuses that definition's table. A table can only be reassigned to
another definition through a recorded alias.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from tablewright.plans.digests import digest
from tablewright.plans.models import Model
from tablewright.tables.storage import MetadataStore

_TABLE_ALIASES_DOCUMENT = "_handovers"


def get_versioned_name(model: Model, input_ids: Mapping[str, str]) -> str:
    """Return a model's table or view name, given each input's table name or source identifier."""
    return f"{model.name}__{digest(model.definition, [input_ids[name] for name in model.inputs])}"


@dataclass(frozen=True)
class TableAliasRegistry:
    """Persistent registry of the model definitions that reuse an earlier definition's table."""

    folder: MetadataStore

    @property
    def tables(self) -> dict[str, str]:
        """The physical table assigned to each aliased versioned name."""
        return self._read()["tables"]

    @property
    def retired(self) -> set[str]:
        """The versioned names of the definitions that may no longer write to their table."""
        return set(self._read()["retired"])

    def retire(self, versioned_names: Collection[str]) -> None:
        self._write(self.tables, self.retired | set(versioned_names))

    def record(self, tables: Mapping[str, str]) -> None:
        aliases = {
            name: table
            for name, table in (self.tables | dict(tables)).items()
            if name != table
        }
        self._write(aliases, self.retired - set(tables))

    def _read(self) -> dict:
        return self.folder.read(_TABLE_ALIASES_DOCUMENT) or {
            "tables": {},
            "retired": [],
        }

    def _write(self, aliases: dict[str, str], retired: set[str]) -> None:
        self.folder.keep(
            _TABLE_ALIASES_DOCUMENT, {"tables": aliases, "retired": sorted(retired)}
        )
