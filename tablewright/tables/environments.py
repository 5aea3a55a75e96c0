"""Environments: named sets of views over warehouse tables that can be repointed atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from tablewright.expressions import quoted, sql_string_literal
from tablewright.operators.columns import same_type
from tablewright.operators.evolution import is_widening
from tablewright.tables.warehouse import Warehouse, plain_name

_ENVIRONMENTS_FOLDER = "_environments"
_SWITCH_FLAG = "_is_switched"

Listener = Callable[[object], None]
"""A callback invoked after each step of a long-running job is durably committed."""


def ignore(step: object) -> None:
    """No-op listener."""


class Environment:
    """A database of views, such as 'prod' or 'dev', where each view points to a warehouse table.

    Repointing the views promotes or rolls back table versions without moving any data. The
    view-to-table mapping is persisted in the warehouse directory and used to recreate the views if
    the database is missing from the catalog.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.database = f"{warehouse.database}__{plain_name(name)}"
        self._spark = warehouse.spark
        self._document = f"{_ENVIRONMENTS_FOLDER}/{plain_name(name)}"
        if not self._spark.catalog.databaseExists(self.database):
            location = sql_string_literal(f"{warehouse.location}/{self._document}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {location}"
            )
            self._point(
                {
                    view: target
                    for view, target in self.targets.items()
                    if warehouse.holds(target)
                }
            )

    @property
    def targets(self) -> dict[str, str]:
        """Mapping from each view name to the warehouse table or view it points to."""
        state = self._record()
        is_switching = state["next"] and self.shows(_SWITCH_FLAG)
        return state[
            "next" if is_switching and self.read(_SWITCH_FLAG).first()[0] else "shown"
        ]

    def switch(self, targets: Mapping[str, str], listener: Listener = ignore) -> None:
        """Atomically repoint views to ``targets``, so no query sees a mix of old and new tables.

        The catalog updates one view at a time, so each changed view is first *prepared*: redefined
        over both its old and new tables, with a shared single-row flag view selecting between them.
        Flipping the flag switches all views at once, after which they are pointed directly at their
        new tables. A prepared view exposes the columns of both tables. If interrupted at any point,
        the next switch recovers by calling :meth:`settle` first.
        """
        self.settle()
        current = self.targets
        desired = current | dict(targets)
        changed_views = [
            v
            for v in current
            if current[v] != desired[v] and self.warehouse.holds(current[v])
        ]
        if changed_views:
            self._define(_SWITCH_FLAG, "SELECT false AS value")
            self._save(current, upcoming=desired)
            for view in changed_views:
                self._define(view, self._either(current[view], desired[view]))
                listener(f"prepared {view}")
            self._define(_SWITCH_FLAG, "SELECT true AS value")
            listener("switched")
        self._point(targets)
        if desired != current:
            self._save(desired)

    def settle(self) -> None:
        """Roll back or complete an interrupted switch to match what readers currently see."""
        if self._record()["next"]:
            targets = self.targets
            self._point(targets)
            self._save(targets)

    def publish(self, view: str, target: str) -> None:
        """Publish a warehouse table or view under the given view name."""
        self.switch({view: target})

    def withdraw(self, view: str) -> None:
        """Drop a published view, keeping the underlying table."""
        self.settle()
        self._save(
            {name: target for name, target in self.targets.items() if name != view}
        )
        self._spark.sql(f"DROP VIEW IF EXISTS {self.qualified(view)}")

    def shows(self, view: str) -> bool:
        """Return whether the view exists in this environment."""
        return self._spark.catalog.tableExists(self.qualified(view))

    def target_of(self, view: str) -> str:
        """Return the name of the table that a view points to."""
        return self.targets[view]

    def read(self, view: str) -> DataFrame:
        return self._spark.table(self.qualified(view))

    def qualified(self, view: str) -> str:
        """Return the view's quoted, database-qualified name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(view)}"

    def _record(self) -> dict:
        return self.warehouse.folder.read(self._document) or {"shown": {}, "next": None}

    def _save(
        self, current: dict[str, str], upcoming: dict[str, str] | None = None
    ) -> None:
        self.warehouse.folder.write(
            self._document, {"shown": current, "next": upcoming}
        )

    def _define(self, view: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def _point(self, targets: Mapping[str, str]) -> None:
        for view, target in targets.items():
            self._define(view, self.warehouse.select(target))

    def _either(self, old_table: str, new_table: str) -> str:
        """Build SQL that reads ``old_table`` until the switch flag is set, then ``new_table``."""
        schemas = {
            table: self.warehouse.read(table).schema for table in (old_table, new_table)
        }
        canonical_names: dict[str, str] = {}
        common_types: dict[str, DataType] = {}
        for field in (*schemas[old_table], *schemas[new_table]):
            name = canonical_names.setdefault(field.name.lower(), field.name)
            common_types[name] = _get_common_type(
                common_types.get(name, field.dataType), field.dataType
            )

        def build_select(table: str, flag_value: bool) -> str:
            source_columns = {
                canonical_names[name.lower()]: quoted(name)
                for name in schemas[table].names
            }
            select_list = ", ".join(
                f"CAST({source_columns.get(name, 'NULL')} AS {data_type.simpleString()}) AS {quoted(name)}"
                for name, data_type in common_types.items()
            )
            flag_condition = (
                f"(SELECT value FROM {self.qualified(_SWITCH_FLAG)}) = {flag_value}"
            )
            return f"SELECT {select_list} FROM {self.warehouse.qualified(table)} WHERE {flag_condition}"

        return f"{build_select(old_table, False)} UNION ALL {build_select(new_table, True)}"


def get_pending_switch_tables(warehouse: Warehouse) -> set[str]:
    """Return the old and new target tables of every environment with a pending switch."""
    folder = warehouse.folder
    states = (
        folder.read(f"{_ENVIRONMENTS_FOLDER}/{name}")
        for name in folder.names(_ENVIRONMENTS_FOLDER)
    )
    target_mappings = (
        targets for state in states if state["next"] for targets in state.values()
    )
    return {table for targets in target_mappings for table in targets.values()}


def _get_common_type(left: DataType, right: DataType) -> DataType:
    if same_type(left, right) or is_widening(right, left):
        return left
    return right if is_widening(left, right) else StringType()
