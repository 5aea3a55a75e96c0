"""Joins inferred from declared unique and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewright.errors import JoinPathError
from tablewright.expressions import Names, as_list, quoted
from tablewright.operators.columns import choose_columns, star
from tablewright.operators.joins import lookup


@dataclass(frozen=True)
class KeyedTable:
    """A DataFrame and its join keys. Keys are matched by logical name, not by column name."""

    rows: DataFrame
    grains: Mapping[str, Names] = field(default_factory=dict)
    """Keys that are unique in this table."""
    references: Mapping[str, Names] = field(default_factory=dict)
    """Foreign keys, which may repeat here and reference the table in which they are unique."""

    @property
    def keys(self) -> dict[str, list[str]]:
        return {
            name: as_list(key)
            for name, key in {**self.references, **self.grains}.items()
        }


class JoinEdge(NamedTuple):
    """A many-to-one join from ``source`` to ``target``, on a key that is unique in ``target``."""

    source: str
    key: str
    target: str


class JoinGraph:
    """Resolves join paths between named tables and builds the joins.

    The join key is always unique in the target table, so joins cannot fan out.
    """

    def __init__(self, tables: Mapping[str, KeyedTable], max_tables: int = 3):
        self.tables = dict(tables)
        self.max_tables = max_tables

    def reachable(self, source: str) -> dict[str, list[JoinEdge]]:
        """Return the shortest path to each reachable table, breadth-first, including the source."""
        paths: dict[str, list[JoinEdge]] = {source: []}
        for _ in range(self.max_tables - 1):
            for current, path in list(paths.items()):
                for neighbor, table in self.tables.items():
                    join_keys = [
                        key for key in self.tables[current].keys if key in table.grains
                    ]
                    if join_keys and neighbor not in paths:
                        paths[neighbor] = [
                            *path,
                            JoinEdge(current, join_keys[0], neighbor),
                        ]
        return paths

    def path(self, source: str, target: str) -> list[JoinEdge]:
        """Return the join path between two tables, rejecting cycles and many-to-many joins."""
        path = self.reachable(source).get(target)
        if not path:
            raise JoinPathError(
                f"No many-to-one path through at most {self.max_tables} different tables "
                f"leads from {source} to {target}"
            )
        return path

    def locate(self, source: str, name: str) -> tuple[str, str]:
        """Resolve ``table.column`` or an unqualified name to the nearest ``(table, column)``."""
        table, _, column = name.rpartition(".")
        for candidate in self.reachable(source):
            if (
                table in ("", candidate)
                and column in self.tables[candidate].rows.columns
            ):
                return candidate, column
        raise JoinPathError(
            f"No table that {source} can be joined to has the column {name}"
        )

    @staticmethod
    def column(table: str, name: str) -> Column:
        """Return a reference to a table's column in the result of :meth:`join`."""
        return col(quoted(f"{table}__{name}"))

    def join(self, source: str, targets: Iterable[str]) -> DataFrame:
        """Join the source to the targets and intermediate tables, keeping each source row once.

        Paths are joined from the target backwards, so the source, which is usually by far the
        largest table, is shuffled once per path rather than once per table.
        """
        edges = dict.fromkeys(
            edge for target in targets for edge in self.path(source, target)
        )

        def join_subtree(table: str) -> DataFrame:
            df = self.tables[table].rows
            joined_df = df.select(*star(df, prefix=f"{table}__"))
            for _, key, target in (edge for edge in edges if edge.source == table):
                left_keys = [
                    f"{table}__{name}" for name in self.tables[table].keys[key]
                ]
                right_keys = [
                    self.column(target, name) for name in self.tables[target].keys[key]
                ]
                right_df = join_subtree(target).withColumns(
                    dict(zip(left_keys, right_keys, strict=True))
                )
                joined_df = lookup(joined_df, right_df, left_keys)
            return joined_df

        return join_subtree(source)

    def widen(
        self,
        source: str,
        prefixes: Mapping[str, str],
        exclude: Mapping[str, Names] | None = None,
    ) -> DataFrame:
        """Denormalize the source by appending the prefixed columns of the tables in ``prefixes``."""
        excluded = exclude or {}
        columns = [
            self.column(table, name).alias(prefix + name)
            for table, prefix in {source: "", **prefixes}.items()
            for name in choose_columns(
                self.tables[table].rows, exclude=excluded.get(table, ())
            )
        ]
        return self.join(source, prefixes).select(*columns)
