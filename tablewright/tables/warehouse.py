"""A catalog database whose tables are stored under a single root directory."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import SchemaError
from tablewright.expressions import quoted, sql_string_literal
from tablewright.functions.user import SqlFunction
from tablewright.session import new_scratch_path
from tablewright.tables.layout import Layout
from tablewright.tables.storage import MetadataStore
from tablewright.tables.table import TableDefinition, Documentation, Table

logger = logging.getLogger(__name__)

_DEFINITIONS, _VIEWS = "_definitions", "_views"
_SIMPLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]{0,99}")
_VIEW_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")


def plain_name(text: str) -> str:
    """Return the text if it is a valid table name, otherwise sanitize it and append a hash."""
    if _SIMPLE_NAME_PATTERN.fullmatch(text):
        return text
    slug = re.sub(r"[^a-z0-9]+", "_", text.lower())[-40:].strip("_")
    return f"t_{slug}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"


class Warehouse:
    """Managed tables, views and their progress metadata, stored under one location.

    Reopening a location restores its previous state. If the catalog does not persist across
    sessions, as with Spark's default catalog, the tables and views are registered again.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = MetadataStore(spark, location)
        self.location = self.folder.location
        self.database = database or plain_name(self.location)
        if not spark.catalog.databaseExists(self.database):
            self._enter_in_catalog()
        elif not self.folder.is_at(
            spark.catalog.getDatabase(self.database).locationUri
        ):
            raise ValueError(
                f"The database {self.database} exists, but not at {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, label))

    def qualified(self, name: str) -> str:
        if not _SIMPLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"Names are lower-case letters, digits and underscores, not {name!r}"
            )
        return f"{quoted(self.database)}.{quoted(name)}"

    def holds(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def definition(self, name: str) -> TableDefinition | None:
        """Return a table's stored definition, if any, after completing any pending table swap."""
        with self.folder.lock:
            metadata = self.folder.read(f"{_DEFINITIONS}/{name}")
            definition = metadata and TableDefinition.from_json(metadata)
            if metadata and "renames" in metadata:
                for old_name, new_name in metadata["renames"]:
                    self._rename_once(old_name, new_name)
                self.record(name, definition)
            return definition

    def record(self, name: str, definition: TableDefinition) -> None:
        """Persist the schema and layout of a catalog table."""
        self.folder.write(f"{_DEFINITIONS}/{name}", definition.to_json())

    @contextmanager
    def successor(self, name: str, definition: TableDefinition) -> Iterator[str]:
        """Yield the qualified name of an empty staging table that replaces the live table on exit.

        If the block raises, the live table is unchanged. Otherwise the swap is logged before it
        starts, so the next access completes an interrupted swap, even from another session.
        """
        swap_id = uuid.uuid4().hex[:8]
        backup_name = f"{name}__before_{swap_id}"
        staging_name = f"{name}__after_{swap_id}"
        if not _SIMPLE_NAME_PATTERN.fullmatch(backup_name):
            raise ValueError(
                f"The name {name} is too long to keep a copy of the table beside it"
            )
        definition.create(self.spark, self.qualified(staging_name))
        yield self.qualified(staging_name)
        pending_swap = {"renames": [[name, backup_name], [staging_name, name]]}
        self.folder.write(f"{_DEFINITIONS}/{name}", definition.to_json() | pending_swap)
        self.definition(name)

    def _rename_once(self, old_name: str, new_name: str) -> None:
        """Rename a table idempotently, doing nothing if the target directory already exists."""
        fs = self.folder.file_system
        target_path = self.folder.path(new_name)
        if fs.exists(target_path):
            return
        if self.holds(old_name):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(old_name)} RENAME TO {self.qualified(new_name)}"
            )
        elif not fs.rename(self.folder.path(old_name), target_path):
            raise OSError(
                f"Could not rename {old_name} to {new_name} in {self.location}"
            )

    def table(
        self, name: str, layout: Layout | None = None, docs: Documentation | None = None
    ) -> Table:
        """Return a table handle. The layout and documentation are applied on the first write."""
        definition = self.definition(name)
        if definition is None:
            return Table(self, name, layout or Layout(), docs or Documentation())
        if layout not in (None, definition.layout):
            raise SchemaError(
                f"{name} is stored as {definition.layout}; see change_layout"
            )
        return Table(self, name, definition.layout, definition.docs)

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.sql(self.select(name))

    def select(self, name: str) -> str:
        """Build a SELECT statement for a table or view, excluding derived partition columns."""
        definition = self.definition(name)
        columns = ", ".join(map(quoted, definition.schema.names)) if definition else "*"
        return f"SELECT {columns} FROM {self.qualified(name)}"

    def create_view(self, name: str, sql: str, inputs: Mapping[str, str]) -> None:
        """Create a view from a SQL template. ``inputs`` maps each ``{placeholder}`` to a table."""
        subqueries = {key: f"({self.select(table)})" for key, table in inputs.items()}
        self.store_query(name, sql.format(**subqueries))

    def store_query(
        self, name: str, query: str, functions: Sequence[SqlFunction] = ()
    ) -> None:
        """Save a query as a persistent view, along with the ``functions`` it calls."""
        self._define_view(name, query, functions)
        with self.folder.lock:
            metadata_path = f"{_VIEWS}/{name}"
            metadata = self.folder.read(metadata_path) or {
                "place": len(self.folder.names(_VIEWS))
            }
            updates = {
                "query": query,
                "functions": [list(astuple(func)) for func in functions],
            }
            self.folder.keep(metadata_path, metadata | updates)

    def _define_view(
        self, name: str, query: str, functions: Sequence[SqlFunction]
    ) -> None:
        session = self.spark
        if functions:
            # A view resolves functions in the database that was current at its creation. Give each
            # set of functions its own database so that changing one does not affect existing views.
            suffix = f"functions_{hashlib.sha256(repr(list(functions)).encode()).hexdigest()[:12]}"
            function_db = f"{self.database}__{suffix}"
            location = sql_string_literal(f"{self.location}/_{suffix}")
            session = self.spark.newSession()
            for setting in _VIEW_SETTINGS:
                session.conf.set(setting, self.spark.conf.get(setting))
            session.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(function_db)} LOCATION {location}"
            )
            session.catalog.setCurrentDatabase(function_db)
            with self.folder.lock:
                for function in functions:
                    function.register(session, temporary=False)
        session.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _enter_in_catalog(self) -> None:
        database = quoted(self.database)
        table_names = self.folder.names(_DEFINITIONS)
        # Spark can only create a managed table in an empty directory. Create tables that already
        # have data files in a temporary location, then point them at the existing files.
        initial_location = sql_string_literal(
            f"{self.location}/_reopened" if table_names else self.location
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {initial_location}"
        )
        for name in table_names:
            table = self.qualified(name)
            table_location = sql_string_literal(f"{self.location}/{name}")
            self.definition(name).create(self.spark, table)
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {table_location}")
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        if table_names:
            self.spark.sql(
                f"ALTER DATABASE {database} SET LOCATION {sql_string_literal(self.location)}"
            )
        views = {
            name: self.folder.read(f"{_VIEWS}/{name}")
            for name in self.folder.names(_VIEWS)
        }
        for name, view in sorted(views.items(), key=lambda item: item[1]["place"]):
            try:
                self._define_view(
                    name, view["query"], [SqlFunction(*f) for f in view["functions"]]
                )
            except AnalysisException as error:
                logger.warning(
                    "The view %s is left out until its model runs: %s", name, error
                )
