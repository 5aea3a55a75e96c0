"""Build model changes in a development environment, diff them and promote them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from tablewright.expressions import Names, as_list
from tablewright.operators.diff import TableDiff
from tablewright.operators.evolution import ALLOW_ALL_CHANGES
from tablewright.periods import END_OF_TIME, Period, TimeLike, to_utc_datetime
from tablewright.plans.digests import digest
from tablewright.plans.kinds import Embedded, Full, Stored, TimeRange
from tablewright.plans.models import Model
from tablewright.plans.project import Load, Project
from tablewright.plans.sources import Source
from tablewright.tables import Environment, migrate
from tablewright.tables.environments import Listener, ignore


class Rollout:
    """A blue-green deployment that builds changed models alongside the live tables.

    A ``breaking`` change also rebuilds all downstream models. After a ``non_breaking`` change, such
    as an added column, downstream tables keep their rows and only downstream views are recreated.
    Each model version has its own tables, so an abandoned trial does not affect the next one, and
    rolling back to an earlier version reuses its existing tables. The same applies to a ``removed``
    model: it is unpublished from the environments, but its table is retained.
    """

    def __init__(
        self,
        live: Project,
        breaking: Sequence[Model] = (),
        non_breaking: Sequence[Model] = (),
        removed: Names = (),
    ):
        self.removed = as_list(removed)
        updated = live.with_models(*breaking, *non_breaking).without_models(
            *self.removed
        )
        affected = updated.downstream_of(m.name for m in breaking) | {
            m.name for m in non_breaking
        }
        self.project = updated.with_tables(
            _stored_tables(live, set(live.models) - affected)
        )
        """The project to run after promotion."""
        self.rebuilt = _changed_models(self.project, live)

    def develop(
        self,
        environment: Environment,
        since: TimeLike,
        execution_time: TimeLike,
        **sources: Source,
    ) -> list[Load]:
        """Backfill the new versions from ``since`` onward and publish them to an environment.

        Days whose results match a full build are reused on promotion. A model that depends on its
        earlier batches, or reads other days of a partially backfilled input, gets a temporary
        table. Live tables are never written, so days missing from them are skipped. Afterwards the
        environment contains only this trial; models added by earlier trials are unpublished.
        """
        project = self.project.with_sources(**sources)
        truncated = {
            name
            for name in self.rebuilt
            if project.start_of(name) < to_utc_datetime(since)
        }

        def requires_history(model: Model) -> bool:
            if not isinstance(model.kind, Stored):
                return False
            return model.kind.needs_order or not all(
                name in model.event_times
                and isinstance(project.models[name].kind, Stored)
                for name in truncated.intersection(model.inputs)
            )

        isolated = [
            name for name in truncated if requires_history(project.models[name])
        ]
        trial = _build_trial_project(project, self.rebuilt, isolated, since)
        loads = trial.run(execution_time, environment, only=self.rebuilt)
        for name in environment.targets.keys() - trial.models.keys():
            environment.withdraw(name)
        return loads

    def promote(
        self,
        environment: Environment,
        execution_time: TimeLike,
        listener: Listener = ignore,
    ) -> list[Load]:
        """Finish backfilling the new versions, then switch an environment over to them.

        Unchanged upstream models are first caught up to the same execution time. All names switch
        atomically, right after removed models are unpublished. Safe to retry after a failure at any
        point: completed days are not recomputed, and repeating a completed promotion is a no-op.
        """
        environment.settle()
        upstream = self.project.upstream_of(self.rebuilt)
        stale = [
            name for name in upstream if self.project.missing(name, execution_time)
        ]
        loads = self.project.run(
            execution_time, only=[*stale, *self.rebuilt], listener=listener
        )
        incomplete = [
            name for name in self.rebuilt if self.project.missing(name, execution_time)
        ]
        if incomplete:
            raise ValueError(
                f"Not promoted: {incomplete} still wait for data that is not ready"
            )
        self.project.record_tables()
        for name in environment.targets.keys() & self.removed:
            environment.withdraw(name)
        self.project.publish(environment, listener)
        return loads


class ForwardOnly:
    """An in-place deployment of changed models whose live tables are too large to rebuild.

    Rows before ``effective_from`` are left unchanged, with nulls in added columns. If no date is
    given, the change takes effect with the next batch, as it always does for merge and append
    kinds. A new cluster key applies only to later batches; any other layout change rewrites the
    existing rows without recomputing them.
    """

    def __init__(
        self,
        live: Project,
        changed: Sequence[Model],
        effective_from: TimeLike | None = None,
    ):
        self._live = live
        self._separate = live.with_models(*changed)
        self._changed = [model.name for model in changed]
        self._affected = self._separate.downstream_of(self._changed)
        self._effective = Period(
            to_utc_datetime(effective_from or END_OF_TIME), END_OF_TIME
        )
        self.project = self._separate.with_tables(_stored_tables(live, live.models))
        """The project to run after deployment."""

    def preview(
        self,
        environment: Environment,
        since: TimeLike,
        execution_time: TimeLike,
        **sources: Source,
    ) -> list[Load]:
        """Build the affected models from ``since`` onward, in tables isolated from production."""
        project = self._separate.with_sources(**sources)
        trial = _build_trial_project(project, self._affected, self._affected, since)
        return trial.run(execution_time, environment, only=self._affected)

    def deploy(self, environment: Environment) -> None:
        """Assign the live tables to the new definitions and invalidate the effective period.

        The next run backfills that period. A schema change that violates a kind's schema policy (by
        default, dropping a column) is rejected before anything is modified. Previous definitions
        can no longer write. Retrying, even after a failure, never invalidates a day twice.
        """
        live, project = self._live, self.project
        reused = list(_stored_tables(live, self._affected))
        current = _with_stored_layouts(project, reused)
        schemas = {
            name: current.next_schema(name)
            for name in reused
            if self._runs_new_code(name)
        }
        layouts = {name: project.models[name].kind.table_layout() for name in schemas}
        for name, layout in layouts.items():
            layout.check_columns(schemas[name], name)
        if not project.has_recorded_tables:
            previous_versions = {live.own_names[name] for name in reused}
            project.handovers.retire(
                previous_versions - set(project.own_names.values())
            )
            for name in reversed(reused):
                kind = project.models[name].kind
                progress = current.table(name).progress
                if isinstance(kind, TimeRange | Full):
                    kind.withdraw(progress, self._effective.widened(kind.unit))
            project.record_tables()
        for name, schema in schemas.items():
            table = project.warehouse.table(project.table_names[name])
            migrate(table, schema, ALLOW_ALL_CHANGES, layouts[name])
        unmaterialized = [
            m.name for m in project.models.values() if not isinstance(m.kind, Stored)
        ]
        project.run(project.start, environment, only=unmaterialized)

    def _runs_new_code(self, name: str) -> bool:
        return self.project.own_names[name] != self._live.own_names[name]


def _stored_tables(project: Project, names: Collection[str]) -> dict[str, str]:
    stored = (
        name for name, model in project.models.items() if isinstance(model.kind, Stored)
    )
    return {name: project.table_names[name] for name in stored if name in names}


def _with_stored_layouts(project: Project, names: Collection[str]) -> Project:
    """Return a project in which the named models use the layouts of their existing tables."""
    models = []
    for name in names:
        model = project.models[name]
        table = project.warehouse.table(project.table_names[name])
        if table.exists and table.layout != model.kind.table_layout():
            models.append(model.with_kind(replace(model.kind, layout=table.layout)))
    return project.with_models(*models).with_tables(project.table_names)


def _changed_models(project: Project, live: Project) -> list[str]:
    return [
        name
        for name, table in project.table_names.items()
        if table != live.table_names.get(name)
    ]


def _build_trial_project(
    project: Project, names: Collection[str], isolated: Collection[str], since: TimeLike
) -> Project:
    """Return a project in which the named models start no earlier than ``since``.

    Models in ``isolated`` write to temporary tables.
    """
    start = to_utc_datetime(since)
    truncated = (
        replace(project.models[n], start=max(start, project.start_of(n))) for n in names
    )
    tables = _stored_tables(project, set(project.models) - set(names))
    tables |= {
        name: f"{name}__trial_{digest(project.own_names[name], start)}"
        for name in isolated
    }
    return project.with_models(*truncated).with_tables(tables)


def diff_environments(
    project: Project,
    source: Environment,
    target: Environment,
    *,
    skip_ungrained: bool = False,
) -> dict[str, TableDiff]:
    """Diff each model that points to different tables in two environments, joining on its grain.

    Raises ``ValueError`` if such a model has no grain, unless ``skip_ungrained`` is set.
    """
    published = (m for m in project.models.values() if not isinstance(m.kind, Embedded))
    shared = (m for m in published if source.shows(m.name) and target.shows(m.name))
    affected = [
        m for m in shared if source.target_of(m.name) != target.target_of(m.name)
    ]
    missing_grain = [model.name for model in affected if not model.grain]
    if missing_grain and not skip_ungrained:
        raise ValueError(
            f"The rows of {missing_grain} cannot be paired without a grain"
        )
    return {
        model.name: TableDiff(
            source.read(model.name), target.read(model.name), on=model.grain
        )
        for model in affected
        if model.grain
    }
