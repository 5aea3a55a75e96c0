"""Build, audit and publish a DAG of models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from copy import copy
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache
from graphlib import TopologicalSorter
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.audits import AuditResults, run_audits
from tablewright.errors import PromotionError, RestatementError, RunError
from tablewright.expressions import Names, as_list
from tablewright.functions.user import SqlFunction
from tablewright.operators.columns import same_type
from tablewright.operators.evolution import ALLOW_ALL_CHANGES, migrate_rows
from tablewright.operators.rows import create_empty_df, union_all
from tablewright.operators.timerange import TimeColumn
from tablewright.periods import (
    ALL_TIME,
    Period,
    TimeLike,
    to_utc_datetime,
    span,
    subtract_periods,
    merge_periods,
)
from tablewright.plans.freshness import Reason, get_build_reason
from tablewright.plans.kinds import Embedded, Refreshed, Run, Stored, View
from tablewright.plans.models import PREVIEW_LIMIT, Model
from tablewright.plans.naming import TableAliasRegistry, get_versioned_name
from tablewright.plans.restatement import TableLineage, invalidate_with_downstream
from tablewright.plans.sources import (
    Source,
    get_source_identifier,
    read_source,
    get_source_fingerprint,
    stream_source,
)
from tablewright.plans.views import render_standalone_sql
from tablewright.session import map_concurrently, inherit_job_group
from tablewright.tables import Environment, Table, Warehouse, migrate
from tablewright.tables.batches import recover_interrupted_write
from tablewright.tables.environments import Listener, ignore, get_pending_switch_tables
from tablewright.tables.storage import staged
from tablewright.tables.table import use_write_settings

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """The result of writing one period, or of auditing a model that is not materialized."""

    model: str
    period: Period
    audits: AuditResults | None
    """Audit results for the whole batch, which may include other periods."""
    reason: Reason | None = None
    """Why a ``Refreshed`` model was built."""


@dataclass(frozen=True)
class Inspection:
    """Audit results for the models' existing data."""

    results: dict[str, AuditResults]

    @property
    def passed(self) -> bool:
        """Whether all audits passed, including non-blocking ones."""
        return not any(
            result.failed or result.warned for result in self.results.values()
        )


class _BuildState(NamedTuple):
    loads: list[Load]
    waiting: list[Period]
    """Periods that were not ready and therefore also block downstream models."""


class _Batch(NamedTuple):
    rows: DataFrame
    run: Run
    schema: StructType
    """The table's schema after the batch is written."""

    def migrates(self, table: Table) -> bool:
        return table.exists and not same_type(table.schema, self.schema)


class _UpstreamFailedError(Exception):
    """A model was skipped because an upstream model failed."""


class Project:
    """A set of models, their sources, and the warehouse that stores their tables.

    All state is persisted in the warehouse, so a new project on the same location resumes where
    the previous one stopped.
    """

    def __init__(
        self,
        models: Iterable[Model],
        sources: Mapping[str, Source],
        warehouse: Warehouse,
        start: TimeLike,
        concurrency: int = 8,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.start = to_utc_datetime(start)
        self.concurrency = concurrency
        self.handovers = TableAliasRegistry(warehouse.folder)
        self._borrowed: dict[str, str] = {}
        self._wire(list(models), sources, {})

    def _wire(
        self,
        models: list[Model],
        sources: Mapping[str, Source],
        table_overrides: Mapping[str, str],
    ) -> None:
        names = [*sources, *(model.name for model in models)]
        if len(set(names)) < len(names):
            raise ValueError(
                f"Every model and source needs a name of its own: {sorted(names)}"
            )
        unknown = {name for model in models for name in model.dependencies} - set(names)
        if unknown:
            raise ValueError(f"No model or source is named {sorted(unknown)}")

        models_by_name = {model.name: model for model in models}
        build_order = TopologicalSorter(
            {m.name: m.dependencies for m in models}
        ).static_order()
        self.models = {
            name: models_by_name[name] for name in build_order if name in models_by_name
        }
        self.sources = dict(sources)
        self.own_names: dict[str, str] = {}
        """Each model's versioned name, derived from its definition."""
        self.table_names: dict[str, str] = {}
        """Each model's table or view name: its versioned name, unless aliased or overridden."""
        self._starts: dict[str, datetime] = {}
        input_ids = {
            name: get_source_identifier(source) for name, source in sources.items()
        }
        aliases, self._borrowed = self.handovers.tables, dict(self._borrowed)
        for name, model in self.models.items():
            input_starts = (
                self._starts[parent] for parent in model.inputs if parent in self.models
            )
            self._starts[name] = to_utc_datetime(
                model.start or min(input_starts, default=self.start)
            )
            versioned_name = self.own_names[name] = get_versioned_name(model, input_ids)
            if name in table_overrides:
                self._borrowed[versioned_name] = table_overrides[name]
            input_ids[name] = self.table_names[name] = self._borrowed.get(
                versioned_name, aliases.get(versioned_name, versioned_name)
            )

    def _rewired(
        self,
        models: Mapping[str, Model],
        sources: Mapping[str, Source],
        table_overrides: Mapping[str, str],
    ) -> Project:
        project = copy(self)
        project._wire(
            list((self.models | models).values()),
            self.sources | sources,
            table_overrides,
        )
        return project

    def with_sources(self, **sources: Source) -> Project:
        """Return a copy of the project with the given sources replaced, e.g. by newer snapshots."""
        return self._rewired({}, sources, {})

    def with_models(self, *models: Model) -> Project:
        """Return a copy of the project with the given models added or replaced by name."""
        return self._rewired({model.name: model for model in models}, {}, {})

    def without_models(self, *names: str) -> Project:
        """Return a copy without the named models. No remaining model may depend on them."""
        removed = {model.name for model in self._chosen(names)}
        project = copy(self)
        project._wire(
            [m for m in self.models.values() if m.name not in removed], self.sources, {}
        )
        return project

    def with_tables(self, table_overrides: Mapping[str, str]) -> Project:
        """Return a copy in which the given models' current definitions use the given tables."""
        return self._rewired({}, {}, table_overrides)

    def record_tables(self) -> None:
        """Persist the table mapping so that all projects with these definitions use it."""
        self.handovers.record(
            dict(zip(self.own_names.values(), self.table_names.values()))
        )

    @property
    def has_recorded_tables(self) -> bool:
        """Whether the table mapping matches the alias registry and no definition is retired."""
        aliases = self.handovers.tables
        retired = self.handovers.retired
        return all(
            aliases.get(versioned_name, versioned_name) == self.table_names[name]
            and versioned_name not in retired
            for name, versioned_name in self.own_names.items()
        )

    def downstream_of(self, names: Iterable[str]) -> set[str]:
        """Return the given names plus those of all their downstream models."""
        downstream = set(names)
        for model in self.models.values():
            if downstream.intersection(model.inputs):
                downstream.add(model.name)
        return downstream

    def upstream_of(self, names: Iterable[str]) -> set[str]:
        """Return the given names plus those of all their upstream models."""
        upstream = set(names)
        for model in reversed(self.models.values()):
            if model.name in upstream:
                upstream.update(self.models.keys() & model.inputs)
        return upstream

    def with_variables(self, **variables: Any) -> Project:
        """Return a copy with the given variables overridden in the models that declare them."""
        models = [
            model.with_variables(
                **{k: v for k, v in variables.items() if k in model.variables}
            )
            for model in self.models.values()
        ]
        return self.with_models(*models)

    def start_of(self, name: str) -> datetime:
        """Return a model's start time, defaulting to the earliest start of its input models."""
        return self._starts[name]

    def missing(self, name: str, execution_time: TimeLike) -> list[Period]:
        """Return the complete intervals missing from a model's table as of ``execution_time``."""
        if name in self.sources or not isinstance(
            (model := self.models[name]).kind, Stored
        ):
            return []
        expected = self._wanted(model, to_utc_datetime(execution_time)).narrowed(
            model.kind.unit
        )
        return expected.without(self.table(name).progress.done)

    def table(self, name: str) -> Table:
        model = self._stored_model(name)
        return self.warehouse.table(
            self.table_names[name], model.kind.table_layout(), model.docs
        )

    def next_schema(self, name: str) -> StructType:
        """Return a model's table schema after a load, if its schema change policy allows it."""
        model = self._stored_model(name)
        empty_period = Period(self.start, self.start)
        df = self._with_unbuilt_inlined(name)._input(
            name, Run(self.spark, empty_period, self.start)
        )
        return model.kind.next_schema(self.table(name), df)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a model or source."""
        return self._input(name, Run(self.spark, ALL_TIME, ALL_TIME.end))

    def preview(
        self, name: str, period: Period, limit: int = PREVIEW_LIMIT
    ) -> DataFrame:
        """Return up to ``limit`` rows of a model's output for a period, without writing.

        Inputs that have not been built yet are inlined into the query.
        """
        run = Run(self.spark, period, period.end)
        return self._with_unbuilt_inlined(name)._input(name, run).limit(limit)

    def run(
        self,
        execution_time: TimeLike,
        publish_to: Environment | None = None,
        *,
        only: Names | None = None,
        listener: Listener = ignore,
    ) -> list[Load]:
        """Load the periods pending at ``execution_time``, building models in dependency order.

        Builds all models unless ``only`` selects a subset. Completed periods are recorded, so a
        restart retries only unfinished work and a rerun with the same execution time writes
        nothing. If a model fails, its downstream models are skipped, the rest are built, and then a
        :class:`RunError` is raised. Views are published only if all models succeed. ``listener`` is
        called for every load. Periods that are missing from an input and not computed by this run
        remain pending downstream.
        """
        self._check_writable()
        now = to_utc_datetime(execution_time)
        get_fingerprint = cache(
            lambda name: get_source_fingerprint(self.spark, name, self.sources[name])
        )
        futures: dict[str, Future[_BuildState]] = {}

        def build_after_inputs(model: Model) -> _BuildState:
            upstream = self._reached(model)
            if any(
                futures[n].exception()
                for n in {*upstream, *model.dependencies}
                if n in futures
            ):
                raise _UpstreamFailedError
            blocked_periods = [
                period
                for n in upstream
                for period in (
                    futures[n].result().waiting
                    if n in futures
                    else self.missing(n, now)
                )
            ]
            if isinstance(model.kind, Refreshed):
                return self._refresh(
                    model, now, blocked_periods, listener, get_fingerprint
                )
            return self._build(model, now, blocked_periods, listener)

        # Submit in dependency order so that no task blocks on one that has not started.
        with (
            use_write_settings(self.spark),
            ThreadPoolExecutor(self.concurrency) as pool,
        ):
            for model in self._chosen(only):
                task = inherit_job_group(self.spark, build_after_inputs)
                futures[model.name] = pool.submit(task, model)

        errors = {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        }
        failures = {
            name: e
            for name, e in errors.items()
            if not isinstance(e, _UpstreamFailedError)
        }
        if failures:
            skipped = [name for name in errors if name not in failures]
            raise RunError(failures, skipped) from next(iter(failures.values()))
        if publish_to:
            self.publish(publish_to)
        return [load for future in futures.values() for load in future.result().loads]

    def load(
        self, name: str, period: Period, execution_time: TimeLike | None = None
    ) -> list[Load]:
        """Load or reload one model for a period, without building its inputs.

        The period is expanded to whole intervals. An interval that is still in progress at the
        execution time, which defaults to the period's end, remains pending.
        """
        model = self._stored_model(name)
        now = to_utc_datetime(execution_time or period.end)
        aligned = period.widened(model.kind.unit)
        model.kind.check_reload(
            aligned, [*self.table(name).progress.done, Period(now, ALL_TIME.end)]
        )
        self._check_writable()
        with use_write_settings(self.spark):
            return self._load(model, merge_periods([aligned]), now, ignore)

    def audit(
        self, period: Period | None = None, only: Names | None = None
    ) -> Inspection:
        """Run the audits of all models, or of those in ``only``, without loading any data.

        Tables with a time column are filtered to ``period``. Other models are audited in full.
        """

        def audit_model(model: Model) -> AuditResults:
            has_time_column = (
                isinstance(model.kind, Stored) and model.kind.table_layout().time
            )
            df = (
                self.table(model.name).read(period)
                if has_time_column
                else self.read(model.name)
            )
            return self._run_audits(model, df)

        audited_models = [model for model in self._chosen(only) if model.audits]
        results = map_concurrently(
            self.spark, audit_model, audited_models, self.concurrency
        )
        return Inspection(
            {model.name: result for model, result in zip(audited_models, results)}
        )

    def restate(
        self, names: Names, period: Period, *, force: bool = False
    ) -> dict[str, Period]:
        """Invalidate a period in the named models and everything downstream of them.

        This includes their other definitions and downstream models that exist only in other
        projects in the warehouse, so a later promotion cannot reintroduce stale rows. Returns the
        invalidated period of each affected model in this project, expanded to fit its interval unit
        and kind. The next run does the backfill, so an interrupted restatement resumes like any
        other run. History and append-only tables hold rows that cannot be recomputed: naming one
        raises an error and downstream ones are skipped, unless ``force`` is set to rebuild them
        from scratch.
        """
        stored = {
            name: m for name, m in self.models.items() if isinstance(m.kind, Stored)
        }
        selected = [model.name for model in self._chosen(names)]
        protected = [
            name
            for name in selected
            if name in stored and not stored[name].kind.restatable
        ]
        if protected and not force:
            raise RestatementError(
                f"Restating would lose what only {protected} remember"
            )
        lineage = {
            self.table_names[name]: self._derivation(model)
            for name, model in stored.items()
        }
        invalidated = invalidate_with_downstream(
            self.warehouse, lineage, selected, period, force
        )
        return {
            name: invalidated[table]
            for name, table in self.table_names.items()
            if table in invalidated
        }

    def publish(self, environment: Environment, listener: Listener = ignore) -> None:
        """Switch all of the environment's views to this project's tables at once.

        A table with restated periods still pending is rejected, unless it is already published.
        """
        models = (
            model
            for model in self.models.values()
            if not isinstance(model.kind, Embedded)
        )
        targets = {m.name: self.table_names[m.name] for m in models}
        published = environment.targets
        if session_scoped := [
            name for name in targets if not self._outlives_session(name)
        ]:
            raise ValueError(
                f"To be published, {session_scoped} must be SQL alone, over tables or named sources"
            )
        if stale := [
            n for n in targets if targets[n] != published.get(n) and self._is_stale(n)
        ]:
            raise PromotionError(
                f"Restated periods are still due in {stale}; run them first"
            )
        environment.switch(targets, listener)

    def _is_stale(self, name: str) -> bool:
        if not isinstance(self.models[name].kind, Stored):
            return False
        expected = self._wanted(self.models[name], ALL_TIME.end)
        return bool(
            merge_periods(
                p.clipped(expected) for p in self.table(name).progress.withdrawn
            )
        )

    def _check_writable(self) -> None:
        if get_pending_switch_tables(self.warehouse) & set(self.table_names.values()):
            raise PromotionError(
                "A promotion stopped while switching; finish or settle it first"
            )
        retired = self.handovers.retired
        if superseded := [
            name
            for name, versioned_name in self.own_names.items()
            if versioned_name in retired
        ]:
            raise PromotionError(
                f"The tables of {superseded} were handed to later definitions"
            )

    def _outlives_session(self, name: str) -> bool:
        """Return whether a persistent catalog view can reference or inline a model or source."""
        if name in self.sources:
            return isinstance(self.sources[name], Table | str)
        model = self.models[name]
        if isinstance(model.kind, Stored):
            return True
        is_sql = all(
            isinstance(code, str | SqlFunction)
            for code in (model.query, *model.functions)
        )
        return is_sql and all(map(self._outlives_session, model.inputs))

    def _reached(self, model: Model) -> list[str]:
        """Return a model's inputs, recursing through those that are not materialized."""
        upstream = list(model.inputs)
        for name in model.inputs:
            if name in self.models and not self._is_stored(name):
                upstream += self._reached(self.models[name])
        return list(dict.fromkeys(upstream))

    def _computed_with(self, model: Model) -> list[Model]:
        """Return a model plus the views and embedded models evaluated as part of its query."""
        upstream = (name for name in self._reached(model) if name in self.models)
        return [
            model,
            *(self.models[name] for name in upstream if not self._is_stored(name)),
        ]

    def _derivation(self, model: Model) -> TableLineage:
        inputs = [
            self.table_names[name]
            for name in filter(self._is_stored, self._reached(model))
        ]
        return TableLineage(
            model.kind, [m.name for m in self._computed_with(model)], inputs
        )

    def _with_unbuilt_inlined(self, name: str) -> Project:
        tables = self.table_names.items()
        built = {
            n: table for n, table in tables if n != name and self.warehouse.holds(table)
        }
        inlined = {
            n: model.embedded() for n, model in self.models.items() if n not in built
        }
        return self._rewired(inlined, {}, built)

    def _chosen(self, only: Names | None) -> list[Model]:
        names = set(self.models if only is None else as_list(only))
        if unknown := names - set(self.models):
            raise ValueError(f"No model is named {sorted(unknown)}")
        return [model for name, model in self.models.items() if name in names]

    def _run_audits(self, model: Model, df: DataFrame) -> AuditResults:
        def read_input(name: str) -> DataFrame:
            return df if name == model.name else self.read(name)

        return run_audits(df, [audit.bound(read_input) for audit in model.audits])

    def _is_stored(self, name: str) -> bool:
        return name in self.models and isinstance(self.models[name].kind, Stored)

    def _stored_model(self, name: str) -> Model:
        if not self._is_stored(name):
            raise ValueError(f"No model named {name} keeps a table")
        return self.models[name]

    def _wanted(self, model: Model, now: datetime) -> Period:
        expected = model.kind.wanted(self.start_of(model.name), now)
        if model.end is None:
            return expected
        return expected.clipped(
            Period.of(datetime.min, model.end).widened(model.kind.unit)
        )

    def _refresh(
        self,
        model: Model,
        now: datetime,
        blocked_periods: list[Period],
        listener: Listener,
        get_fingerprint: Callable[[str], str],
    ) -> _BuildState:
        progress = self.table(model.name).progress
        upstream = self._reached(model)
        fingerprints = {
            name: get_fingerprint(name) for name in upstream if name in self.sources
        }
        for name in filter(self._is_stored, upstream):
            fingerprints[name] = self.table(name).progress.get("last_load")
        reason = get_build_reason(progress, fingerprints, self.sources)
        if reason is Reason.FRESH:
            progress.mark_done(self._wanted(model, now).narrowed(model.kind.unit))
            return _BuildState([], [])
        progress.withdraw(progress.done)
        loads, waiting = self._build(model, now, blocked_periods, listener)
        if loads:
            progress.update(built_from=fingerprints, withdrawn=[])
        return _BuildState([replace(load, reason=reason) for load in loads], waiting)

    def _build(
        self,
        model: Model,
        now: datetime,
        blocked_periods: list[Period],
        listener: Listener,
    ) -> _BuildState:
        kind = model.kind
        if not isinstance(kind, Stored):
            return _BuildState(
                self._check_unstored(model, Period(self.start, now)), blocked_periods
            )

        table = self.table(model.name)
        expected = self._wanted(model, now)
        pending = kind.due(expected, table.progress.done)
        ready = subtract_periods(
            pending, [period.widened(kind.unit) for period in blocked_periods]
        )
        if model.is_ready or model.signals:
            intervals = [
                interval
                for period in ready
                for interval in period.batches(kind.unit, 1)
            ]
            ready = merge_periods(
                model.released(intervals, Run(self.spark, expected, now))
            )
        ready = kind.runnable(ready, subtract_periods(pending, ready))
        if ready and kind.lookback:
            # The lookback intervals must remain pending if the run is interrupted.
            table.progress.withdraw(pending)
        if not ready and not table.exists:
            # Downstream models and views need the table even before its first interval is complete.
            empty_df = self._evaluate(model, Run(self.spark, Period(now, now), now))
            table.create(kind.table_schema(empty_df))
        return _BuildState(
            self._load(model, ready, now, listener), subtract_periods(pending, ready)
        )

    def _check_unstored(self, model: Model, period: Period) -> list[Load]:
        if isinstance(model.kind, View) and self._outlives_session(model.name):
            self._create_view(model)
        if not model.audits:
            return []
        results = self._run_audits(model, self.read(model.name))
        results.enforce(model.name)
        return [Load(model.name, period, results)]

    def _create_view(self, view: Model) -> None:
        functions: list[SqlFunction] = []

        def render_query(model: Model) -> str:
            functions.extend(model.functions)
            return render_standalone_sql(
                self.spark, model, {n: render_relation(n) for n in model.inputs}
            )

        def render_relation(name: str) -> str:
            match self.sources.get(name, self.models.get(name)):
                case Model(kind=Embedded()) as model:
                    return f"({render_query(model)}\n)"
                case Model():
                    return f"({self.warehouse.select(self.table_names[name])})"
                case Table() as table:
                    return f"({table.warehouse.select(table.name)})"
                case table_name:
                    return table_name

        self.warehouse.store_query(
            self.table_names[view.name], render_query(view), functions
        )

    def _load(
        self, model: Model, periods: Sequence[Period], now: datetime, listener: Listener
    ) -> list[Load]:
        kind, table = model.kind, self.table(model.name)
        batches = kind.batches(periods)
        if not batches:
            return []
        recover_interrupted_write(table)
        self._derivation(model).record(self.warehouse, table.name)

        def prepare_batch(ranges: list[Period]) -> _Batch:
            existing_table = table if table.progress.has_begun else None
            run = Run(
                self.spark,
                span(ranges),
                now,
                existing_table,
                ranges if len(ranges) > 1 else (),
            )
            df = self._evaluate(model, run)
            schema = kind.next_schema(table, df)
            return _Batch(kind.fit(df, schema, run), run, schema)

        first_batch = prepare_batch(batches[0])
        spans = list(map(span, batches))
        workers = (
            1
            if first_batch.migrates(table)
            else kind.concurrency(spans, first_batch.rows.schema)
        )

        def load_batch(ranges: list[Period]) -> list[Load]:
            results = self._write(
                model,
                table,
                first_batch if ranges is batches[0] else prepare_batch(ranges),
            )
            loads = [Load(model.name, period, results) for period in ranges]
            for load in loads:
                listener(load)
            return loads

        recursion_limits = next(
            filter(None, (m.recursion for m in self._computed_with(model))), None
        )
        with (
            recursion_limits.enforced(self.spark, model.name)
            if recursion_limits
            else nullcontext()
        ):
            return list(
                chain.from_iterable(
                    map_concurrently(self.spark, load_batch, batches, workers)
                )
            )

    def _write(self, model: Model, table: Table, batch: _Batch) -> AuditResults | None:
        """Stage, audit, migrate and write, so that a failed batch leaves the table unchanged."""
        kind, run, results = model.kind, batch.run, None
        has_blocking_audits = any(
            audit.blocking and not audit.skip for audit in model.audits
        )
        audit_before_write = has_blocking_audits and not batch.rows.isStreaming
        needs_migration = batch.migrates(table)
        self._execute(model.before, table)
        staging = staged(self.warehouse.folder, batch.rows)
        with (
            staging
            if audit_before_write or needs_migration
            else nullcontext(batch.rows)
        ) as df:
            if audit_before_write:
                existing_df = (
                    table.read()
                    if table.exists
                    else create_empty_df(self.spark, batch.schema)
                )
                candidate_df = kind.rows_after(
                    table, migrate_rows(existing_df, batch.schema), df, run
                )
                results = self._run_audits(model, candidate_df)
                results.enforce(f"{model.name} {run.period}")
            if needs_migration:
                migrate(table, batch.schema, ALLOW_ALL_CHANGES)
            kind.write(table, df, run)
        if model.audits and not audit_before_write:
            results = self._run_audits(model, kind.written_rows(table, run.periods))
            results.enforce(f"{model.name} {run.period}")
        self._execute(model.after, table)
        elapsed = (Period(p.start, min(p.end, run.execution_time)) for p in run.periods)
        completed = [p.narrowed(kind.unit) for p in elapsed]
        table.progress.mark_done(completed, last_load=uuid.uuid4().hex)
        violation_counts = results.violations if results else {}
        logger.info(
            "Loaded %s %s; audit violations: %s",
            model.name,
            run.period,
            violation_counts,
        )
        return results

    def _execute(self, statements: Sequence[str], table: Table) -> None:
        for statement in statements:
            self.spark.sql(statement.format(table=table.qualified_name))

    def _evaluate(self, model: Model, run: Run) -> DataFrame:
        def read_input(sub_run: Run, name: str) -> DataFrame:
            if name in model.kind.streamed_inputs:
                return stream_source(self.spark, name, self.sources.get(name))
            return self._input(name, sub_run, model.event_times.get(name))

        def evaluate(sub_run: Run) -> DataFrame:
            return model.evaluate(
                sub_run, {name: read_input(sub_run, name) for name in model.inputs}
            )

        def needs_contiguous_period(m: Model) -> bool:
            return m.sees_period or m.kind.isolated_parts(run.period) != [run.period]

        if not run.parts:
            periods = model.kind.isolated_parts(run.period)
            return union_all(evaluate(run.narrowed(period)) for period in periods)
        if any(map(needs_contiguous_period, self._computed_with(model))):
            results = {
                period: self._evaluate(model, run.narrowed(period))
                for period in run.parts
            }
            return union_all(
                model.kind.confine(df, period) for period, df in results.items()
            )
        return evaluate(run)

    def _input(
        self, name: str, run: Run, time_column: TimeColumn | str | None = None
    ) -> DataFrame:
        if isinstance(source := self.sources.get(name), Table):
            return self._cut(source, run, time_column)
        if source is not None:
            return read_source(self.spark, source)
        model = self.models[name]
        if isinstance(model.kind, Embedded):
            return self._evaluate(model, replace(run, stored=None))
        if isinstance(model.kind, View):
            if self._outlives_session(name):
                return self.warehouse.read(self.table_names[name])
            return self._evaluate(model, Run(self.spark, ALL_TIME, run.execution_time))
        return self._cut(self.table(name), run, time_column)

    @staticmethod
    def _cut(table: Table, run: Run, time_column: TimeColumn | str | None) -> DataFrame:
        can_prune_partitions = (
            time_column is not None and TimeColumn.of(time_column) == table.layout.time
        )
        return table.read(
            run.periods if can_prune_partitions and run.period != ALL_TIME else None
        )
