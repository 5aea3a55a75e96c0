"""Models: named queries together with how their results are kept and checked."""

from __future__ import annotations

import inspect
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from string import Formatter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tablewright.audits import Audit
from tablewright.expressions import Names, Schema, as_list
from tablewright.functions.times import timestamp_literal
from tablewright.functions.user import Function
from tablewright.operators.columns import conform
from tablewright.operators.rows import create_empty_df, union_all
from tablewright.operators.timerange import TimeColumn
from tablewright.periods import (
    ALL_TIME,
    Period,
    TimeLike,
    to_utc_datetime,
    to_epoch_millis,
    merge_periods,
)
from tablewright.plans.digests import sort_by_name, digest, is_digestible
from tablewright.plans.kinds import Embedded, Kind, Run
from tablewright.plans.recursion import Recursion
from tablewright.tables import Documentation

QueryOutput = DataFrame | pd.DataFrame
QueryFunction = Callable[..., QueryOutput | Iterable[QueryOutput]]
Signal = Callable[[list[Period], Run], bool | Iterable[Period]]
"""Releases all, none or some of the due units that it is given."""

PREVIEW_LIMIT = 1_000

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_SQL_FORMATTING_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN})|(?:\s|{_COMMENT_PATTERN})+", re.DOTALL
)
VARIABLE_PATTERN = re.compile(
    rf"{_QUOTED_PATTERN}|{_COMMENT_PATTERN}|::|(?<!\w):(\w+)", re.DOTALL
)
"""Quoted text, comments and casts are matched too, so that a colon in them is passed over."""

# Functions are registered in the session, where two models may want the same name.
_function_registry_lock = threading.RLock()


@dataclass(frozen=True)
class Model:
    """A table defined by a query.

    The query is a Python function or SQL text. A function's positional parameters name its
    inputs, except ``run``, which receives the :class:`Run`; its keyword-only parameters are
    variables. It returns a Spark or pandas DataFrame, or yields several. SQL text names its inputs
    as ``{input}``, and variables and the batch's times as ``:name`` (see :func:`time_variables`).
    Any other braces in it are doubled.

    Each :attr:`definition` of a model has a table of its own.
    """

    name: str
    query: QueryFunction | str
    kind: Kind = field(default_factory=Embedded)
    event_times: Mapping[str, TimeColumn | str] = field(default_factory=dict)
    """The inputs to cut to each batch's period before the query sees them, and by which column."""
    variables: Mapping[str, Any] = field(default_factory=dict)
    columns: Schema | None = None
    """The order and types that the result is brought to."""
    audits: Sequence[Audit] = ()
    functions: Sequence[Function] = ()
    """Registered before the query runs."""
    before: Sequence[str] = ()
    """SQL statements to run before each write, in which ``{table}`` names the model's table."""
    after: Sequence[str] = ()
    is_ready: Callable[[Period], bool] | None = None
    """Asked about each due unit; one that is not ready is left for a later run."""
    signals: Sequence[Signal] = ()
    """Readiness tests that get all due units at once, and so can answer from one query."""
    start: TimeLike | None = None
    """By default the earliest start of the models that it reads, or else the project's."""
    end: TimeLike | None = None
    """The model's last day, or a timestamp before which it ends. Its table then stays as it is."""
    grain: Names = ()
    """The columns that identify a row, by which two versions of the model are compared."""
    docs: Documentation = field(default_factory=Documentation)
    version: int | None = None
    """Change it to get a new table although the definition looks the same."""
    labels: Names = ()
    """Variables that only mark or steer a run, such as its number. Any values share one table."""
    recursion: Recursion | None = None
    """The limits of a ``WITH RECURSIVE`` query, in place of the session's."""

    @cached_property
    def definition(self) -> str:
        """A digest of all that decides the model's rows, apart from its inputs.

        Comments and layout of the query, unused variables, labels, audits, dates, documentation and
        options such as the batch size are no part of it.
        """
        labels = as_list(self.labels)
        variables = {k: v for k, v in self.used_variables.items() if k not in labels}
        if opaque := [
            name for name, value in variables.items() if not is_digestible(value)
        ]:
            raise ValueError(
                f"The variables {opaque} of {self.name} must be values or labels"
            )
        query = self.query
        if isinstance(query, str):
            query = _SQL_FORMATTING_PATTERN.sub(
                lambda found: found[1] or " ", query
            ).strip()
        reading = (
            query,
            sort_by_name(variables),
            self.functions,
            sort_by_name(self.event_times),
            self.columns,
        )
        return digest(reading, self.kind, self.before, self.after, self.version)

    @property
    def used_variables(self) -> dict[str, Any]:
        """The variables that the query mentions."""
        return {
            name: value
            for name, value in self.variables.items()
            if name in self._mentions
        }

    @property
    def sees_period(self) -> bool:
        """Whether the query asks where its batch starts or ends."""
        if isinstance(self.query, str):
            return any(name.startswith(("start_", "end_")) for name in self._mentions)
        return "run" in self._mentions

    @cached_property
    def _mentions(self) -> set[str]:
        if isinstance(self.query, str):
            return set(VARIABLE_PATTERN.findall(self.query))
        parameters = inspect.signature(self.query).parameters
        takes_any = any(own.kind is own.VAR_KEYWORD for own in parameters.values())
        return {*parameters, *(self.variables if takes_any else ())}

    @property
    def inputs(self) -> list[str]:
        """The names of the models and sources that the query reads."""
        if isinstance(self.query, str):
            fields = (name for _, name, _, _ in Formatter().parse(self.query))
            return list(dict.fromkeys(name for name in fields if name))
        parameters = inspect.signature(self.query).parameters.values()
        return [
            p.name
            for p in parameters
            if p.kind is p.POSITIONAL_OR_KEYWORD and p.name != "run"
        ]

    @property
    def dependencies(self) -> list[str]:
        """Its inputs, and the other models and sources that its audits read."""
        audited = (
            name for audit in self.audits for name in audit.reads if name != self.name
        )
        return list(dict.fromkeys([*self.inputs, *audited]))

    def released(self, units: list[Period], run: Run) -> list[Period]:
        """The units that pass all of the model's readiness tests."""
        for signal in self.signals:
            answer = bool(units) and signal(units, run)
            if answer is not True:
                passed = merge_periods(answer or [])
                units = [unit for unit in units if not unit.without(passed)]
        return list(filter(self.is_ready, units))

    def with_variables(self, **variables: Any) -> Model:
        return replace(self, variables={**self.variables, **variables})

    def with_kind(self, kind: Kind) -> Model:
        return replace(self, kind=kind)

    def embedded(self) -> Model:
        """The same query without a table of its own."""
        return self.with_kind(Embedded(stands_for=self.kind))

    def fan_out(
        self, variables_by_name: Mapping[str, Mapping[str, Any]]
    ) -> list[Model]:
        """One model per name from this definition, each with its own variables."""
        return [
            replace(self.with_variables(**variables), name=name)
            for name, variables in variables_by_name.items()
        ]

    def evaluate(self, run: Run, inputs: Mapping[str, DataFrame]) -> DataFrame:
        """The lazy result of the query for one batch."""
        tables = {name: self._cut(name, inputs[name], run) for name in self.inputs}
        with self.declared_functions(run.spark):
            if isinstance(self.query, str):
                used = {
                    k: v
                    for k, v in build_time_variables(run).items()
                    if k in self._mentions
                }
                pieces = [
                    run.spark.sql(self.query, used | self.used_variables, **tables)
                ]
            else:
                pieces = self._call(run, tables)
        if self.columns is None:
            return union_all(pieces)
        conformed = [conform(piece, self.columns) for piece in pieces]
        return union_all(conformed or [create_empty_df(run.spark, self.columns)])

    @contextmanager
    def declared_functions(self, spark: SparkSession) -> Iterator[None]:
        """A block in which the session's functions of the declared names are this model's."""
        with _function_registry_lock if self.functions else nullcontext():
            for function in self.functions:
                function.register(spark)
            yield

    def preview(
        self,
        inputs: Mapping[str, DataFrame],
        period: Period = ALL_TIME,
        *,
        execution_time: TimeLike | None = None,
        limit: int | None = PREVIEW_LIMIT,
    ) -> DataFrame:
        """The first rows of the result, without writing. A smaller limit in the query wins."""
        spark = (
            next(iter(inputs.values())).sparkSession
            if inputs
            else SparkSession.active()
        )
        rows = self.evaluate(
            Run(spark, period, to_utc_datetime(execution_time or period.end)), inputs
        )
        return rows if limit is None else rows.limit(limit)

    def _cut(self, name: str, rows: DataFrame, run: Run) -> DataFrame:
        if name not in self.event_times:
            return rows
        time = TimeColumn.of(self.event_times[name])
        if run.period != ALL_TIME:
            rows = rows.filter(time.claimed_by(run.periods, rows.schema))
        return self.kind.prepare_input(rows, time)

    def _call(self, run: Run, tables: dict[str, DataFrame]) -> list[DataFrame]:
        context = {"run": run} if self.sees_period else {}
        result = self.query(**tables, **context, **self.used_variables)
        return [
            piece if isinstance(piece, DataFrame) else run.spark.createDataFrame(piece)
            for piece in ([result] if isinstance(result, QueryOutput) else result)
        ]


def model(
    kind: Kind | None = None,
    *,
    name: str | None = None,
    docs: Documentation | None = None,
    **options: Any,
) -> Callable[[QueryFunction], Model]:
    """Declare a function as a :class:`Model` of the same name, described by its docstring."""

    def declare(query: QueryFunction) -> Model:
        given = docs or Documentation()
        described = replace(
            given, description=given.description or inspect.getdoc(query)
        )
        return Model(
            name or query.__name__, query, kind or Embedded(), docs=described, **options
        )

    return declare


def build_time_variables(run: Run) -> dict[str, Any]:
    """The batch's ``start_*``, inclusive ``end_*`` and ``execution_*`` times for SQL models.

    Each comes as ``dt``, ``date``, ``ds``, ``ts``, ``tstz``, ``millis``, ``epoch`` and ``hour``:
    the forms that :func:`~tablewright.functions.time_encodings` gives for a column.
    """

    def forms(moment: datetime) -> dict[str, Any]:
        return {
            "dt": timestamp_literal(moment),
            "date": moment.date(),
            "ds": str(moment.date()),
            "ts": str(moment),
            "tstz": str(moment.replace(tzinfo=UTC)),
            "millis": to_epoch_millis(moment),
            "epoch": to_epoch_millis(moment) / 1_000,
            "hour": moment.hour,
        }

    moments = {
        "start": run.period.start,
        "end": run.period.last_instant,
        "execution": run.execution_time,
    }
    return {
        f"{prefix}_{form}": value
        for prefix, moment in moments.items()
        for form, value in forms(moment).items()
    }
