"""A metrics layer: declare metrics once, then query them by name at any grain."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit

from tablewright.expressions import Names, as_list
from tablewright.operators.references import JoinGraph
from tablewright.operators.rows import union_all

MetricExpression = Callable[[Callable[[str], Column]], Column]
"""Builds an expression, given a function that resolves a name to a column."""


@dataclass(frozen=True)
class Measure:
    """An aggregate over the rows of one fact table, such as ``lambda col: F.sum(col("quantity"))``.

    ``col`` accepts ``table.column`` or an unqualified name, which resolves to the fact table first
    and otherwise to the nearest table with that column. Referenced tables are joined on their
    declared keys.
    """

    name: str
    fact: str
    aggregate: MetricExpression


@dataclass(frozen=True)
class DerivedMetric:
    """A metric computed from others, such as ``lambda metric: metric("a") / metric("b")``."""

    name: str
    expression: MetricExpression


class Metrics:
    """A set of metrics over the tables of a :class:`JoinGraph`."""

    def __init__(self, tables: JoinGraph, metrics: Iterable[Measure | DerivedMetric]):
        self._tables = tables
        self._metrics = {metric.name: metric for metric in metrics}

    def query(
        self,
        names: Names,
        by: Names | Mapping[str, MetricExpression] = (),
        where: MetricExpression | None = None,
    ) -> DataFrame:
        """Compute the named metrics, with one row per combination of the ``by`` dimensions.

        Dimensions are column names, or a mapping from name to definition. Each fact table is
        filtered and aggregated separately before the results are combined, so querying metrics
        together does not change their values. A fact table's metrics are null for groups in which
        it has no rows.
        """
        dimensions = by if isinstance(by, Mapping) else _named_dimensions(as_list(by))
        measures: dict[str, Measure] = {}
        outputs = [
            self._expand(name, measures, ()).alias(name) for name in as_list(names)
        ]

        by_fact: dict[str, list[Measure]] = {}
        for measure in measures.values():
            by_fact.setdefault(measure.fact, []).append(measure)
        results = [
            self._aggregate(fact, group, dimensions, where)
            for fact, group in by_fact.items()
        ]
        combined = union_all(results, fill_missing=True)
        if len(results) > 1:
            first_non_null = [
                first(name, ignorenulls=True).alias(name) for name in measures
            ]
            combined = combined.groupBy(*dimensions).agg(*first_non_null)
        return combined.select(*dimensions, *outputs)

    def _expand(
        self, name: str, measures: dict[str, Measure], path: tuple[str, ...]
    ) -> Column:
        """Expand a metric into an expression over measures, collecting them in ``measures``."""
        if name not in self._metrics:
            raise KeyError(
                f"Unknown metric {name!r}; declared are {sorted(self._metrics)}"
            )
        if name in path:
            raise ValueError(
                f"Metrics depend on each other: {' -> '.join([*path, name])}"
            )
        metric = self._metrics[name]
        if isinstance(metric, DerivedMetric):
            return metric.expression(
                lambda dep: self._expand(dep, measures, (*path, name))
            )
        measures[name] = metric
        return F.col(name)

    def _aggregate(
        self,
        fact: str,
        measures: list[Measure],
        dimensions: Mapping[str, MetricExpression],
        where: MetricExpression | None,
    ) -> DataFrame:
        join_tables: list[str] = []

        def resolve_column(name: str) -> Column:
            table, column = self._tables.locate(fact, name)
            if table != fact:
                join_tables.append(table)
            return self._tables.column(table, column)

        group_cols = [
            expr(resolve_column).alias(name) for name, expr in dimensions.items()
        ]
        aggregates = [
            measure.aggregate(resolve_column).alias(measure.name)
            for measure in measures
        ]
        condition = where(resolve_column) if where else lit(True)
        return (
            self._tables.join(fact, join_tables)
            .filter(condition)
            .groupBy(*group_cols)
            .agg(*aggregates)
        )


def _named_dimensions(names: Sequence[str]) -> dict[str, MetricExpression]:
    return {
        name.rpartition(".")[2]: (lambda col, name=name: col(name)) for name in names
    }
