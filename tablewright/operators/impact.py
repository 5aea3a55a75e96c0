"""Impact analysis of changes across a catalog of models.

The catalog has one row per model, with ``model_name``, ``kind_name``, the array ``parents``, and
any additional columns documented by each function. Timestamps are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from tablewright.expressions import Expression
from tablewright.functions.times import SlotCalendar
from tablewright.operators.graph import parent_edges, propagate_values
from tablewright.operators.joins import lookup
from tablewright.periods import Period, TimeLike, to_epoch_millis

_IS_EXTERNAL = "kind_name = 'external'"
_NEVER_RESTATED = "kind_name IN ('external', 'history')"
_WIDENS_DEPENDENTS = "kind_name IN ('time_range', 'unique_key')"


def check_freshness(catalog: DataFrame) -> DataFrame:
    """Return the freshness status of each non-external model, based on ``last_altered_ts``.

    ``reason`` is 'never_built', 'source_changed' (an external parent changed after the build, most
    recently at ``source_changed_ts``), 'upstream_due' (an upstream model has one of those two
    reasons) or 'fresh'.
    """
    models = catalog.filter(f"NOT {_IS_EXTERNAL}")
    edges = parent_edges(models, "model_name", "parents")
    sources = catalog.filter(_IS_EXTERNAL).select("model_name", "last_altered_ts")
    source_changes = (
        lookup(edges, sources, {"upstream": "model_name"}, "inner")
        .groupBy("downstream")
        .agg(F.max("last_altered_ts").alias("source_changed_ts"))
    )
    statuses = lookup(models, source_changes, {"model_name": "downstream"}).selectExpr(
        "model_name",
        "source_changed_ts",
        """CASE WHEN last_altered_ts IS NULL THEN 'never_built'
                WHEN source_changed_ts > last_altered_ts THEN 'source_changed' END AS own_reason""",
    )
    stale = propagate_values(
        statuses.filter("own_reason IS NOT NULL").selectExpr("model_name AS node"),
        edges,
    )
    stale = stale.selectExpr("node AS model_name", "'upstream_due' AS inherited")
    return lookup(statuses, stale, "model_name").selectExpr(
        "model_name",
        "source_changed_ts",
        "coalesce(own_reason, inherited, 'fresh') AS reason",
    )


def restatement_ranges(
    catalog: DataFrame, selected: Expression, request: Period, now: TimeLike
) -> DataFrame:
    """Return the ``range_start`` and ``range_end`` to recompute for each model in a restatement.

    A model's range spans the request and the ranges of its restated time-range and unique-key
    parents. It extends back to ``start_ts`` unless the model is a time-range model, extends to
    ``now`` if ``depends_on_past`` is set, and is rounded outward to ``interval_unit`` boundaries.
    External and history models are never restated and do not propagate restatements downstream.
    """
    models = catalog.filter(f"NOT {_NEVER_RESTATED}")
    request_start, request_end = (
        lit(to_epoch_millis(t)) for t in (request.start, request.end)
    )
    calendar = SlotCalendar("interval_unit")

    def widen_start(start: Column) -> Column:
        start = least(start, expr("if(kind_name = 'time_range', NULL, start_ts)"))
        return coalesce(calendar.start_of(calendar.containing(start)), start)

    def widen_end(end: Column) -> Column:
        end = greatest(end, when(col("depends_on_past"), to_epoch_millis(now)))
        return coalesce(calendar.start_of(calendar.first_from(end)), end)

    seeds = models.filter(selected).select(
        col("model_name").alias("node"),
        widen_start(request_start).alias("range_start"),
        widen_end(request_end).alias("range_end"),
    )
    config_cols = ["kind_name", "start_ts", "depends_on_past", "interval_unit"]
    parents = models.selectExpr(
        "model_name AS upstream", f"{_WIDENS_DEPENDENTS} AS widens"
    )
    edges = parent_edges(models, "model_name", "parents", keep=config_cols)

    def inherit_bound(name: str, request_bound: Column) -> Column:
        return when(col("widens"), col(name)).otherwise(request_bound)

    ranges = propagate_values(
        seeds,
        lookup(edges, parents, "upstream", "inner"),
        lowest={
            "range_start": widen_start(inherit_bound("range_start", request_start))
        },
        highest={"range_end": widen_end(inherit_bound("range_end", request_end))},
    )
    return ranges.withColumnRenamed("node", "model_name")
