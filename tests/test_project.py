"""Test which batches a project run computes, skips, defers and recomputes."""

from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tablewright import Environment, Layout, Model, Period, Project, Unit, audits, model
from tablewright.errors import AuditError, RestatementError, RunError, SchemaError
from tablewright.operators.evolution import IGNORE_ALL_CHANGES
from tablewright.operators.history import ScdByColumn
from tablewright.operators.maintenance import Merge, WhenMatched, adding
from tablewright.periods import EPOCH
from tablewright.plans import (
    Append,
    Custom,
    Full,
    History,
    Microbatch,
    Partitions,
    TimeRange,
    UniqueKey,
    View,
)
from tests.support import at, bag, list_data_files, day, values


@pytest.fixture
def project(frame, warehouse):
    """Return a factory for projects sharing a warehouse and one event per day for days 1-10."""
    events_df = frame(
        "d DATE, k INT, v INT", *((day(n), n % 2, n) for n in range(1, 11))
    )
    return lambda *models: Project(
        models, {"events": events_df}, warehouse, start=day(1)
    )


def make_copy_model(kind, name="copy", **options):
    return Model(
        name, lambda events: events, kind, event_times={"events": "d"}, **options
    )


def loaded(loads, name="copy"):
    return [
        (load.period.start.day, load.period.end.day)
        for load in loads
        if load.model == name
    ]


total = Model("total", "SELECT sum(v) AS v FROM {copy}", Full())


def test_run_loads_only_complete_missing_days_and_is_idempotent(project):
    pipeline = project(make_copy_model(TimeRange("d", batch_size=2)), total)
    pipeline.load("copy", Period.of(day(2), day(3)))
    assert loaded(pipeline.run(at(7, 15))) == [(1, 2), (4, 6), (6, 7)]
    files_before = list_data_files(pipeline.table("copy")) | list_data_files(
        pipeline.table("total")
    )
    assert pipeline.run(at(7, 20)) == []
    assert (
        list_data_files(pipeline.table("copy"))
        | list_data_files(pipeline.table("total"))
        == files_before
    )
    assert values(pipeline.read("total"), "v") == [21]


def test_table_is_empty_until_first_interval_is_complete(project, warehouse):
    prod = Environment(warehouse, "prod")
    project(make_copy_model(TimeRange("d", unit=Unit.MONTH)), total).run(
        at(9), publish_to=prod
    )
    assert (prod.read("copy").count(), values(prod.read("total"), "v")) == (0, [None])


def test_lookback_applies_only_when_intervals_are_missing(project):
    pipeline = project(make_copy_model(TimeRange("d", lookback=2)))
    pipeline.run(at(5))
    assert pipeline.run(at(5)) == []
    assert loaded(pipeline.run(at(6))) == [(3, 6)]


def test_partial_day_is_reloaded_until_complete(project):
    pipeline = project(make_copy_model(TimeRange("d", allow_partials=True)))
    pipeline.run(at(2, 12))
    assert values(pipeline.read("copy"), "v") == [1, 2]
    assert loaded(pipeline.run(at(3))) == [(2, 3)]


@pytest.mark.parametrize(("in_order", "expected"), [(False, [1, 3]), (True, [1])])
def test_unready_batch_and_its_dependents_are_deferred(project, in_order, expected):
    kind = TimeRange("d", batch_size=1, depends_on_past=in_order)
    unready_model = make_copy_model(kind, is_ready=lambda period: period.start != at(2))
    pipeline = project(unready_model, total)
    assert loaded(pipeline.run(at(4)), "total") == []
    assert values(pipeline.read("copy"), "v") == expected
    project(replace(unready_model, is_ready=None), total).run(at(4))
    assert values(pipeline.read("total"), "v") == [6]


def test_failure_blocks_only_dependents_and_rerun_resumes(spark, project, warehouse):
    failing_days = {3}

    @model(TimeRange("d", batch_size=2, batch_concurrency=1))
    def copy(run, events):
        if run.period.start.day in failing_days:
            raise OSError("made to fail")
        return events

    pipeline = project(copy, total, make_copy_model(Full(), "other"))
    prod = Environment(warehouse, "prod")
    with pytest.raises(RunError) as exc_info:
        pipeline.run(at(5), publish_to=prod)
    assert (list(exc_info.value.failures), exc_info.value.held_back) == (
        ["copy"],
        ["total"],
    )
    assert pipeline.table("other").exists
    assert not spark.catalog.tableExists(f"{prod.database}.other")

    failing_days.clear()
    loads = pipeline.run(at(5), publish_to=prod)
    assert (loaded(loads), loaded(loads, "other")) == ([(3, 5)], [])
    assert bag(prod.read("total")) == bag([(10,)])


def test_failed_blocking_audit_leaves_batch_unwritten_and_pending(project):
    audited_model = make_copy_model(
        TimeRange("d", batch_size=2), audits=[audits.forall("v != 3")]
    )
    pipeline = project(audited_model)
    with pytest.raises(RunError) as exc_info:
        pipeline.run(at(7))
    assert isinstance(exc_info.value.failures["copy"], AuditError)
    assert values(pipeline.read("copy"), "v") == [1, 2, 5, 6]
    assert loaded(project(replace(audited_model, audits=[])).run(at(7))) == [(3, 5)]


@pytest.mark.parametrize("blocking", [True, False])
def test_audits_check_only_the_current_batch(project, blocking):
    audit = replace(audits.not_null("v"), blocking=blocking)
    unfiltered_model = Model(
        "copy", lambda events: events, TimeRange("d", batch_size=3), audits=[audit]
    )
    assert [load.audits.row_count for load in project(unfiltered_model).run(at(5))] == [
        3,
        1,
    ]


def test_restatement_cascades_by_model_kind_and_is_backfilled_on_next_run(project):
    def make_downstream_model(name, kind):
        return Model(name, lambda copy: copy, kind, event_times={"copy": "d"})

    pipeline = project(
        make_copy_model(TimeRange("d")),
        make_downstream_model("cumulative", TimeRange("d", depends_on_past=True)),
        make_downstream_model("keyed", UniqueKey(Merge("v"))),
        make_downstream_model("appended", Append()),
        total,
    )
    pipeline.run(at(6))
    restated_periods = pipeline.restate("copy", Period(at(3, 5), at(3, 6)))
    expected = {"copy": (3, 4), "cumulative": (3, 6), "keyed": (1, 6), "total": (1, 6)}
    assert restated_periods == {
        name: Period(at(a), at(b)) for name, (a, b) in expected.items()
    }
    assert {load.model: load.period for load in pipeline.run(at(6))} == restated_periods
    assert values(pipeline.read("keyed"), "v") == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "kind", [Append(), History(ScdByColumn("v"))], ids=["append", "history"]
)
def test_restating_non_recomputable_model_requires_force(project, kind):
    pipeline = project(make_copy_model(kind))
    pipeline.run(at(2))
    pipeline.run(at(3))
    with pytest.raises(RestatementError):
        pipeline.restate("copy", Period(at(1), at(2)))
    pipeline.restate("copy", Period(at(1), at(2)), force=True)
    assert loaded(pipeline.run(at(3))) == [(1, 3)]
    assert values(pipeline.read("copy"), "v") == [1, 2]


def test_unique_key_batches_are_merged_in_order_exactly_once(project):
    merge = Merge("k", [WhenMatched(update=adding("v"))])
    pipeline = project(make_copy_model(UniqueKey(merge, batch_size=2)))
    pipeline.run(at(7))
    pipeline.table("copy").progress.withdraw([Period(at(5), at(7))])
    pipeline.run(at(7))
    assert bag(pipeline.read("copy").select("k", "v")) == bag([(1, 9), (0, 12)])


def test_unique_key_backfills_gap_before_latest_batch(project):
    merge = Merge("k", [WhenMatched(update=adding("v"))])
    pipeline = project(make_copy_model(UniqueKey(merge, batch_size=2)))
    pipeline.load("copy", Period(at(3), at(7)))
    pipeline.run(at(7))
    assert bag(pipeline.read("copy").select("k", "v")) == bag([(1, 9), (0, 12)])


def test_partitions_kind_overwrites_partitions_in_each_batch(project):
    pipeline = project(
        make_copy_model(Partitions(layout=Layout(partition_by="k"), batch_size=2))
    )
    pipeline.run(at(4))
    assert values(pipeline.read("copy"), "v") == [2, 3]


def test_history_kind_uses_execution_time_for_validity_ranges(project):
    latest_model = Model(
        "copy", "SELECT 1 k, max(v) v FROM {events}", event_times={"events": "d"}
    )
    pipeline = project(latest_model.with_kind(History(ScdByColumn("k"))))
    pipeline.run(at(2, 6))
    pipeline.run(at(3, 6))
    versions_df = pipeline.read("copy").select("v", "valid_from", "valid_to")
    assert bag(versions_df) == bag([(1, EPOCH, at(3, 6)), (2, at(3, 6), None)])


def test_history_preserves_values_when_schema_changes_are_ignored(project):
    kind = History(ScdByColumn("k"), on_schema_change=IGNORE_ALL_CHANGES)
    for run_day, columns in enumerate(
        ["1 k, 2 v", "1 k, 2 v, 3 added", "1 k"], start=2
    ):
        pipeline = project(Model("copy", f"SELECT {columns}", kind)).with_tables(
            {"copy": "kept"}
        )
        pipeline.run(at(run_day))
    assert bag(pipeline.read("copy").select("v", "valid_to")) == bag(
        [(2, at(4)), (None, None)]
    )


def test_microbatch_matches_one_job_per_day(project):
    event_times = {"events": "d"}
    microbatch_sql = "SELECT batch_day, sum(v) AS v FROM {events} GROUP BY batch_day"
    daily_sql = "SELECT :start_date AS batch_day, sum(v) AS v FROM {events}"
    pipeline = project(
        Model("together", microbatch_sql, Microbatch("batch_day"), event_times),
        Model("apart", daily_sql, TimeRange("batch_day", batch_size=1), event_times),
    )
    pipeline.run(at(4))
    assert bag(pipeline.read("together")) == bag(pipeline.read("apart"))


def test_custom_writer_receives_first_write_flag_and_runs_between_hooks(spark, project):
    calls = []

    def write_batch(table, batch, is_first_write):
        calls.append((is_first_write, spark.conf.get("test.phase")))
        table.append(batch)

    hooks = {"before": ["SET test.phase=before"], "after": ["SET test.phase=after"]}
    project(make_copy_model(Custom(write_batch, batch_size=1), **hooks)).run(at(3))
    assert calls == [(True, "before"), (False, "before")]
    assert spark.conf.get("test.phase") == "after"


def test_yielded_spark_and_pandas_dataframes_are_unioned_with_declared_schema(project):
    @model(TimeRange("d"), columns="d DATE, v BIGINT")
    def pieces(events):
        yield events.filter("v = 1")
        yield pd.DataFrame({"v": [2], "d": ["2024-01-01"]})
        yield events.mapInPandas(
            lambda batches: (b.assign(v=-b.v) for b in batches), events.schema
        )

    pipeline = project(pieces)
    pipeline.run(at(2))
    assert bag(pipeline.read("pieces")) == bag((day(1), v) for v in (1, 2, -1))


def test_schema_evolution_follows_on_schema_change_policy(project):
    def run_with_columns(columns, run_day, **options):
        sql = f"SELECT {columns} FROM {{events}}"
        pipeline = project(Model("copy", sql, TimeRange("d", **options))).with_tables(
            {"copy": "kept"}
        )
        pipeline.run(at(run_day))
        return pipeline.read("copy")

    run_with_columns("d, v", 2)
    run_with_columns("d, v, k", 3)
    with pytest.raises(RunError) as exc_info:
        run_with_columns("d, k", 4)
    assert isinstance(exc_info.value.failures["copy"], SchemaError)
    result_df = run_with_columns("d, k", 4, on_schema_change=IGNORE_ALL_CHANGES)
    assert bag(result_df) == bag([(day(1), 1, None), (day(2), 2, 0), (day(3), None, 1)])


def test_view_is_not_materialized_and_reflects_upstream_changes(project):
    pipeline = project(make_copy_model(TimeRange("d")), total.with_kind(View()))
    pipeline.run(at(2))
    pipeline.load("copy", Period(at(2), at(3)))
    assert values(pipeline.read("total"), "v") == [3]
    assert pipeline.warehouse.definition(pipeline.table_names["total"]) is None


def test_sql_models_receive_batch_time_parameters(project):
    sql = "SELECT :start_ds, :end_ts, :end_dt, :execution_tstz, :start_epoch FROM {events}"
    preview_df = Model("times", sql).preview(
        project().sources, Period(at(1), at(2)), execution_time=at(5), limit=1
    )
    inclusive_end = datetime(2024, 1, 1, 23, 59, 59, 999_999)
    assert bag(preview_df) == bag(
        [
            (
                "2024-01-01",
                str(inclusive_end),
                inclusive_end,
                "2024-01-05 00:00:00+00:00",
                1_704_067_200.0,
            )
        ]
    )


def test_preview_applies_smaller_of_query_and_preview_limits(project):
    top_n_model = Model("top", lambda events: events.orderBy(desc("v")).limit(3))
    assert values(top_n_model.preview(project().sources, limit=2), "v") == [9, 10]
    assert values(top_n_model.preview(project().sources), "v") == [8, 9, 10]


def test_preview_computes_unbuilt_inputs_and_reads_materialized_ones(project):
    pipeline = project(make_copy_model(TimeRange("d")), total)
    assert values(pipeline.preview("total", Period(at(2), at(4))), "v") == [5]
    assert not pipeline.table("copy").exists
    pipeline.run(at(2))
    assert values(pipeline.preview("total", Period(at(2), at(4))), "v") == [1]


def test_invalid_dependency_graph_is_rejected_on_construction(project):
    with pytest.raises(ValueError, match="No model or source is named"):
        project(total)
    with pytest.raises(ValueError, match="name of its own"):
        project(make_copy_model(Full(), "events"))
    with pytest.raises(ValueError, match="cycle"):
        project(total, Model("copy", "SELECT * FROM {total}"))
