"""Tests for table integrity safeguards: pre-write audits and rejection of unsafe loads."""

from dataclasses import replace

import pytest

from tablewright import Layout, Model, Period, Project, audits
from tablewright.errors import AuditError, RunError
from tablewright.operators.history import ScdByColumn
from tablewright.operators.maintenance import Merge, WhenMatched, adding
from tablewright.plans import (
    Append,
    Custom,
    Full,
    History,
    Partitions,
    TimeRange,
    UniqueKey,
)
from tests.support import at, bag, with_in_place_change, list_data_files, day

KINDS = {
    "full": Full(),
    "time_range": TimeRange("d"),
    "append": Append(),
    "unique_key": UniqueKey(Merge("k")),
    "partitions": Partitions(layout=Layout(partition_by="k")),
    "history": History(ScdByColumn("k")),
    "custom": Custom(lambda table, batch, is_first_write: table.append(batch)),
}
ADDING = Merge("k", [WhenMatched(update=adding("v"))])


@pytest.fixture
def project(frame, warehouse):
    """Return a project factory whose events duplicate v = 7 across days but not within a day."""
    events = frame(
        "d DATE, k INT, v INT", (day(1), 1, 7), (day(1), 2, 8), (day(2), 2, 7)
    )
    return lambda *models: Project(models, {"events": events}, warehouse, start=day(1))


def make_copy_model(kind, columns="*", **options):
    return Model(
        "copy", f"SELECT {columns} FROM {{events}}", kind, {"events": "d"}, **options
    )


def capture_table_state(table):
    return table.schema, bag(table.read()), list_data_files(table), table.progress.done


@pytest.mark.parametrize("kind", KINDS)
def test_blocking_audit_checks_post_load_state_without_modifying_table(project, kind):
    blocking_audits = [
        audits.unique_values("v"),
        audits.forall("d < DATE '2024-01-02'"),
    ]
    pipeline = project(make_copy_model(KINDS[kind], audits=blocking_audits))
    pipeline.run(at(2))
    before = capture_table_state(pipeline.table("copy"))
    with pytest.raises(RunError) as exc_info:
        pipeline.run(at(3))
    blocking_results = exc_info.value.failures["copy"].results
    assert capture_table_state(pipeline.table("copy")) == before

    non_blocking_audits = [audit.non_blocking() for audit in blocking_audits]
    (load,) = project(make_copy_model(KINDS[kind], audits=non_blocking_audits)).run(
        at(3)
    )
    assert (blocking_results.row_count, blocking_results.violations) == (
        load.audits.row_count,
        load.audits.violations,
    )
    assert blocking_results.violations["unique_values"] == (kind != "time_range")


@pytest.mark.parametrize(
    ("kind", "columns"),
    [("full", "d, k, string(NULL) v"), ("append", "d, k, int(NULL) v, 1 added")],
)
def test_failed_blocking_audit_does_not_migrate_table(project, kind, columns):
    pipeline = project(make_copy_model(KINDS[kind]))
    pipeline.run(at(2))
    before = capture_table_state(pipeline.table("copy"))
    audited_model = make_copy_model(KINDS[kind], columns, audits=[audits.not_null("v")])
    updated_pipeline = with_in_place_change(pipeline, audited_model)
    with pytest.raises(AuditError):
        updated_pipeline.load("copy", Period(at(2), at(3)))
    assert capture_table_state(pipeline.table("copy")) == before


def test_failed_batch_query_does_not_migrate_table(project):
    pipeline = project(make_copy_model(Full()))
    pipeline.run(at(2))
    before = capture_table_state(pipeline.table("copy"))
    failing_model = make_copy_model(Full(), "d, k, string(raise_error('on purpose')) v")
    with pytest.raises(RunError, match="on purpose"):
        with_in_place_change(pipeline, failing_model).run(at(3))
    assert capture_table_state(pipeline.table("copy")) == before


def test_blocking_audit_can_reference_scd_validity_columns(project):
    pipeline = project(
        make_copy_model(KINDS["history"], audits=[audits.not_null("valid_from")])
    )
    assert [
        load.audits.row_count for load in pipeline.run(at(2)) + pipeline.run(at(3))
    ] == [2, 3]


def test_load_starting_at_noon_reprocesses_full_day(frame, warehouse):
    visits = frame("t TIMESTAMP_NTZ", (at(1, 6),), (at(1, 18),))
    query = "SELECT date(t) AS d, count(*) AS n FROM {visits} GROUP BY ALL"
    daily_model = Model("daily", query, TimeRange("d"), {"visits": "t"})
    pipeline = Project([daily_model], {"visits": visits}, warehouse, day(1))
    pipeline.run(at(2))
    pipeline.load("daily", Period(at(1, 12), at(2)))
    assert bag(pipeline.read("daily")) == bag([(day(1), 2)])
    pipeline.load("daily", Period(at(1), at(2, 12)))
    assert pipeline.missing("daily", at(3)) == [Period(at(2), at(3))]


@pytest.mark.parametrize("option", [{"lookback": 1}, {"allow_partials": True}])
def test_additive_merge_rejects_options_that_reprocess_intervals(option):
    with pytest.raises(ValueError, match="twice"):
        UniqueKey(ADDING, **option)
    UniqueKey(
        Merge("k", [WhenMatched(update={"v": "greatest(source.v, target.v)"})]),
        **option,
        idempotent=True,
    )


def test_additive_merge_rejects_reloading_completed_day(project):
    pipeline = project(make_copy_model(UniqueKey(ADDING)))
    pipeline.run(at(2))
    with pytest.raises(ValueError, match="twice"):
        pipeline.load("copy", Period(at(1), at(3)))


def test_materialized_models_are_audited_without_reloading(project):
    foreign_key_audit = audits.foreign_key("keys", "k").non_blocking()
    keys_model = Model("keys", "SELECT 1 AS k", Full(), audits=[audits.not_null("k")])
    pipeline = project(
        make_copy_model(TimeRange("d"), audits=[foreign_key_audit]), keys_model
    )
    pipeline.run(at(3))
    before = capture_table_state(pipeline.table("copy"))
    broken_pipeline = with_in_place_change(
        pipeline, replace(keys_model, query="SELECT raise_error('not to be run') AS k")
    )
    report = broken_pipeline.audit(Period.of(day(2), day(2)))
    counts = {name: (r.row_count, r.violations) for name, r in report.results.items()}
    assert counts == {"copy": (1, {"foreign_key": 1}), "keys": (1, {"not_null": 0})}
    assert not report.passed and broken_pipeline.audit(only="keys").passed
    assert capture_table_state(pipeline.table("copy")) == before
