"""Test the model lifecycle: date ranges, readiness, views, and promotion from dev to prod."""

from dataclasses import replace
from datetime import date

import pytest

from tablewright import Environment, Model, Period, Project
from tablewright.functions.user import SqlFunction
from tablewright.operators.maintenance import Merge
from tablewright.plans import (
    Microbatch,
    Rollout,
    TimeRange,
    UniqueKey,
    View,
    diff_environments,
)
from tests.support import at, bag, list_data_files, day, values

SCHEMA = "d DATE, k INT, v INT"


@pytest.fixture
def project(frame, warehouse):
    """Return a factory for projects sharing a warehouse, with one event per day for days 1 to 6."""
    events_df = frame(SCHEMA, *((day(n), n % 2, n) for n in range(1, 7)))
    return lambda *models: Project(
        models, {"events": events_df}, warehouse, start=day(1)
    )


def daily(name, source="events", columns="*", **options):
    query = f"SELECT {columns} FROM {{{source}}}"
    return Model(name, query, TimeRange("d"), {source: "d"}, **options)


def loaded(loads):
    return sorted(
        (load.model, load.period.start.day, load.period.end.day) for load in loads
    )


def test_models_respect_date_bounds_and_inherit_upstream_start(project):
    pipeline = project(
        daily("old", start=day(2), end=day(3)),
        daily("new", start=day(5)),
        daily("child", "old"),
    )
    assert loaded(pipeline.run(at(5))) == [("child", 2, 5), ("old", 2, 4)]
    assert loaded(pipeline.run(at(7))) == [("child", 5, 7), ("new", 5, 7)]
    assert values(pipeline.read("child"), "v") == [2, 3]


@pytest.mark.parametrize(
    "test",
    [
        {"is_ready": lambda unit: unit.start != at(3)},
        {
            "signals": [
                lambda units, run: True,
                lambda units, run: units[:2] + units[3:],
            ]
        },
    ],
)
def test_late_day_does_not_block_ready_days_without_batch_size(project, test):
    pipeline = project(daily("gated", **test), daily("child", "gated"))
    assert loaded(pipeline.run(at(6))) == [
        (m, *p) for m in ("child", "gated") for p in ((1, 3), (4, 6))
    ]
    assert pipeline.missing("child", at(6)) == [Period(at(3), at(4))]
    assert not pipeline.with_models(
        daily("gated", signals=[lambda units, run: False])
    ).run(at(6))


@pytest.mark.parametrize("batch_size", [None, 3])
def test_microbatch_does_not_join_across_days(project, batch_size):
    query = "SELECT a.unit, count(*) AS n FROM {events} a JOIN {events} b USING (k) GROUP BY a.unit"
    pipeline = project(
        Model(
            "pairs", query, Microbatch("unit", batch_size=batch_size), {"events": "d"}
        )
    )
    pipeline.run(at(4))
    assert values(pipeline.read("pairs"), "n") == [1, 1, 1]


def test_reading_embedded_model_applies_no_time_filter(project, frame):
    events_df = frame(SCHEMA, (date(1960, 1, 1), 0, 1), (None, 0, 2))
    assert values(
        project(daily("m").embedded()).with_sources(events=events_df).read("m"), "v"
    ) == [1, 2]


def test_published_view_retains_source_variables_columns_and_functions(
    project, frame, warehouse
):
    source = warehouse.table("raw")
    source.replace(frame(SCHEMA, (day(1), 0, 1), (day(2), 0, 2)))
    recent_model = Model(
        "recent",
        "SELECT * FROM {events} WHERE d >= :since",
        variables={"since": day(2)},
    )
    view = Model(
        "shown",
        "SELECT ':note' || :note AS note, tripled(v)::INT AS v FROM {recent} -- not :this",
        View(),
        variables={"note": "it's {a}\\"},
        columns="v BIGINT, note STRING, absent DATE",
        functions=[SqlFunction("tripled", "x INT", "INT", "3 * x")],
    )
    prod = Environment(warehouse, "prod")
    project(recent_model, view).with_sources(events=source).run(at(2), publish_to=prod)
    source.append(frame(SCHEMA, (day(3), 0, 3)))
    assert prod.read("shown").dtypes == [
        ("v", "bigint"),
        ("note", "string"),
        ("absent", "date"),
    ]
    assert bag(prod.read("shown")) == bag((v, ":noteit's {a}\\", None) for v in (6, 9))


def test_view_over_dataframe_source_can_be_read_but_not_published(project, warehouse):
    view = Model(
        "large",
        "SELECT * FROM {events} WHERE v > :least",
        View(),
        variables={"least": 4},
    )
    pipeline = project(view, daily("child", "large"))
    pipeline.run(at(6))
    assert (
        values(pipeline.read("large"), "v"),
        values(pipeline.read("child"), "v"),
    ) == ([5, 6], [5])
    with pytest.raises(ValueError, match="To be published"):
        pipeline.publish(Environment(warehouse, "prod"))


def test_rollout_rebuilds_affected_models_without_modifying_prod_tables(
    project, warehouse
):
    keyed_model = replace(daily("keyed", "a"), kind=UniqueKey(Merge("k"), batch_size=2))
    live_project = project(
        daily("a", grain="d"), daily("b", grain="d"), keyed_model, daily("shared", "b")
    )
    prod = Environment(warehouse, "prod")
    dev = Environment(warehouse, "dev")
    live_project.run(at(5), publish_to=prod)
    files_before = {
        name: list_data_files(live_project.table(name)) for name in live_project.models
    }
    rollout = Rollout(
        live_project,
        breaking=[daily("a", columns="d, k, -v AS v", grain="d")],
        non_breaking=[daily("b", columns="*, 0 AS added", grain="d")],
    )
    assert loaded(rollout.develop(dev, day(3), at(5))) == [
        (m, 3, 5) for m in ("a", "b", "keyed")
    ]
    assert (values(prod.read("a"), "v"), values(dev.read("a"), "v")) == (
        [1, 2, 3, 4],
        [-4, -3],
    )

    with pytest.raises(ValueError, match="keyed.*without a grain"):
        diff_environments(rollout.project, prod, dev)
    diffs = diff_environments(rollout.project, prod, dev, skip_ungrained=True)
    assert sorted(diffs) == ["a", "b"]
    overview_df = (
        diffs["a"].overview().select("column_name", "mismatches", "s_only_count")
    )
    assert bag(overview_df) == bag([("k", 0, 2), ("v", 2, 2)])

    expected_backfills = [("a", 1, 3), ("b", 1, 3), ("keyed", 1, 3), ("keyed", 3, 5)]
    assert loaded(rollout.promote(prod, at(5))) == expected_backfills
    assert values(prod.read("keyed"), "v") == [-4, -3]
    assert {
        name: list_data_files(live_project.table(name)) for name in live_project.models
    } == files_before


def test_missing_day_blocks_promotion(project, warehouse):
    live_project = project(daily("a"))
    prod = Environment(warehouse, "prod")
    live_project.run(at(3), publish_to=prod)
    gated_model = daily("a", columns="d, v", is_ready=lambda unit: unit.start != at(1))
    rollout = Rollout(live_project, breaking=[gated_model])
    with pytest.raises(ValueError, match="Not promoted"):
        rollout.promote(prod, at(3))
    assert prod.target_of("a") == live_project.table_names["a"]
