"""Test that managed streaming models match the equivalent batch queries over all files."""

from datetime import timedelta
from pathlib import Path

import pytest

from tablewright import Environment, Model, Period, Project, audits, model
from tablewright.errors import RunError
from tablewright.plans import Managed, Refreshed, Rollout
from tablewright.sources.files import Files
from tablewright.streaming import TableSink, join_streams
from tests.support import at, bag, day, values

EVENTS_SCHEMA = "k INT, v INT"


@pytest.fixture
def project(warehouse, tmp_path):
    events = Files(str(tmp_path / "landing"), schema=EVENTS_SCHEMA)
    return lambda *models: Project(models, {"events": events}, warehouse, day(1))


def test_aggregates_update_incrementally_and_read_each_file_once(project, land):
    query = "SELECT k, max(v) AS v, count(*) AS n FROM {events} GROUP BY k"
    total_model = Model("total", "SELECT sum(n) AS n FROM {most}", Refreshed())
    live_project = project(
        Model("most", query, Managed("events", key="k")), total_model
    )
    (first_file,) = Path(land(EVENTS_SCHEMA, (1, 5), (2, 1), (None, 7))).glob("part-*")
    assert (len(live_project.run(at(2))), live_project.run(at(3))) == (2, [])

    # Deliberately corrupt the first file so that any attempt to reread it fails.
    first_file.write_bytes(b"unreadable")
    land(EVENTS_SCHEMA, (1, 3), (None, 9), (3, None))
    live_project.run(at(3))
    assert bag(live_project.read("most")) == bag(
        [(1, 5, 2), (2, 1, 1), (3, None, 1), (None, 9, 2)]
    )
    assert values(live_project.read("total"), "n") == [6]

    first_file.unlink()
    live_project.restate("most", Period(at(1), at(2)))
    live_project.run(at(3))
    assert bag(live_project.read("most")) == bag(
        [(1, 3, 1), (3, None, 1), (None, 9, 1)]
    )
    assert values(live_project.read("total"), "n") == [3]


def test_retry_adds_no_duplicates_and_breaking_change_rebuilds(
    project, warehouse, land, monkeypatch
):
    def make_scaled_model(factor):
        return Model(
            "scaled", f"SELECT v * {factor} AS v FROM {{events}}", Managed("events")
        )

    def receive_then_fail(*args):
        original_receive(*args)
        raise OSError("made to stop")

    live_project = project(make_scaled_model(1))
    prod = Environment(warehouse, "prod")
    original_receive = TableSink.receive
    land(EVENTS_SCHEMA, (1, 1))
    live_project.run(at(2), prod)
    land(EVENTS_SCHEMA, (1, 2))
    with monkeypatch.context() as patch, pytest.raises(RunError, match="made to stop"):
        patch.setattr(TableSink, "receive", receive_then_fail)
        live_project.run(at(2))
    live_project.run(at(2))
    assert values(prod.read("scaled"), "v") == [1, 2]
    Rollout(live_project, breaking=[make_scaled_model(10)]).promote(prod, at(2))
    assert values(prod.read("scaled"), "v") == [10, 20]


def test_sums_accumulate_over_stream_stream_join(warehouse, land, tmp_path):
    @model(Managed(["orders", "lines"], key="waiter", adds_up=True))
    def served(orders, lines):
        joined_df = join_streams(
            orders, lines, "id", times=("t", "u"), within=timedelta(days=1)
        )
        return joined_df.select("waiter", "quantity")

    schemas = {
        "orders": "id INT, t DATE, waiter INT",
        "lines": "id INT, u DATE, quantity INT",
    }
    sources = {
        name: Files(str(tmp_path / name), schema=schema)
        for name, schema in schemas.items()
    }
    live_project = Project([served], sources, warehouse, day(1))
    for order, line in (
        ((1, day(1), 7), (2, day(1), 10)),
        ((2, day(2), 7), (1, day(2), 5)),
    ):
        land(schemas["orders"], order, folder="orders")
        land(schemas["lines"], line, folder="lines")
        live_project.run(at(3))
    assert bag(live_project.read("served")) == bag([(7, 15)])


def test_failed_audit_blocks_downstream_models(project, land):
    audited_model = Model(
        "checked", "FROM {events}", Managed("events"), audits=[audits.not_null("k")]
    )
    land(EVENTS_SCHEMA, (None, 1))
    with pytest.raises(RunError, match="Blocking audits failed") as exc_info:
        project(audited_model, Model("copy", "FROM {checked}", Refreshed())).run(at(2))
    assert exc_info.value.held_back == ["copy"]
