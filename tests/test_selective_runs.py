"""Test that runs backfill disjoint gaps in one load and reprocess only changed inputs."""

import os
from datetime import timedelta

import pytest

from tablewright import Model, Period, Project, Table, TimeColumn, Unit
from tablewright.errors import RunError
from tablewright.plans import Refreshed, TimeRange, restate_changed_files
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.files import Files, get_storage_fingerprint
from tests.support import at, bag, list_data_files, day, get_physical_plan, values


def make_hour_period(start_hour, end_hour):
    return Period(
        at(1) + timedelta(hours=start_hour), at(1) + timedelta(hours=end_hour)
    )


@pytest.fixture
def hourly_events(spark):
    return spark.range(80 * 24).selectExpr(
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024') t", "id"
    )


def test_backfills_forty_gaps_with_one_scan_and_one_write(
    hourly_events, warehouse, monkeypatch
):
    source = warehouse.table("events")
    source.replace(hourly_events)
    query = "SELECT *, :run AS run FROM {events} WHERE :run = 1 OR id != 3"
    kind = TimeRange("t", unit=Unit.HOUR)
    model = Model("m", query, kind, {"events": "t"}, variables={"run": 1}, labels="run")
    project = Project([model], {"events": source}, warehouse, day(1))
    end = make_hour_period(0, 80 * 24).end
    project.run(end)
    table = project.table("m")
    gaps = [(48 * n + 3 * (n % 2), 48 * n + 24 - 5 * (n % 3)) for n in range(40)]
    table.progress.withdraw(make_hour_period(*gap) for gap in gaps)
    files_before = list_data_files(table)
    plans = []
    original_rewrite = Table.rewrite

    def spy_rewrite(self, rows, *args):
        plans.append(get_physical_plan(rows))
        original_rewrite(self, rows, *args)

    monkeypatch.setattr(Table, "rewrite", spy_rewrite)
    assert len(project.with_variables(run=2).run(end)) == 40
    assert [plan.count(".events[") for plan in plans] == [1]
    assert len(files_before & list_data_files(table)) == 40
    backfilled_hours = {hour for gap in gaps for hour in range(*gap)}
    expected = [
        (hour, 1 + (hour in backfilled_hours)) for hour in range(80 * 24) if hour != 3
    ]
    assert bag(table.read().select("id", "run")) == bag(expected)
    assert project.run(end) == []


def test_query_using_period_parameters_runs_once_per_range(frame, warehouse):
    events_df = frame("d DATE", *((day(n),) for n in range(1, 6)))
    inner_model = Model("inner", "SELECT d, day(:start_date) AS since FROM {events}")
    outer_model = Model("outer", "SELECT * FROM {inner}", TimeRange("d"))
    project = Project(
        [inner_model, outer_model], {"events": events_df}, warehouse, day(1)
    )
    project.load("outer", Period.of(day(3), day(3)))
    project.run(at(6))
    assert values(project.read("outer"), "since") == [1, 1, 3, 4, 4]


def test_batch_size_limits_gaps_per_load():
    gaps = [
        make_hour_period(0, 1),
        make_hour_period(2, 4),
        make_hour_period(5, 9),
        make_hour_period(10, 11),
    ]
    assert TimeRange("t", unit=Unit.HOUR, batch_size=3).batches(gaps) == [
        gaps[:2],
        [make_hour_period(5, 8)],
        [make_hour_period(8, 9), gaps[3]],
    ]
    assert len(TimeRange("t", unit=Unit.HOUR, depends_on_past=True).batches(gaps)) == 4


def test_hundreds_of_ranges_combine_into_one_filter(hourly_events):
    ranges = [make_hour_period(n, n + 1) for n in range(0, 80 * 24, 3)]
    filtered_df = hourly_events.filter(
        TimeColumn("t").claimed_by(ranges, hourly_events.schema)
    )
    assert values(filtered_df, "id") == list(range(0, 80 * 24, 3))


def test_storage_fingerprint_detects_changes_without_reading_files(spark, tmp_path):
    # The files hold dummy content and are not valid Parquet.
    first_path = tmp_path / "a.parquet"
    second_path = tmp_path / "day=1" / "b.parquet"
    second_path.parent.mkdir()
    fingerprints = [get_storage_fingerprint(spark, str(tmp_path))]
    for path, mtime in (
        (first_path, 2_000),
        (second_path, 1_000),
        (second_path, 1_500),
    ):
        path.write_text("data")
        os.utime(path, (mtime, mtime))
        fingerprints.append(get_storage_fingerprint(spark, str(tmp_path)))
    (tmp_path / "_SUCCESS").write_text("marker")
    assert (
        len(set(fingerprints)) == 4
        and get_storage_fingerprint(spark, str(tmp_path)) == fingerprints[-1]
    )


def test_rebuilds_only_dependents_of_changed_source(frame, warehouse, tmp_path):
    sources = {name: Files(str(tmp_path / name), schema="v INT") for name in ("x", "y")}

    def append_to_source(name, value):
        frame("v INT", (value,)).write.mode("append").parquet(sources[name].path)

    def run_and_get_reasons(project, **options):
        return {load.model: load.reason for load in project.run(at(2), **options)}

    def make_sum_model(name, source):
        return Model(name, f"SELECT sum(v) AS v FROM {{{source}}}", Refreshed())

    models = [
        make_sum_model("a", "x"),
        make_sum_model("b", "y"),
        Model("via", "FROM {a}"),
        make_sum_model("c", "via"),
    ]
    project = Project(models, sources, warehouse, day(1))
    append_to_source("x", 1)
    with pytest.raises(RunError, match="b: .*PATH_NOT_FOUND"):
        run_and_get_reasons(project)
    append_to_source("y", 1)
    assert (run_and_get_reasons(project), project.run(at(9))) == (
        {"b": "never_built"},
        [],
    )

    files_before = list_data_files(project.table("b"))
    append_to_source("x", 2)
    assert run_and_get_reasons(project, only="a") == {"a": "source_changed"}
    assert run_and_get_reasons(Project(models, sources, warehouse, day(1))) == {
        "c": "upstream_due"
    }
    assert (values(project.read("c"), "v"), list_data_files(project.table("b"))) == (
        [3],
        files_before,
    )
    project.restate("b", Period(at(1), at(2)))
    assert (run_and_get_reasons(project), run_and_get_reasons(project)) == (
        {"b": "restated"},
        {},
    )


def test_csv_seed_is_reloaded_only_when_file_changes(warehouse, tmp_path):
    seed_path = tmp_path / "prices.csv"
    model = Model("prices", "SELECT * FROM {seed}", Refreshed())
    project = Project(
        [model], {"seed": CsvFiles(str(seed_path), multiline=True)}, warehouse, day(1)
    )
    for price in (5, 70):
        seed_path.write_text(f'name,price\n"green\ntea",{price}\n')
        assert (len(project.run(at(2))), len(project.run(at(2)))) == (1, 0)
        assert bag(project.read("prices")) == bag([("green\ntea", price)])


def test_changed_files_restate_only_affected_days(
    warehouse, land, tmp_path, monkeypatch
):
    def write_source_file(*days):
        files_before = set(tmp_path.glob("landing é/part-*"))
        land("d DATE, v INT", *((n and day(n), 1) for n in days), folder="landing é")
        (new_file,) = set(tmp_path.glob("landing é/part-*")) - files_before
        return new_file

    def make_daily_sum_model(name, source):
        query = f"SELECT d, sum(v) AS v FROM {{{source}}} GROUP BY d"
        return Model(name, query, TimeRange("d"), {source: "d"})

    def restate_and_run():
        restate_changed_files(project, at(9))
        return [load.period for load in project.run(at(9)) if load.model == "b"]

    old_file = write_source_file(*range(1, 9))
    sources = {"events": Files(str(old_file.parent), schema="d DATE, v INT")}
    project = Project(
        [make_daily_sum_model("a", "events"), make_daily_sum_model("b", "a")],
        sources,
        warehouse,
        day(1),
    )
    assert (restate_and_run(), restate_and_run()) == ([Period(at(1), at(9))], [])

    late_file = write_source_file(2, 5, 6, None, 30)
    affected_periods = [Period(at(2), at(3)), Period(at(5), at(7))]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Project, "restate", lambda *args: 1 / 0)
        restate_changed_files(project, at(9))

    def overwrite_preserving_mtime(content):
        mtime_ns = old_file.stat().st_mtime_ns
        old_file.write_bytes(content)
        os.utime(old_file, ns=(mtime_ns, mtime_ns))

    # Deliberately corrupt the old file so that any attempt to read it fails.
    original_bytes = old_file.read_bytes()
    overwrite_preserving_mtime(bytes(len(original_bytes)))
    assert restate_changed_files(project, at(9)) == {"a": affected_periods}
    overwrite_preserving_mtime(original_bytes)
    assert (
        restate_and_run() == affected_periods
        and values(project.read("b"), "v") == [1] * 5 + [2] * 3
    )
    late_file.unlink()
    assert (
        restate_and_run() == affected_periods
        and values(project.read("b"), "v") == [1] * 8
    )
