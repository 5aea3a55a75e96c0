"""Tests that dev runs and interrupted deployments never expose wrong or mixed-version prod data."""

from dataclasses import replace

import pytest

from tablewright import Environment, Model, Period, Project, Unit, Warehouse
from tablewright.errors import PromotionError, SchemaError
from tablewright.functions import SqlFunction
from tablewright.plans import ForwardOnly, Full, Rollout, TimeRange, View
from tests.support import at, bag, list_data_files, day, values


@pytest.fixture
def project(frame, warehouse):
    """Return a factory for projects sharing one warehouse, with v = 1 on each of days 1 to 6."""
    events = frame("d DATE, v INT", *((day(n), 1) for n in range(1, 7)))
    return lambda *models: Project(models, {"events": events}, warehouse, start=day(1))


@pytest.fixture
def prod(warehouse):
    return Environment(warehouse, "prod")


@pytest.fixture
def dev(warehouse):
    return Environment(warehouse, "dev")


def daily(name, value_expr="v", source="events", **options):
    query = f"SELECT d, {value_expr} AS v FROM {{{source}}}"
    return Model(name, query, TimeRange("d"), {source: "d"}, **options)


def collect_by_day(df, column="v"):
    return [row[column] for row in df.orderBy("d").collect()]


def test_corrected_rollout_does_not_reuse_abandoned_rollout_data(project, prod, dev):
    prod_project = project(daily("a"), daily("b", source="a"))
    prod_project.run(at(5), prod)
    Rollout(prod_project, breaking=[daily("a", "v * 10")]).develop(dev, day(3), at(5))
    corrected = Rollout(prod_project, breaking=[daily("a", "v * 100")])
    corrected.develop(dev, day(4), at(5))
    assert (collect_by_day(prod.read("b")), collect_by_day(dev.read("b"))) == (
        [1] * 4,
        [100],
    )

    assert {load.period for load in corrected.promote(prod, at(5))} == {
        Period(at(1), at(4))
    }
    assert collect_by_day(prod.read("b")) == [100] * 4
    assert Rollout(corrected.project, breaking=[daily("a")]).promote(prod, at(5)) == []
    assert collect_by_day(prod.read("b")) == [1] * 4


def test_days_missing_from_prod_upstream_are_not_treated_as_empty(project, prod, dev):
    prod_project = project(
        daily("a"), Model("via", "FROM {a}"), daily("b", source="via")
    )
    prod_project.run(at(3), prod)
    rollout = Rollout(prod_project, breaking=[daily("b", "v * 10", "via")])
    rollout.develop(dev, day(1), at(5))
    assert (collect_by_day(prod.read("a")), collect_by_day(dev.read("b"))) == (
        [1] * 2,
        [10] * 2,
    )
    rollout.promote(prod, at(5))
    assert (collect_by_day(prod.read("a")), collect_by_day(prod.read("b"))) == (
        [1] * 4,
        [10] * 4,
    )


def test_removed_and_abandoned_models_are_unpublished(project, prod, dev):
    prod_project = project(daily("a"), daily("b", source="a"))
    prod_project.run(at(3), prod)
    with pytest.raises(ValueError, match=r"No model or source is named \['a'\]"):
        Rollout(prod_project, removed="a")
    Rollout(prod_project, breaking=[daily("abandoned")]).develop(dev, day(1), at(3))
    removal = Rollout(prod_project, removed="b")
    removal.develop(dev, day(1), at(3))
    assert (set(prod.targets), set(dev.targets)) == ({"a", "b"}, {"a"})
    removal.promote(prod, at(3))
    assert not prod.shows("b") and removal.promote(prod, at(3)) == []
    assert (
        Rollout(removal.project, breaking=[prod_project.models["b"]]).promote(
            prod, at(3)
        )
        == []
    )
    assert collect_by_day(prod.read("b")) == [1, 1]


def test_promotion_recomputes_days_built_on_partial_history(project, prod, dev):
    running_total = Model(
        "so_far", "SELECT d, sum(v) OVER (ORDER BY d) AS v FROM {a}", TimeRange("d")
    )
    rollout = Rollout(
        project(daily("a"), running_total), breaking=[daily("a", "v * 2")]
    )
    rollout.develop(dev, day(3), at(5))
    assert collect_by_day(dev.read("so_far")) == [2, 4]
    rollout.promote(prod, at(5))
    assert collect_by_day(prod.read("so_far")) == [2, 4, 6, 8]


def test_dev_variables_and_functions_do_not_leak_into_prod(project, prod, dev):
    def make_functions(body):
        return [SqlFunction("scaled", "x BIGINT", "BIGINT", body)]

    top = Model(
        "top",
        "SELECT scaled(sum(v)) AS v FROM {middle}",
        View(),
        functions=make_functions("x"),
    )
    middle = Model("middle", "SELECT v * :m AS v FROM {a}", View(), variables={"m": 1})
    prod_project = project(daily("a", "v * :n", variables={"n": 1}), middle, top)
    prod_project.run(at(2), prod)
    for dev_project, expected in (
        (prod_project.with_variables(m=100), 100),
        (prod_project.with_variables(n=7), 7),
        (prod_project.with_models(replace(top, functions=make_functions("-x"))), -1),
    ):
        dev_project.run(at(2), dev)
        assert (values(prod.read("top"), "v"), values(dev.read("top"), "v")) == (
            [1],
            [expected],
        )


def test_non_breaking_change_permanently_reuses_downstream_tables(project, prod, dev):
    parent = Model("a", "SELECT * FROM {events}", Full())
    child = daily("b", source="a")
    prod_project = project(parent, child)
    new_parent = replace(parent, query="SELECT *, 0 AS w FROM {events}")
    prod_project.run(at(3), prod)
    rollout = Rollout(prod_project, non_breaking=[new_parent])
    rollout.develop(dev, day(2), at(3))
    assert (
        dev.target_of("b")
        == prod.target_of("b")
        != project(new_parent, child).table_names["b"]
    )
    rollout.promote(prod, at(3))
    assert project(new_parent, child).table_names == prod.targets
    assert prod.target_of("b") == prod_project.table_names["b"]


@pytest.mark.parametrize(
    ("step", "shown"), [("prepared a", 1), ("prepared b", 1), ("switched", 5)]
)
def test_interrupted_promotion_is_atomic_and_resumable(
    spark, project, prod, step, shown
):
    def inject_failure(current_step):
        if current_step == step:
            raise OSError("made to stop")

    def read_published_values():
        union_query = f"SELECT v FROM {prod.qualified('a')} UNION SELECT v FROM {prod.qualified('b')}"
        return values(spark.sql(union_query), "v")

    prod_project = project(daily("a"), daily("b", source="a"))
    prod_project.run(at(2), prod)
    rollout = Rollout(prod_project, breaking=[daily("a", "'new' AS added, v * 5L")])
    with pytest.raises(OSError, match="made to stop"):
        rollout.promote(prod, at(2), inject_failure)
    assert read_published_values() == [shown]
    assert prod.targets == (prod_project if shown == 1 else rollout.project).table_names
    with pytest.raises(PromotionError, match="stopped while switching"):
        prod_project.run(at(3))
    assert rollout.promote(prod, at(2)) == []
    assert (read_published_values(), prod.read("a").columns) == (
        [5],
        ["d", "added", "v"],
    )


def test_published_views_are_restored_in_new_catalog_database(
    spark, project, prod, warehouse
):
    doubled = SqlFunction("doubled", "x INT", "INT", "2 * x")
    upstream_view = Model(
        "z", "SELECT doubled(v) AS v FROM {a}", View(), functions=[doubled]
    )
    project(
        daily("a"), upstream_view, Model("y", "SELECT sum(v) v FROM {z}", View())
    ).run(at(3), prod)
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_again")
    assert values(Environment(reopened, "prod").read("y"), "v") == [4]


def test_restatement_invalidates_tables_outside_prod_project(project, prod, dev, frame):
    prod_project = project(daily("a"))
    prod_project.run("2024-02-01", prod)
    monthly_query = (
        "SELECT trunc(d, 'month') AS d, sum(v) AS v FROM {shown} GROUP BY ALL"
    )
    dev_project = prod_project.with_models(
        Model("shown", "SELECT * FROM {a}", View()),
        Model("months", monthly_query, TimeRange("d", unit=Unit.MONTH)),
    )
    other_project = project(daily("a", "-v"), daily("unrelated"))
    dev_project.run("2024-02-01", dev)
    other_project.run(at(4))

    files = list_data_files(dev_project.table("months"))
    second_day = Period(at(2), at(3))
    assert prod_project.restate("a", second_day) == {"a": second_day}
    prod_project.with_sources(events=frame("d DATE, v INT", (day(2), 10))).run(
        "2024-02-01"
    )
    assert dev_project.table("months").progress.withdrawn == [
        Period.of(day(1), day(31))
    ]
    assert [
        other_project.table(name).progress.withdrawn for name in other_project.models
    ] == [[second_day], []]
    assert list_data_files(dev_project.table("months")) == files
    with pytest.raises(PromotionError, match="still due"):
        dev_project.publish(prod)
    dev_project.run("2024-02-01", prod)
    assert values(prod.read("months"), "v") == [15]


def test_forward_only_change_preserves_table_and_earlier_partitions(project, prod, dev):
    child = daily("b", source="a")
    new_parent = daily("a", "7 AS added, v * 2")
    prod_project = project(daily("a"), child)
    prod_project.run(at(5), prod)
    earlier_files = {
        name
        for name in list_data_files(prod_project.table("a"))
        if name < "d=2024-01-04"
    }
    change = ForwardOnly(prod_project, [new_parent], effective_from=day(4))
    change.preview(dev, day(2), at(5))
    assert (collect_by_day(dev.read("b")), prod.read("a").columns) == (
        [2] * 3,
        ["d", "v"],
    )

    change.deploy(prod)
    assert (prod.targets, collect_by_day(prod.read("a"), "added")) == (
        prod_project.table_names,
        [None] * 4,
    )
    with pytest.raises(PromotionError, match="later definitions"):
        prod_project.run(at(6))
    project(new_parent, child).run(at(6))
    assert collect_by_day(prod.read("b")) == [1, 1, 1, 2, 2]
    assert collect_by_day(prod.read("a"), "added") == [None, None, None, 7, 7]
    assert earlier_files < list_data_files(prod_project.table("a"))
    ForwardOnly(prod_project, [new_parent], effective_from=day(4)).deploy(prod)
    assert change.project.run(at(6)) == []


def test_forward_only_change_rejects_dropped_column(project, prod):
    prod_project = project(daily("a"))
    prod_project.run(at(2), prod)
    model_without_v = replace(daily("a"), query="SELECT d, 0 AS other FROM {events}")
    with pytest.raises(SchemaError, match="drop v"):
        ForwardOnly(prod_project, [model_without_v], effective_from=day(1)).deploy(prod)
    assert prod_project.run(at(2)) == [] and bag(prod.read("a")) == bag([(day(1), 1)])
