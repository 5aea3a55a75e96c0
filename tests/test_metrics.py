import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tablewright.errors import JoinPathError
from tablewright.operators.metrics import DerivedMetric, Measure, Metrics
from tablewright.operators.references import JoinGraph, KeyedTable
from tests.support import bag

METRIC_DEFINITIONS = [
    Measure("orders", "orders", lambda col: count(col("id"))),
    Measure("items", "lines", lambda col: F.sum(col("quantity"))),
    Measure("gold", "orders", lambda col: count_if(col("customers.tier") == "gold")),
    DerivedMetric("ratio", lambda metric: metric("items") / metric("orders")),
    DerivedMetric("percent", lambda metric: metric("ratio") * 100),
    DerivedMetric("loop", lambda metric: metric("loop")),
]


@pytest.fixture(scope="module")
def tables(frame):
    lines_df = frame(
        "order_id INT, quantity INT, shop INT",
        (1, 2, 1),
        (1, 4, 2),
        (3, 1, 1),
        (9, 7, 1),
    )
    orders_df = frame(
        "id INT, buyer INT, shop INT", (1, 10, 1), (2, 10, 2), (3, None, 1)
    )
    customers_df = frame("id INT, tier STRING, land INT", (10, "gold", 5))
    return JoinGraph(
        {
            "lines": KeyedTable(lines_df, references={"order": "order_id"}),
            "refunds": KeyedTable(lines_df, references={"order": "order_id"}),
            "orders": KeyedTable(orders_df, {"order": "id"}, {"customer": "buyer"}),
            "customers": KeyedTable(
                customers_df, {"customer": "id"}, {"country": "land"}
            ),
            "countries": KeyedTable(frame("id INT", (5,)), {"country": "id"}),
        }
    )


def test_join_paths_follow_logical_key_names(tables):
    assert [link.key for link in tables.path("lines", "customers")] == [
        "order",
        "customer",
    ]


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ("lines", "refunds"),
        ("orders", "lines"),
        ("lines", "lines"),
        ("lines", "countries"),
    ],
    ids=["many to many", "one to many", "loop", "too far"],
)
def test_rejects_unsafe_join_paths(tables, source, target):
    with pytest.raises(JoinPathError):
        tables.path(source, target)


def test_totals_are_not_inflated_by_join_fanout(tables):
    totals_df = Metrics(tables, METRIC_DEFINITIONS).query(["orders", "items", "gold"])
    assert bag(totals_df) == bag([(3, 14, 2)])


def test_null_dimension_forms_one_group_across_fact_tables(tables):
    by_tier_df = Metrics(tables, METRIC_DEFINITIONS).query(
        ["orders", "percent"], by="tier"
    )
    assert bag(by_tier_df) == bag([("gold", 2, 300.0), (None, 1, 800.0)])


def test_each_fact_table_is_filtered_and_grouped_by_its_own_column(tables):
    result_df = Metrics(tables, METRIC_DEFINITIONS).query(
        ["orders", "items"],
        by={"twice": lambda col: col("shop") * 2},
        where=lambda col: col("shop") == 2,
    )
    assert bag(result_df) == bag([(4, 1, 4)])


def test_invalid_queries_raise_descriptive_errors(tables):
    metrics = Metrics(tables, METRIC_DEFINITIONS)
    with pytest.raises(ValueError, match="loop -> loop"):
        metrics.query("loop")
    with pytest.raises(KeyError, match="Unknown metric"):
        metrics.query("profit")
    with pytest.raises(JoinPathError, match="quantity"):
        metrics.query("orders", by="quantity")
