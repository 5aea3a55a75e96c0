"""Tests for which model changes alter the definition hash and require a new physical table."""

import runpy
import subprocess
import sys
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    transform,
    udf,
    when,
)

from tablewright import Environment, Layout, Model, Project, audits
from tablewright.functions import SqlFunction
from tablewright.plans import Full, Rollout, TimeRange
from tablewright.plans.digests import digest
from tests.support import values

QUERY = "SELECT d, v * :rate AS v, :run AS run, 'a  b' FROM {events}"
BASE_MODEL = Model(
    "m", QUERY, TimeRange("d"), variables={"rate": 2, "run": 1}, labels="run"
)

FUNCTION_SOURCE = """
RATE = 2

def scaled(value):
    return value * RATE

def make(offset):
    def query(events):
        return events.select(scaled(events.v) + offset)
    return query

query = make(1)
"""

OBJECTS_SOURCE = """
import enum, functools, logging, types
from pyspark.sql import Window, functions as F

log = logging.getLogger("pricing")
SETTINGS = types.SimpleNamespace(currency="USD")
RECENT = Window.partitionBy("k").orderBy("d").rowsBetween(-6, 0)

class Tier(enum.Enum):
    GOLD = 10

class Rule:
    FEE = 20

    @staticmethod
    def rounded(value):
        return F.round(value, 30)

class Discount:
    __slots__ = ("percent", "rule")

    def __init__(self, percent, rule):
        self.percent, self.rule = percent, rule

class Pricing(Rule):
    def __init__(self, rate):
        self.rate, self.discount = rate, Discount(40, self)

    @property
    def tax(self):
        return 50

    @functools.cached_property
    def floor(self):
        return 60

    def __call__(self, events):
        log.info(SETTINGS.currency)
        return events.select(F.sum(doubled("v")).over(RECENT) * self.rate + limit() + Tier.GOLD)

@F.udf("long")
def doubled(value):
    return value * 70

@functools.cache
def limit():
    return 80

pricing = Pricing(90)
queries = [pricing, pricing.__call__, lambda events: pricing(events)]
"""


@pytest.mark.parametrize(
    "change",
    [
        {"query": QUERY.replace(" FROM", " -- a note\n /* :unused */ FROM") + "\n"},
        {"variables": {"rate": 2, "run": 7, "unused": 1}},
        {"kind": TimeRange("d", batch_size=3, lookback=2)},
        {"audits": [audits.not_null("v")], "start": "2020-01-01", "grain": "d"},
    ],
)
def test_non_semantic_changes_preserve_definition_hash(change):
    assert replace(BASE_MODEL, **change).definition == BASE_MODEL.definition


@pytest.mark.parametrize(
    "change",
    [
        {"query": QUERY.replace("a  b", "a b")},
        {"variables": {"rate": 2.0, "run": 1}},
        {"labels": ()},
        {"kind": Full()},
        {"kind": TimeRange("d", layout=Layout(cluster_by="v"))},
        {"event_times": {"events": "d"}},
        {"columns": "d DATE"},
        {"functions": [SqlFunction("f", "x INT", "INT", "x")]},
        {"version": 2},
    ],
)
def test_semantic_changes_alter_definition_hash(change):
    assert replace(BASE_MODEL, **change).definition != BASE_MODEL.definition


@pytest.mark.parametrize(
    ("old", "new", "matters"),
    [
        ("(events):", '(events):\n        """Words."""  # and more', False),
        ("RATE = 2", "\n\nUNUSED = 5\nRATE = (2)", False),
        ("+ offset", "- offset", True),
        ("RATE = 2", "RATE = 3", True),
        ("value * RATE", "value / RATE", True),
        ("make(1)", "make(2)", True),
    ],
)
def test_python_query_hash_includes_helpers_and_constants(tmp_path, old, new, matters):
    def hash_source(filename, source):
        (tmp_path / filename).write_text(source)
        return Model("m", runpy.run_path(str(tmp_path / filename))["query"]).definition

    hash_changed = hash_source("one.py", FUNCTION_SOURCE) != hash_source(
        "two.py", FUNCTION_SOURCE.replace(old, new)
    )
    assert hash_changed == matters


@pytest.mark.parametrize(
    ("old", "new", "matters"),
    [
        ("Pricing(90)", "Pricing(90)\npricing.floor", False),
        ("class Rule:", '\n\nclass Rule:\n    """Words."""', False),
        ('"pricing"', '"prices"', False),
        ("USD", "EUR", True),
        ("-6", "-7", True),
        ('"long"', '"double"', True),
        *((str(number), str(number + 1), True) for number in range(10, 100, 10)),
    ],
)
def test_objects_classes_windows_and_udfs_are_hashed_by_content(
    spark, tmp_path, old, new, matters
):
    def hash_queries(filename, source):
        (tmp_path / filename).write_text(source)
        queries = runpy.run_path(str(tmp_path / filename))["queries"]
        return [Model("m", query).definition for query in queries]

    before = hash_queries("one.py", OBJECTS_SOURCE)
    after = hash_queries("two.py", OBJECTS_SOURCE.replace(old, new))
    assert [old_hash != new_hash for old_hash, new_hash in zip(before, after)] == [
        matters
    ] * 3


class ScalingQuery:
    def __init__(self, factor):
        self.factor = factor

    def query(self, events):
        return events.select((events.v * self.factor).alias("v"))


def test_attribute_only_change_in_dev_does_not_affect_prod(warehouse, frame):
    prod_model, dev_model = (
        Model("m", ScalingQuery(factor).query, Full()) for factor in (10, 100)
    )
    project = Project(
        [prod_model], {"events": frame("v INT", (1,))}, warehouse, "2024-01-01"
    )
    prod = Environment(warehouse, "prod")
    dev = Environment(warehouse, "dev")
    project.run("2024-01-02", prod)
    Rollout(project, breaking=[dev_model]).develop(dev, "2024-01-01", "2024-01-03")
    assert (values(prod.read("m"), "v"), values(dev.read("m"), "v")) == ([10], [100])


def test_lambdas_on_same_line_have_distinct_hashes():
    queries = [lambda events: events.v + 1, lambda events: events.v - 1]
    assert len({Model("m", query).definition for query in queries}) == 2


def test_column_digest_depends_on_expression_not_creation_order(spark):
    def make_scaling_udf(factor):
        return udf(lambda value: value * factor, "long")

    def nested_transform(body):
        return transform(
            "a", lambda outer: transform("b", lambda inner: body(outer, inner))
        )

    def build_columns():
        return [
            *(col(name) for name in ("x_1", "x_2")),
            *(
                lit(value)
                for value in ("y_2024", "y_2025", b"a", b"b", 1.5, Decimal("1.5"))
            ),
            count("a") - count_distinct("b"),
            count_distinct("a") - count("b"),
            nested_transform(lambda outer, inner: outer - inner),
            nested_transform(lambda outer, inner: inner - outer),
            *(
                F.abs(make_scaling_udf(2)(make_scaling_udf(factor)("a")))
                for factor in (10, 100)
            ),
        ]

    digests, rebuilt_digests = (list(map(digest, build_columns())) for _ in range(2))
    assert digests == rebuilt_digests and len(set(digests)) == len(digests)


def test_hash_depends_on_dict_value_order_but_not_variable_order():
    def assign_tiers(events, *, rules, floor):
        return events.select(
            coalesce(*(when(events.v > v, k) for k, v in rules.items()))
        )

    def hash_with(**variables):
        return Model("m", assign_tiers, variables=variables).definition

    baseline = hash_with(rules={"gold": 9, "silver": 5}, floor=0)
    assert baseline == hash_with(floor=0, rules={"gold": 9, "silver": 5})
    assert baseline != hash_with(rules={"silver": 5, "gold": 9}, floor=0)


def test_digest_distinguishes_repeated_functions_with_same_name():
    steps = [lambda value: value + 1, lambda value: value * 2]
    assert digest([*steps, steps[0]]) != digest([*steps, steps[1]])


def test_rejects_variable_that_cannot_be_hashed_by_value():
    with pytest.raises(ValueError, match="must be values or labels"):
        assert BASE_MODEL.with_variables(rate=object()).definition


def test_definition_hashes_are_stable_across_processes():
    script = """
from tablewright.jobs import restaurant_models, user_code
print([m.definition for m in (*restaurant_models.MODELS, user_code.name_keys, user_code.tabs)])
"""
    assert (
        len({subprocess.check_output([sys.executable, "-c", script]) for _ in range(2)})
        == 1
    )
