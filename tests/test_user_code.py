"""Test models that use Python UDFs, chunked Python processing and recursive SQL."""

import re
import unicodedata
from dataclasses import replace
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from tablewright import Environment, Model, Project
from tablewright.errors import RecursionLimitError, RunError
from tablewright.functions import PythonFunction, PythonTableFunction
from tablewright.jobs import user_code
from tablewright.jobs.datasets import SCHEMAS, read_table
from tablewright.operators.fitting import aggregate_groups, transform_chunks
from tablewright.plans import Full, Recursion, View
from tablewright.session import session_settings
from tests.support import at, bag, day, get_physical_plan, values


def test_udf_preserves_nulls_and_64_bit_integers(frame):
    numbers = [2**63 - 1, None, -(2**63), 2**53 + 1]
    functions = [
        PythonFunction("same", "x BIGINT", "BIGINT", lambda x: x),
        PythonFunction(
            "spelled", "x BIGINT, y DOUBLE", "STRING", lambda x, y: f"{x} {y}"
        ),
    ]
    model = Model("m", "SELECT same(x), spelled(x, 1) FROM {t}", functions=functions)
    result = model.preview({"t": frame("x BIGINT", *zip(numbers)).coalesce(1)})
    assert bag(result) == bag((x, f"{x} 1.0") for x in numbers)
    assert "ArrowEvalPython" in get_physical_plan(
        result
    ) and "BatchEvalPython" not in get_physical_plan(result)


def test_udf_result_is_never_truncated_to_return_type(frame):
    half = PythonFunction("half", "x INT", "INT", lambda x: x / 2)
    model = Model("m", "SELECT half(x) AS v FROM {t}", functions=[half])
    assert values(model.preview({"t": frame("x INT", (4,))}), "v") == [2]
    with pytest.raises(PythonException, match="does not fit"):
        model.preview({"t": frame("x INT", (3,))}).collect()
    with pytest.raises(ValueError, match="needs a parameter"):
        PythonFunction("one", "", "INT", lambda: 1)


def test_table_function_yields_any_number_of_rows_without_shuffle(frame):
    def countdown(start, count):
        for step in range(count or 0):
            yield start and start - step, step

    def preview_model(*rows):
        return model.preview(
            {"t": frame("a BIGINT, n INT", *rows).coalesce(2)}, limit=None
        )

    function = PythonTableFunction(
        "countdown", "a BIGINT, n INT", "v BIGINT, step INT", countdown
    )
    model = Model(
        "m",
        "SELECT * FROM countdown(TABLE(SELECT a, n FROM {t}))",
        functions=[function],
    )
    rows = [(2**63 - 1, 25_000), (None, 2), (5, 0), (5, None), (7, 1), (7, 1)]
    result = preview_model(*rows)
    assert bag(result) == bag(
        output_row for row in rows for output_row in countdown(*row)
    )
    assert not re.search("Exchange|BatchEvalPython", get_physical_plan(result))
    assert preview_model().isEmpty() and preview_model((5, 0)).isEmpty()


def test_json_members_finds_nested_paths_and_reports_malformed_json():
    def extract_members(payload):
        return sorted(row[2:] for row in user_code.json_members.body("t", "r", payload))

    assert extract_members('{"a": [1, {"b": null}, true]}') == [
        ("$", "object"),
        ("$.a", "array"),
        ("$.a[*]", "boolean"),
        ("$.a[*]", "number"),
        ("$.a[*]", "object"),
        ("$.a[*].b", "null"),
    ]
    assert extract_members('{"a": ') == extract_members("") == [
        ("$", "malformed")
    ] and not extract_members(None)


def test_udfs_with_same_name_are_scoped_per_model(warehouse):
    def make_model(name, factor, kind):
        function = PythonFunction("f", "x INT", "INT", lambda x: x * factor)
        return Model(name, "SELECT f(1) AS v", kind, functions=[function])

    models = [
        make_model("a", 2, Full()),
        make_model("b", 3, Full()),
        make_model("c", 4, View()),
    ]
    project = Project(models, {}, warehouse, day(1))
    project.run(at(2))
    assert [values(project.read(name), "v") for name in "abc"] == [[2], [3], [4]]
    with pytest.raises(ValueError, match=r"\['c'\] must be SQL alone"):
        project.publish(Environment(warehouse, "prod"))


def test_name_keys_match_reference_implementation(spark, frame, odd_data_dir):
    def fnv1a_hash(text, state):
        if text is None or state is None:
            return None
        for byte in text.encode():
            state = (state ^ byte) * 1099511628211 % 2**64
        return (state + 2**63) % 2**64 - 2**63

    def make_expected_row(customer_id, customer_no, zip_code, name):
        decomposed = (c for c in unicodedata.normalize("NFKD", name or ""))
        normalized = "".join(
            c for c in decomposed if unicodedata.category(c) != "Mn"
        ).casefold()
        key = " ".join(re.findall("[^ \t\r\n]+", normalized)) or None
        name_hash = fnv1a_hash(key, 14695981039346656037)
        return customer_id, customer_no, key, name_hash, fnv1a_hash(zip_code, name_hash)

    # These names are synthetic test data.
    names = ["Zoë  Straße\n", "ZOË\tSTRASSE", "́ ", "a"]
    schema = "id STRING, customer_no BIGINT, zip STRING, full_name STRING"
    extra_df = frame(schema, *(("extra", None, "", name) for name in names))
    customers_df = read_table(spark, odd_data_dir, "customer_details").select(
        extra_df.columns
    )
    customers_df = customers_df.union(extra_df)
    actual = bag(
        user_code.name_keys.preview({"customer_details": customers_df}, limit=None)
    )
    assert actual == bag(make_expected_row(*row) for row in customers_df.collect())
    assert actual[make_expected_row("extra", None, "", "zoe strasse")] == 2
    assert fnv1a_hash("a", 14695981039346656037) % 2**64 == 0xAF63DC4C8601EC8C


@pytest.mark.parametrize("piece_rows", [1, 7, 10_000])
def test_transform_chunks_preserves_state_for_any_chunk_size(spark, piece_rows):
    def assign_row_numbers(chunks):
        counts = {}
        for chunk in chunks:
            for key, value in zip(chunk.k, chunk.id):
                counts[key] = counts.get(key, 0) + 1
                yield pd.DataFrame(
                    {"id": [value], "place": counts[key], "held": len(chunk)}
                )

    df = spark.range(90).selectExpr(
        "if(id < 70, NULL, id % 2) AS k", f"{2**60} - id AS id"
    )
    schema = "id BIGINT, place INT, held INT, absent DATE"
    result = transform_chunks(
        df, assign_row_numbers, schema, key="k", order_by="id", piece_rows=piece_rows
    )
    actual = result.collect()
    expected = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY k ORDER BY id)", "NULL"
    )
    assert bag((row.id, row.place, row.absent) for row in actual) == bag(expected)
    assert max(row.held for row in actual) <= piece_rows


def test_transform_chunks_without_key_does_not_shuffle(spark):
    result = transform_chunks(
        spark.range(5), lambda chunks: (c * 2 for c in chunks), "id INT"
    )
    assert bag(result) == bag(
        zip(range(0, 10, 2))
    ) and "Exchange" not in get_physical_plan(result)


def test_aggregate_groups_preaggregates_bounded_chunks_before_shuffle(spark):
    def aggregate(df):
        return aggregate_groups(
            df,
            ["j", "k"],
            summarize=lambda chunk: (sum(chunk["id"].to_pylist()), len(chunk)),
            merge=lambda left, right: (left[0] + right[0], max(left[1], right[1])),
            finish=lambda state: (str(state[0]), state[1]),
            returns="total STRING, held INT",
        )

    key_exprs = ["if(id % 9 = 0, 1, NULL) AS j", "if(id % 9 = 1, 1, NULL) AS k"]
    df = spark.range(2**62, 2**62 + 3_000, numPartitions=6).selectExpr(*key_exprs, "id")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = aggregate(df).collect()
    expected = df.groupBy("j", "k").agg(expr("string(sum(id::DECIMAL(25, 0)))"))
    assert (
        bag(row[:3] for row in actual) == bag(expected)
        and max(r.held for r in actual) == 100
    )
    plan = get_physical_plan(aggregate(df))
    assert plan.count("Exchange") == 1 and plan.rindex("MapInArrow") > plan.index(
        "Exchange"
    )
    assert aggregate(df.limit(0)).isEmpty()


def test_tab_is_billed_at_limit_and_negative_balance_carries_forward(frame):
    amounts = ["-10", "509.99", "0.01", "700", "0"]
    purchases = [
        (f"t{n}", "p", "c", Decimal(amount), at(1), None, None, at(1))
        for n, amount in enumerate(amounts)
    ]
    model = user_code.tabs.with_variables(piece_rows=2)
    result = model.preview({"purchases": frame(SCHEMAS["purchases"], *purchases * 2)})
    expected = [
        (1, 0, -10),
        (2, 0, Decimal("499.99")),
        (3, 500, 0),
        (4, 700, 0),
        (5, 0, 0),
    ]
    assert bag(result.select("entry_no", "billed", "balance")) == bag(expected)


@pytest.fixture
def lineage(frame, warehouse):
    """Return a project factory over a three-edge chain, a cycle with a tail, and a self-loop."""
    parents_by_model = {
        "a": None,
        "b": [None, "gone", "a", "c"],
        "c": ["b"],
        "d": ["c"],
    }
    parents_by_model |= {"x": ["y"], "y": ["x"], "z": ["x"], "o": ["o", "a"]}
    schema = "model_name STRING, kind_name STRING, parents ARRAY<STRING>"
    catalog_df = frame(
        schema,
        *((name, name.upper(), parents) for name, parents in parents_by_model.items()),
    )

    def make_project(limits):
        model = replace(user_code.origins, recursion=limits)
        return Project([model], {"catalog": catalog_df}, warehouse, day(1))

    return make_project


def test_recursive_model_fails_at_limit_and_completes_with_higher_limit(lineage):
    for limit in ({"max_depth": 2}, {"max_rows": 10}):
        with pytest.raises(RunError, match=next(iter(limit))) as exc_info:
            lineage(Recursion(**limit)).run(at(2))
        assert isinstance(exc_info.value.failures["origins"], RecursionLimitError)
    project = lineage(Recursion(max_depth=5))
    assert project.read("origins").isEmpty()
    project.run(at(2))
    assert bag(
        project.read("origins").select("path", "root_kind", "ends_in_cycle")
    ) == bag(
        [(path, "A", False) for path in ("a", "b < a", "c < b < a", "d < c < b < a")]
        + [
            ("x < y", "Y", True),
            ("y < x", "X", True),
            ("z < x < y", "Y", True),
            ("o", "O", True),
        ]
    )


def test_recursive_model_never_uses_broadcast_joins(spark, lineage):
    # With these settings Spark would choose a broadcast join, and any broadcast fails.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.maxBroadcastTableSize": "1",
    }
    project = lineage(user_code.origins.recursion)
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        project.run(at(2))
        assert {name: spark.conf.get(name) for name in settings} == settings
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert values(project.read("origins"), "depth") == [0, 0, 1, 1, 1, 2, 2, 3]
