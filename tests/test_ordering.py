"""Compare chunked window functions with Spark's native window functions."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lag, last, lead, row_number

from tablewright.operators import ordering
from tablewright.session import session_settings
from tests.support import at, bag, get_physical_plan, values


@pytest.fixture
def small_pieces(spark):
    with session_settings(spark, {ordering.CHUNK_ROWS_SETTING: "10"}):
        yield


@pytest.mark.parametrize("keys", [[], ["k"], ["k", "f"]])
def test_chunked_functions_match_native_window_functions(frame, any_key_size, keys):
    rng = random.Random(1)
    df = frame(
        "k STRING, f DOUBLE, t TIMESTAMP_NTZ, id INT, v INT",
        *(
            (
                rng.choice(["hot", "hot", "hot", None, None, "", f"rare{n % 17}"]),
                rng.choice([math.nan, 0.5]),
                rng.choice([None, at(1) + timedelta(microseconds=rng.randrange(50))]),
                n,
                rng.choice([None] * 12 + [n]),
            )
            for n in range(400)
        ),
    )
    window = Window.partitionBy(*keys).orderBy("t", "id")
    function_pairs = {
        "before": (ordering.previous_value("v"), lag("v")),
        "after": (ordering.following("v"), lead("v")),
        "total": (ordering.running_sum("v"), F.sum("v")),
        "number": (ordering.row_number(), row_number()),
        "opening": (ordering.first_value("v"), first("v")),
        "earliest": (ordering.first_known("v"), first("v", ignorenulls=True)),
        "latest": (ordering.forward_fill("v"), last("v", ignorenulls=True)),
    }
    actual_df = ordering.scan(
        df, keys, ["t", "id"], {name: p[0] for name, p in function_pairs.items()}
    )
    expected_df = df.withColumns(
        {name: p[1].over(window) for name, p in function_pairs.items()}
    )
    assert bag(actual_df) == bag(expected_df)


def test_hot_key_is_split_into_balanced_chunks(spark, small_pieces):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS k", "id")
    chunked = ordering.ChunkedOrdering.sampled(df, "k", ["id"])
    chunk_sizes_df = (
        chunked.with_piece(df, "piece", chunked.order).groupBy("k", "piece").count()
    )
    assert max(values(chunk_sizes_df, "count")) < 3_500


def test_row_number_breaks_ties_between_many_duplicate_rows(spark, small_pieces):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id) AS k")
    numbered_df = ordering.scan(df, "k", ["k"], {"n": ordering.row_number()})
    assert values(numbered_df.filter("k = -1"), "n") == list(range(1, 301))
    assert "_tie" in get_physical_plan(numbered_df)


def test_small_groups_use_native_window(spark, small_pieces):
    df = spark.range(900).selectExpr("id div 3 AS k", "id")
    assert "Join" not in get_physical_plan(
        ordering.scan(df, "k", ["id"], {"n": ordering.row_number()})
    )


def test_empty_input_returns_empty_result(frame):
    assert ordering.scan(
        frame("v INT"), [], ["v"], {"p": ordering.previous_value("v")}
    ).isEmpty()
