"""Models with custom code: Python UDFs, UDTFs, aggregates, stateful transforms, recursive CTEs."""

from __future__ import annotations

import json
import math
import operator
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from types import NoneType

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import python_function, python_table_function
from tablewright.jobs.datasets import FIRST_QUARTER, get_latest_deliveries, read_table
from tablewright.operators.fitting import aggregate_groups, transform_chunks
from tablewright.plans import Full, Model, Project, Recursion, model
from tablewright.tables import Warehouse

# 64-bit FNV-1a parameters. The offset basis is stored as a signed integer.
FNV_OFFSET_BASIS = 0xCBF29CE484222325 - 2**64
FNV_PRIME = 0x100000001B3

BILLING_THRESHOLD_CENTS = 500_00

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    NoneType: "null",
}


def _build_and_read_model(definition: Model, **sources: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(
        next(iter(sources.values())).sparkSession, "user-code"
    )
    project = Project([definition], sources, warehouse, FIRST_QUARTER.start)
    project.run(FIRST_QUARTER.end)
    return project.read(definition.name)


@python_function("text STRING", "STRING")
def fold_text(text: str | None) -> str | None:
    """Normalize to NFKD, strip accents, casefold and collapse whitespace; return null if empty."""
    decomposed = unicodedata.normalize("NFKD", text or "")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return re.sub("[ \t\r\n]+", " ", unaccented.casefold()).strip(" ") or None


@python_function("text STRING, state BIGINT", "BIGINT", vectorized=True)
def fnv1a(texts: pa.Array, states: pa.Array) -> pa.Array:
    """Compute the FNV-1a hash of each text's UTF-8 bytes, starting from the given hash state."""
    encoded = texts.fill_null("").cast(pa.binary())
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    lengths = pc.binary_length(encoded).to_numpy()
    ends = np.cumsum(lengths)
    offsets = ends - lengths
    hashes = states.fill_null(0).to_numpy().astype(np.uint64)
    active = np.flatnonzero(offsets < ends)
    while len(active):
        hashes[active] = (hashes[active] ^ data[offsets[active]]) * np.uint64(FNV_PRIME)
        offsets[active] += 1
        active = active[offsets[active] < ends[active]]
    return pc.if_else(
        pc.and_(texts.is_valid(), states.is_valid()), hashes.view(np.int64), None
    )


name_keys = Model(
    "name_keys",
    """
    WITH folded AS (
      SELECT id, customer_no, zip, fold_text(full_name) AS name_key FROM {customer_details}
    ), hashed AS (
      SELECT *, fnv1a(name_key, :basis) AS name_hash FROM folded
    )
    SELECT id, customer_no, name_key, name_hash, fnv1a(zip, name_hash) AS match_hash FROM hashed
    """,
    Full(),
    variables={"basis": FNV_OFFSET_BASIS},
    functions=[fold_text, fnv1a],
)


def python_function_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer match keys and hashes that ignore accents and Unicode form in names."""
    return _build_and_read_model(
        name_keys, customer_details=read_table(spark, data_dir, "customer_details")
    )


@python_table_function(
    "table_name STRING, row_id STRING, payload STRING",
    "table_name STRING, row_id STRING, path STRING, json_type STRING",
)
def json_members(table_name: str, row_id: str, payload: str | None) -> Iterator[tuple]:
    """Yield the path and type of each JSON value at any depth. A null payload yields no rows."""
    try:
        stack = [] if payload is None else [("$", json.loads(payload, parse_int=float))]
    except (ValueError, RecursionError):
        yield table_name, row_id, "$", "malformed"
        return
    while stack:
        path, value = stack.pop()
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        yield table_name, row_id, path.encode(errors="replace").decode(), JSON_TYPES[
            type(value)
        ]
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[*]", element) for element in value)


payload_members = Model(
    "payload_members",
    """
    SELECT table_name, path, json_type, count(*) AS value_count, min(row_id) AS example_row
    FROM json_members(TABLE(SELECT table_name, row_id, payload FROM {loader_rows}))
    GROUP BY ALL
    """,
    Full(),
    functions=[json_members],
)


def payload_members_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the loader's payloads to reveal schema drift."""
    return _build_and_read_model(
        payload_members, loader_rows=read_table(spark, data_dir, "loader_rows")
    )


def keep_tabs(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Track each customer's running balance, billing it in full when it reaches the threshold."""
    current_customer, entry_no, balance = None, 0, 0
    for chunk in pieces:
        entries = []
        for customer, cents in zip(
            chunk.customer_id.to_numpy(), chunk.cents.to_numpy().tolist()
        ):
            if customer != current_customer:
                current_customer = customer
                entry_no = 0
                balance = 0
            entry_no, balance = entry_no + 1, balance + cents
            billed = balance if balance >= BILLING_THRESHOLD_CENTS else 0
            balance -= billed
            entries.append((entry_no, billed, balance))
        yield chunk.join(
            pd.DataFrame(entries, columns=["entry_no", "billed", "balance"])
        )


@model(
    Full(),
    variables={"piece_rows": 10_000},
    labels="piece_rows",
    columns="""transaction_id STRING, customer_id STRING, entry_no BIGINT, billed DECIMAL(20, 2),
        balance DECIMAL(20, 2)""",
)
def tabs(purchases: DataFrame, *, piece_rows: int) -> DataFrame:
    """Return the amount billed and the customer's outstanding balance after each purchase."""
    sort_columns = ["transaction_timestamp", "transaction_id"]
    amounts = get_latest_deliveries(purchases, "transaction_id").selectExpr(
        "customer_id", *sort_columns, "bigint(transaction_amount * 100) AS cents"
    )
    entries = transform_chunks(
        amounts,
        keep_tabs,
        "transaction_id STRING, customer_id STRING, entry_no BIGINT, billed BIGINT, balance BIGINT",
        key="customer_id",
        order_by=sort_columns,
        piece_rows=piece_rows,
    )
    decimal_amounts = (f"{name} * 0.01 AS {name}" for name in ("billed", "balance"))
    return entries.selectExpr(
        "transaction_id", "customer_id", "entry_no", *decimal_amounts
    )


def running_tab_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running balance with a stateful, chunked Python transform."""
    return _build_and_read_model(
        tabs, purchases=read_table(spark, data_dir, "purchases")
    )


def describe_amounts(counts: Counter[int]) -> tuple[int, int, int, float]:
    """Return the count, lower median, smallest mode and entropy in bits of the amounts."""
    amounts, total = sorted(counts), counts.total()
    median = amounts[bisect_left(list(accumulate(map(counts.get, amounts))), total / 2)]
    entropy = sum(count * math.log2(total / count) for count in counts.values()) / total
    return total, median, max(amounts, key=counts.get), entropy


@model(
    Full(),
    columns="""product_id STRING, purchase_count BIGINT, median_amount DECIMAL(10, 2),
        usual_amount DECIMAL(10, 2), entropy_bits DOUBLE""",
)
def price_profiles(purchases: DataFrame) -> DataFrame:
    """Return the count, median, mode and entropy of purchase amounts per product."""
    amounts = purchases.selectExpr(
        "product_id", "bigint(transaction_amount * 100) AS cents"
    )
    profiles = aggregate_groups(
        amounts,
        "product_id",
        summarize=lambda batch: Counter(batch["cents"].to_pylist()),
        merge=operator.iadd,
        finish=describe_amounts,
        returns="purchase_count BIGINT, median BIGINT, usual BIGINT, entropy_bits DOUBLE",
    )
    return profiles.selectExpr(
        "*", "median * 0.01 median_amount", "usual * 0.01 usual_amount"
    )


def price_profile_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per product in Python, merging partial aggregates across tasks."""
    return _build_and_read_model(
        price_profiles, purchases=read_table(spark, data_dir, "purchases")
    )


origins = Model(
    "origins",
    """
    WITH RECURSIVE main_parents AS (
      SELECT child, min_by(parent, place) AS parent
      FROM (SELECT model_name AS child, posexplode(parents) AS (place, parent) FROM {catalog})
      WHERE parent IN (SELECT model_name FROM {catalog})
      GROUP BY child
    ), links AS (
      SELECT model_name AS name, kind_name AS kind, parent
      FROM {catalog} LEFT JOIN main_parents ON child = model_name
    ), chains AS (
      SELECT array(name) AS names, kind, parent FROM links
      UNION ALL
      SELECT array_append(names, name), links.kind, links.parent
      FROM chains JOIN links ON name = chains.parent
      WHERE NOT array_contains(names, chains.parent)
    )
    SELECT names[0] AS model_name, element_at(names, -1) AS root_model, kind AS root_kind,
           size(names) - 1 AS depth, array_join(names, ' < ') AS path,
           parent IS NOT NULL AS ends_in_cycle
    FROM chains
    WHERE parent IS NULL OR array_contains(names, parent)
    """,
    Full(),
    # The query detects cycles, so it always terminates and needs no depth limit.
    recursion=Recursion(max_depth=None),
)


def recursive_lineage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model's lineage through its first catalogued parent to a root or a cycle."""
    return _build_and_read_model(
        origins, catalog=read_table(spark, data_dir, "model_catalog")
    )
