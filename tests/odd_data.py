"""Build a copy of the sample tables with edge-case values and duplicate rows injected.

All values below, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import duckdb


class EdgeCaseSpec(NamedTuple):
    identity: str
    """Key columns. Rows with the same key get the same changes, so duplicates stay duplicates."""
    values: dict[str, list[str]]
    """SQL expressions by column; each replaces the column's value in a small fraction of rows."""
    may_repeat: bool = False


_OUT_OF_QUARTER_DATES = ["DATE '2023-12-31'", "DATE '2024-04-02'"]

EDGE_CASE_SPECS = {
    "dine_orders": EdgeCaseSpec(
        "id, loaded_at",
        {
            "customer_id": ["NULL", "100"],
            "waiter_id": ["NULL", "-1", "100"],
            "start_ts": ["NULL", "0", "-86401", "end_ts"],
            "event_date": _OUT_OF_QUARTER_DATES,
        },
        may_repeat=True,
    ),
    "order_items": EdgeCaseSpec(
        "id",
        {
            "item_id": ["-5"],
            "quantity": ["if(month(event_date) = 1, NULL, 9000)"],
            "event_date": _OUT_OF_QUARTER_DATES,
        },
        may_repeat=True,
    ),
    "menu_days": EdgeCaseSpec(
        "id, event_date",
        {
            "item_name": ["NULL", "''", "item_name || ' '"],
            "price": ["NULL", "0", "price + 0.0004"],
        },
    ),
    "marketing_extracts": EdgeCaseSpec(
        "customer_id, updated_at, extracted_at",
        {"status": ["NULL", "'AcTiVe'", "'actıve'", "'active' || chr(10)"]},
        may_repeat=True,
    ),
    "customer_details": EdgeCaseSpec(
        "id, email",
        {
            "full_name": ["'   '", "chr(9)"],
            "email": ["NULL", "'a@'", "'A@B@É'"],
            "register_ds": [
                "NULL",
                "'2024-02-30'",
                "'2022-12-17x'",
                "'2023-é'",
                "'2024-03-31 '",
            ],
            "lat": ["'nan'::DOUBLE", "'inf'::DOUBLE", "400"],
        },
        may_repeat=True,
    ),
    "order_item_details": EdgeCaseSpec(
        "id, item_id",
        {
            "quantity": ["NULL", "32767"],
            "order_ds": ["'2024-01-21 x'", "'2023-13-01'", "NULL"],
        },
        may_repeat=True,
    ),
    "csv_lines": EdgeCaseSpec(
        "file_name, line_no", {"line_text": ["if(line_no = 1, line_text, '')"]}
    ),
    "purchases": EdgeCaseSpec(
        "transaction_id, loaded_at",
        {
            "transaction_amount": ["99999999.99", "0"],
            "transaction_timestamp": [
                "'2023-12-31'",
                "'2024-04-20'",
                "'2024-03-10 02:30:00.0012'",
            ],
            "payment_method": ["NULL", "' '"],
            "currency": ["''", "'a/b=%'", "'é'", "'x\"y,z' || chr(10)"],
        },
        may_repeat=True,
    ),
    "product_usage": EdgeCaseSpec(
        "product_id, customer_id", {"usage_count": ["50"]}, may_repeat=True
    ),
    "loader_rows": EdgeCaseSpec(
        "row_id",
        {
            "table_name": ["'Other List/..'"],
            "load_id": ["NULL", "'1704067200.0005'"],
            "payload": [
                "NULL",
                "'[1]'",
                """'{"id": "5", "name": 5, "value": 5, "details": []}'""",
            ],
        },
    ),
    "model_catalog": EdgeCaseSpec(
        "model_name",
        {
            "interval_unit": ["'week'"],
            "start_ts": ["1800000000000"],
            "lookback": ["-1", "2147483647"],
            "batch_size": ["0"],
            "parents": [
                "[model_name, NULL]",
                "[lead(model_name) OVER (ORDER BY model_name)]",
            ],
            "column_specs": ["list_append(column_specs, NULL)"],
        },
    ),
    "interval_log": EdgeCaseSpec(
        "id", {"created_ts": ["-5"], "start_ts": ["end_ts", "start_ts + 1"]}
    ),
    "orders": EdgeCaseSpec("o_orderkey", {"o_custkey": ["NULL"]}),
    "lineitem": EdgeCaseSpec(
        "l_orderkey, l_linenumber",
        {
            "l_orderkey": ["-1", "7"],
            "l_discount": ["NULL", "2"],
            "l_shipdate": ["NULL"],
        },
        may_repeat=True,
    ),
}


def _build_injection_sql(column: str, edge_values: list[str], key_columns: str) -> str:
    when_clauses = " ".join(
        f"WHEN {index} THEN cast_to_type({value}, {column})"
        for index, value in enumerate(edge_values)
    )
    return f"CASE hash(concat({key_columns}, '{column}')) % 50 {when_clauses} ELSE {column} END AS {column}"


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table_name, (
            key_columns,
            values_by_column,
            add_duplicates,
        ) in EDGE_CASE_SPECS.items():
            replacements = ", ".join(
                _build_injection_sql(column, edge_values, key_columns)
                for column, edge_values in values_by_column.items()
            )
            connection.execute(f"""
                COPY (
                  WITH changed AS (SELECT * REPLACE ({replacements}) FROM '{source_dir}/{table_name}.parquet')
                  FROM changed
                  UNION ALL
                  FROM changed WHERE {add_duplicates} AND hash({key_columns}) % 30 = 0
                ) TO '{target_dir}/{table_name}.parquet'
                """)
