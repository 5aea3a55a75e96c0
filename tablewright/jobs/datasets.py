"""Raw table schemas, readers and filters shared by the jobs.

Each table is stored in the data directory as ``<name>.parquet``. The tables come from a restaurant
chain, a beer hall, a software shop, a wholesaler, a document loader and the warehouse's own run
metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tablewright.functions import timestamp_literal
from tablewright.operators.rows import deduplicate
from tablewright.periods import Period, TimeLike

FIRST_QUARTER = Period.of("2024-01-01", "2024-03-31")
"""The range of business dates that the tables cover."""

THROUGH_FEBRUARY = Period.of("2024-01-01", "2024-02-29")
FEBRUARY = Period.of("2024-02-01", "2024-02-29")
MARCH = Period.of("2024-03-01", "2024-03-31")
FROM_FEBRUARY = Period.of("2024-02-01", "2024-03-31")

SCHEMAS = {
    "dine_orders": """id BIGINT, customer_id BIGINT, waiter_id BIGINT, start_ts BIGINT,
        end_ts BIGINT, event_date DATE, loaded_at TIMESTAMP_NTZ""",
    "order_items": """id BIGINT, order_id BIGINT, item_id BIGINT, quantity INT, event_date DATE,
        loaded_at TIMESTAMP_NTZ""",
    "menu_days": "id BIGINT, item_name STRING, price DOUBLE, event_date DATE",
    "marketing_extracts": """customer_id BIGINT, status STRING, updated_at TIMESTAMP_NTZ,
        extracted_at TIMESTAMP_NTZ""",
    "customer_details": """id STRING, customer_no BIGINT, full_name STRING, email STRING,
        phone STRING, register_ds STRING, zip STRING, lat DOUBLE, lon DOUBLE""",
    "order_item_details": """id STRING, customer_id STRING, item_id STRING, quantity SMALLINT,
        table_id SMALLINT, order_ds STRING""",
    "csv_lines": "folder STRING, file_name STRING, line_no INT, line_text STRING",
    "purchases": """transaction_id STRING, product_id STRING, customer_id STRING,
        transaction_amount DECIMAL(10, 2), transaction_timestamp TIMESTAMP_NTZ,
        payment_method STRING, currency STRING, loaded_at TIMESTAMP_NTZ""",
    "product_usage": """product_id STRING, customer_id STRING, last_usage_date TIMESTAMP_NTZ,
        usage_count BIGINT, feature_utilization_score DOUBLE, user_segment STRING""",
    "loader_rows": """row_id STRING, table_name STRING, parent_id STRING, list_idx INT,
        load_id STRING, payload STRING, http_method STRING, source_url STRING""",
    "model_catalog": """model_name STRING, model_version STRING, kind_name STRING,
        interval_unit STRING, start_ts BIGINT, lookback INT, batch_size INT,
        depends_on_past BOOLEAN, last_altered_ts BIGINT, parents ARRAY<STRING>,
        meta STRUCT<owner STRING, tier STRING, retention_days INT, tags ARRAY<STRING>>,
        column_specs ARRAY<STRUCT<col_name STRING, col_type STRING, max_length INT,
            remark STRING>>""",
    "interval_log": """id STRING, created_ts BIGINT, model_name STRING, model_version STRING,
        start_ts BIGINT, end_ts BIGINT, is_dev BOOLEAN, is_removed BOOLEAN""",
    "orders": """o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
        l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE,
        l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def filter_csv_folder(csv_lines: DataFrame, folder: str) -> DataFrame:
    """Return the CSV lines of the dataset in ``folder``."""
    return csv_lines.filter(col("folder") == folder)


def loaded_before(rows: DataFrame, time: TimeLike) -> DataFrame:
    """Return the rows loaded before ``time``, i.e. the raw table as of that time."""
    return rows.filter(col("loaded_at") < timestamp_literal(time))


def loaded_since(rows: DataFrame, time: TimeLike) -> DataFrame:
    """Return the rows loaded at or after ``time``."""
    return rows.filter(col("loaded_at") >= timestamp_literal(time))


def get_latest_deliveries(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the most recently loaded record."""
    return deduplicate(rows, key, desc("loaded_at"))


def get_latest_status(marketing_extracts: DataFrame) -> DataFrame:
    """Return each customer's most recently updated row, breaking ties by earliest extract."""
    return deduplicate(
        marketing_extracts, "customer_id", [desc("updated_at"), "extracted_at"]
    )
