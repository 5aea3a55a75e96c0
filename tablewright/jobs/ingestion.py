"""Ingestion jobs for external tables, hand-edited CSV files, a document loader and JDBC."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    md5,
    regexp_extract,
    when,
)

from tablewright.expressions import quoted
from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    FROM_FEBRUARY,
    filter_csv_folder,
    read_table,
    get_table_path,
)
from tablewright.operators.rows import (
    paginate_distinct_values,
    create_literal_df,
    create_empty_df,
    union_all,
)
from tablewright.session import Result, checkpoint, map_concurrently
from tablewright.sources import csv, loader
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.external import ExternalTable
from tablewright.sources.jdbc import Database
from tablewright.tables import Layout, Warehouse, overwrite_range, plain_name

JDBC_URL_SETTING = "spark.tablewright.jdbcUrl"

SHIFT_CSV_FORMAT = csv.CsvFormat(
    delimiter=";",
    null_markers=["NA", "N/A", "NULL"],
    column_null_markers={"tips": ["-"]},
)
SHIFT_SCHEMA = """shift_id BIGINT, waiter_id BIGINT, work_date DATE, clock_in TIMESTAMP_NTZ,
    on_call BOOLEAN, station STRING, tips DECIMAL(10, 2), note STRING"""

EXPORT_SCHEMA = "record_id BIGINT, label STRING, body STRING"

DISH_SCHEMA = (
    "dish_id BIGINT, dish_name STRING, preparation STRING, price DOUBLE, spicy BOOLEAN"
)
DISH_JSON_PATHS = {
    "dish_id": "$.id",
    "dish_name": "$.name",
    "preparation": "$.details.preparation",
    "price": "$.details.price",
    "spicy": "$.details.spicy",
}

_MAX_CONCURRENT_LOADS = 8
_PROFILE_SCHEMA = """folder STRING, column_name STRING, column_kind STRING, row_count BIGINT,
    null_count BIGINT, distinct_count BIGINT, total DOUBLE"""


def external_table_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an external table of customer registrations, conformed to the declared schema."""
    schema = """customer_no STRING, id STRING, register_ds DATE, zip STRING, loyalty_tier INT,
        lat DOUBLE"""
    return ExternalTable(get_table_path(data_dir, "customer_details"), schema).read(
        spark
    )


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff shift files into a typed table, using a custom delimiter and null markers."""
    lines = filter_csv_folder(read_table(spark, data_dir, "csv_lines"), "staff_shifts")
    shifts = Warehouse.scratch(spark, "csv").table("staff_shifts")
    shifts.replace(csv.parse_csv(lines, SHIFT_SCHEMA, SHIFT_CSV_FORMAT))
    return shifts.read()


def csv_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every CSV file, load the valid ones as one table per folder, and report on each."""
    lines = read_table(spark, data_dir, "csv_lines")
    shift_files = csv.validate_files(
        filter_csv_folder(lines, "staff_shifts"), SHIFT_CSV_FORMAT
    )
    other_files = csv.validate_files(lines.filter("folder != 'staff_shifts'"))
    report = checkpoint(shift_files.unionByName(other_files))
    valid_files = report.filter("malformed_count = 0")
    warehouse = Warehouse.scratch(spark, "csv")

    def load_folder(folder: str) -> None:
        csv_format = (
            SHIFT_CSV_FORMAT if folder == "staff_shifts" else csv.DEFAULT_CSV_FORMAT
        )
        files = filter_csv_folder(valid_files, folder)
        if columns := csv.column_names(files):
            records = csv.parse_string_columns(
                filter_csv_folder(lines, folder), columns, csv_format, accepted=files
            )
            warehouse.table(plain_name(folder)).replace(records)

    _load_datasets(valid_files, "folder", load_folder)
    loaded_count_expr = "if(malformed_count = 0, record_count, 0) AS loaded_count"
    return report.drop("header").selectExpr("*", loaded_count_expr)


def load_csv_folders(
    warehouse: Warehouse, folders: Mapping[str, tuple[str, csv.CsvFormat]]
) -> DataFrame:
    """Load each CSV folder as a table of numeric and string columns, and profile the columns."""

    def load_and_profile(folder: str) -> DataFrame:
        path, csv_format = folders[folder]
        table = warehouse.table(plain_name(folder))
        CsvFiles(path, csv=csv_format, inferred=csv.NUMBER_TYPES).load_into(table)
        return _profile_columns(table.read()).select(lit(folder).alias("folder"), "*")

    profiles = map_concurrently(
        warehouse.spark, load_and_profile, list(folders), _MAX_CONCURRENT_LOADS
    )
    return union_all([create_empty_df(warehouse.spark, _PROFILE_SCHEMA), *profiles])


def _profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan. Numbers that overflow every type still count as numeric."""
    string_df = df.select(
        *(col(quoted(name)).try_cast("string") for name in df.columns)
    )
    unpivoted_df = string_df.toDF(*df.columns).unpivot([], None, "column_name", "value")
    placeholder_df = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name STRING, value STRING, count BIGINT",
    )
    value, frequency = col("value"), col("count")
    digits = concat_ws(
        ".", *(regexp_extract(value, csv.PLAIN_NUMBER_PATTERN, n) for n in (1, 2))
    )
    normalized = when(value.rlike("^-.*[1-9]"), concat(lit("-"), digits)).otherwise(
        digits
    )
    is_numeric = count_if(~value.rlike(csv.PLAIN_NUMBER_PATTERN)) == 0

    def if_numeric(numeric_expr: Column | str, text_expr: Column | str) -> Column:
        return when(is_numeric, numeric_expr).otherwise(text_expr)

    distinct_count = if_numeric(
        count_distinct(when(value.isNotNull(), normalized)), count(value)
    )
    total = if_numeric(
        F.sum(value.try_cast("double") * frequency), F.sum(length(value) * frequency)
    )
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .union(placeholder_df)
        .groupBy("column_name")
        .agg(
            if_numeric("number", "text").alias("column_kind"),
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            distinct_count.alias("distinct_count"),
            coalesce(total, lit(0.0)).alias("total"),
        )
    )


def load_text_exports(warehouse: Warehouse, paths: Mapping[str, str]) -> DataFrame:
    """Load each multiline CSV export as a table, and return each record's body length and MD5."""

    def load_export(name: str) -> DataFrame:
        table = warehouse.table(plain_name(name))
        files = CsvFiles(
            paths[name], EXPORT_SCHEMA, multiline=True, skip_blank_lines=True
        )
        files.load_into(table)
        return table.read().select(
            lit(name).alias("table_name"),
            "record_id",
            "label",
            length("body").cast("long").alias("body_length"),
            md5("body").alias("body_md5"),
        )

    return union_all(
        map_concurrently(
            warehouse.spark, load_export, list(paths), _MAX_CONCURRENT_LOADS
        )
    )


def loader_parent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recipe documents loaded in the quarter, parsing JSON fields into typed columns."""
    raw_df = read_table(spark, data_dir, "loader_rows").filter("table_name = 'dishes'")
    documents = loader.filter_by_load_period(raw_df, FIRST_QUARTER)
    parsed_df = loader.with_json_fields(
        documents, "payload", DISH_SCHEMA, DISH_JSON_PATHS
    )
    dishes = Warehouse.scratch(spark, "loader").table(
        "dishes", Layout.daily("load_time")
    )
    overwrite_range(
        dishes, parsed_df.select("row_id", *DISH_JSON_PATHS, "load_time"), FIRST_QUARTER
    )
    return dishes.read()


def loader_child_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each nested list into its own child table, partitioned by the parent's load time."""
    raw_df = read_table(spark, data_dir, "loader_rows")
    parents = loader.filter_by_load_period(raw_df, FIRST_QUARTER)
    timestamped_df = loader.with_parent_load_time(
        raw_df, parents, {"parent_id": "row_id"}
    )
    children = loader.with_json_fields(
        timestamped_df, "payload", "element STRING", {"element": "$.value"}
    )
    columns = ["row_id", "table_name", "parent_id", "list_idx", "element", "load_time"]
    warehouse = Warehouse.scratch(spark, "loader")

    def load_child_table(name: str) -> DataFrame:
        table = warehouse.table(plain_name(name), Layout.daily("load_time"))
        child_df = children.filter(col("table_name") == name)
        overwrite_range(table, child_df.select(*columns), FIRST_QUARTER)
        return table.read()

    loaded_dfs = _load_datasets(
        raw_df.filter("parent_id IS NOT NULL"), "table_name", load_child_table
    )
    return union_all(loaded_dfs or [children.select(*columns)])


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases to a SQL database over JDBC and read February and March back.

    The URL comes from ``spark.tablewright.jdbcUrl``. If it is unset, an in-memory database on the
    driver is used. That only works in local mode, because remote executors cannot reach it.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    database = (
        Database(url) if url else Database.in_process(spark, plain_name(str(data_dir)))
    )
    database.write(read_table(spark, data_dir, "purchases"), "purchases")
    return database.read_period(
        spark, "purchases", "transaction_timestamp", FROM_FEBRUARY
    )


def _load_datasets(
    df: DataFrame, dataset_column: str, load_fn: Callable[[str], Result]
) -> list[Result]:
    """Concurrently load each dataset named in a landing table's ``dataset_column``."""
    pages = paginate_distinct_values(df, dataset_column)
    results = (
        map_concurrently(df.sparkSession, load_fn, names, _MAX_CONCURRENT_LOADS)
        for names in pages
    )
    return list(chain.from_iterable(results))
