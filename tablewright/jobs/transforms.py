"""Row-level transformations of raw tables: keys, distances, time encodings and cleaning."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    count_if,
    lit,
    map_from_arrays,
    size,
    transform,
    trim,
)
from pyspark.sql.types import StringType

from tablewright import functions
from tablewright.functions import SqlFunction, all_of, any_of
from tablewright.jobs.datasets import FEBRUARY, read_table
from tablewright.operators.columns import choose_columns, map_columns
from tablewright.operators.rows import union_all
from tablewright.operators.timerange import EPOCH_MILLIS, EPOCH_SECONDS, TimeColumn
from tablewright.periods import Period
from tablewright.plans import Model

# The latitude and longitude from which customers' distances are measured.
SITE_COORDINATES = (40, -100)

TIME_COLUMNS = [
    ("dine_orders", TimeColumn("event_date")),
    ("dine_orders", TimeColumn("start_ts", EPOCH_SECONDS)),
    ("interval_log", TimeColumn("created_ts", EPOCH_MILLIS)),
    ("purchases", TimeColumn("transaction_timestamp")),
    ("order_item_details", TimeColumn("order_ds", "%Y-%m-%d")),
]

clean_contacts = Model(
    "clean_contacts",
    """
    SELECT id,
           clean_text(email) AS clean_email,
           if(contains(clean_email, '@'), substring_index(clean_email, '@', -1), NULL)
             AS email_domain,
           only_digits(phone) AS phone_digits,
           length(clean_text(full_name)) AS name_length,
           concat_ws('|', clean_email, phone_digits) AS contact
    FROM {customer_details}
    """,
    functions=[
        SqlFunction(
            "clean_text",
            "value STRING",
            returns="STRING",
            body=rf"""nullif(translate(btrim(value, ' \t\r\n'),
                '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '')""",
        ),
        SqlFunction(
            "only_digits",
            "value STRING",
            returns="STRING",
            body="nullif(regexp_replace(value, '[^0-9]+', ''), '')",
        ),
    ],
)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count February rows for three different end bounds and five types of time column."""
    periods = {
        "date": FEBRUARY,
        "midnight": Period.of("2024-02-01", "2024-02-29 00:00"),
        "noon": Period.of("2024-02-01", "2024-02-29 12:00"),
    }

    def count_rows(table_name: str, time_col: TimeColumn) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        predicates = {
            kind: time_col.within(period, df.schema) for kind, period in periods.items()
        }
        return (
            df.filter(any_of(*predicates.values()))
            .agg(
                *(
                    count_if(predicate).alias(kind)
                    for kind, predicate in predicates.items()
                )
            )
            .withColumn("source_column", lit(f"{table_name}.{time_col.name}"))
            .unpivot("source_column", list(periods), "end_kind", "row_count")
        )

    return union_all(
        count_rows(table_name, time_col) for table_name, time_col in TIME_COLUMNS
    )


def find_incomplete_registrations(
    details: DataFrame,
    columns: list[str],
    since: str | None = None,
    until: str | None = None,
    or_condition: Column | None = None,
    segments: tuple[Column, ...] = (),
) -> DataFrame:
    """Return registrations with a blank in ``columns`` or no location, flagging each blank column.

    The optional arguments apply only when given: ``since``, ``until`` and ``segments`` narrow the
    filter, and ``or_condition`` widens it.
    """
    flags = map_columns(
        columns, lambda col: col.isNull() | (trim(col) == ""), suffix="_blank"
    )
    blank_count = sum(flag.cast("int") for flag in flags.values())
    registration_date = F.col("register_ds")
    predicate = all_of(
        registration_date >= since if since else None,
        registration_date <= until if until else None,
        any_of("blank_count > 0", "lat IS NULL", or_condition),
        any_of(*segments),
    )
    flagged = details.withColumns({**flags, "blank_count": blank_count})
    return flagged.filter(predicate).select("id", *flags, "blank_count")


def column_fold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete registrations since 2023, checking all free-text columns."""
    details = read_table(spark, data_dir, "customer_details")
    text_columns = choose_columns(
        details, of_type=StringType, exclude=["id", "register_ds"]
    )
    return find_incomplete_registrations(details, text_columns, since="2023-01-01")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic hash keys for beer hall ticket lines, which have no natural key."""
    key_columns = ["id", "customer_id", "item_id", "quantity", "order_ds"]
    return read_table(spark, data_dir, "order_item_details").select(
        "id",
        "item_id",
        functions.surrogate_key(*key_columns).alias("md5_key"),
        functions.surrogate_key(*key_columns, algorithm="sha256").alias("sha256_key"),
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's great-circle distance from the site, in miles and kilometres."""
    coordinates = ["lat", "lon", *map(lit, SITE_COORDINATES)]
    return read_table(spark, data_dir, "customer_details").select(
        "id",
        "lat",
        "lon",
        functions.haversine(*coordinates).alias("miles"),
        functions.haversine(*coordinates, unit="km").alias("kilometres"),
    )


def time_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's timestamp in every encoding that models use for time comparisons."""
    encodings = functions.time_encodings("transaction_timestamp", prefix="at")
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.withColumns(encodings).select("transaction_id", *encodings)


def user_function_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer contact details with two SQL UDFs."""
    details = read_table(spark, data_dir, "customer_details")
    return clean_contacts.preview({"customer_details": details}, limit=None)


def unnest_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog to one row per model column, with fields from the nested metadata."""
    types = F.col("column_specs.col_type")
    distinct_types = array_distinct(array_compact(types))
    counts = transform(
        distinct_types, lambda t: size(types) - size(array_remove(types, t))
    )
    return (
        read_table(spark, data_dir, "model_catalog")
        .withColumn("type_counts", map_from_arrays(distinct_types, counts))
        .selectExpr("*", "posexplode(column_specs) AS (position, spec)")
        .selectExpr(
            "model_name",
            "position + 1 AS spec_no",
            "spec.col_name",
            "spec.col_type",
            "type_counts[spec.col_type] AS same_type_count",
            "meta.owner",
            "array_size(meta.tags) AS tag_count",
            "get(parents, 0) AS first_parent",
            "to_json(struct(spec.*)) AS spec_json",
        )
    )
