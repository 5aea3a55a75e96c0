"""Model definitions for the restaurant warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit

from tablewright import audits
from tablewright.expressions import sql_string_literal
from tablewright.jobs.datasets import SCHEMAS, filter_csv_folder
from tablewright.operators.columns import require_columns
from tablewright.operators.history import ScdByTime, current_versions
from tablewright.operators.joins import lookup
from tablewright.operators.spines import daily_balances
from tablewright.periods import Period, Unit
from tablewright.plans import Custom, Full, History, Model, Run, TimeRange, View, model
from tablewright.sources.csv import parse_csv
from tablewright.tables import Documentation, Table

# This customer's marketing status must not be exposed.
UNLISTED_CUSTOMER_ID = 100

STATUS_BY_UPDATE_TIME = ScdByTime(
    "customer_id", "updated_at", snapshot_time="extracted_at"
)

_LANDING_TIME_RANGE = TimeRange("event_date", batch_size=30)


def _map_to_event_date(*input_names: str) -> dict[str, str]:
    return dict.fromkeys(input_names, "event_date")


def _warn_unless_positive(column: str) -> audits.Audit:
    return (
        audits.accepted_range(column, low=0, inclusive=False)
        .named("positive")
        .non_blocking()
    )


@model(
    _LANDING_TIME_RANGE,
    event_times=_map_to_event_date("dine_orders"),
    columns=SCHEMAS["dine_orders"],
    audits=[audits.not_null("id").non_blocking()],
)
def orders(dine_orders: DataFrame) -> DataFrame:
    """Raw orders, including duplicates."""
    return dine_orders


@model(
    _LANDING_TIME_RANGE,
    event_times=_map_to_event_date("order_items"),
    columns=SCHEMAS["order_items"],
    audits=[
        audits.not_null("order_id", "item_id", "quantity").non_blocking(),
        _warn_unless_positive("quantity"),
    ],
)
def order_lines(order_items: DataFrame) -> DataFrame:
    """Raw order lines, including duplicates."""
    return order_items


@model(
    _LANDING_TIME_RANGE,
    columns=SCHEMAS["menu_days"],
    audits=[
        audits.not_null("item_name", "price").non_blocking(),
        _warn_unless_positive("price"),
    ],
)
def menu(run: Run, menu_days: DataFrame) -> Iterator[DataFrame]:
    """The menu for each business day, provided by the source one calendar month at a time."""
    for month in run.period.batches(Unit.MONTH, 1):
        yield menu_days.filter(
            col("event_date").between(month.first_day, month.last_day)
        )


@model(Full())
def waiter_names(csv_lines: DataFrame) -> DataFrame:
    """Waiter names from a manually maintained seed CSV."""
    return parse_csv(
        filter_csv_folder(csv_lines, "waiter_names"), "id BIGINT, name STRING"
    )


@model(
    columns="customer_no BIGINT, zip STRING",
    audits=[
        audits.not_null("customer_no").non_blocking(),
        audits.accepted_range("zip", "00000", "99999").non_blocking(),
    ],
)
def demographics(customer_details: DataFrame) -> DataFrame:
    """The required columns of an external table owned by another team."""
    return customer_details


@model(event_times=_map_to_event_date("orders", "order_lines", "menu"))
def priced_orders(
    orders: DataFrame, order_lines: DataFrame, menu: DataFrame
) -> DataFrame:
    """Order rows with the revenue from their same-day order lines, at that day's menu prices.

    Lines are aggregated before the join to orders, so duplicates on both sides cause no fan-out.
    """
    prices = menu.selectExpr("id AS item_id", "event_date", "price")
    revenue = (
        lookup(order_lines, prices, ["item_id", "event_date"], "inner")
        .groupBy("order_id", "event_date")
        .agg(expr("sum(quantity * price) AS revenue"))
    )
    return lookup(orders, revenue, {"id": "order_id", "event_date": "event_date"})


@model(TimeRange("event_date"))
def customer_revenue_by_day(priced_orders: DataFrame) -> DataFrame:
    """Revenue per customer and day."""
    return priced_orders.groupBy("customer_id", "event_date").agg(
        expr("sum(revenue) revenue")
    )


@model(
    TimeRange("event_date", batch_size=10),
    audits=[audits.number_of_rows(0).non_blocking()],
)
def waiter_revenue_by_day(priced_orders: DataFrame) -> DataFrame:
    """Revenue per waiter and day."""
    return priced_orders.groupBy("waiter_id", "event_date").agg(
        expr("sum(revenue) revenue")
    )


@model(
    TimeRange("event_date", depends_on_past=True),
    event_times=_map_to_event_date("customer_revenue_by_day"),
)
def customer_revenue_lifetime(
    run: Run, customer_revenue_by_day: DataFrame
) -> DataFrame:
    """Cumulative revenue per non-null customer ID, for every day since the first order."""
    previous_day = Period.last(1, Unit.DAY, before=run.period.start)
    opening_df = run.stored.read(previous_day) if run.stored else None
    valid_df = customer_revenue_by_day.filter("customer_id IS NOT NULL")
    return daily_balances(
        valid_df, "customer_id", "event_date", "revenue", run.period, opening_df
    )


top_waiters = Model(
    "top_waiters",
    """
    SELECT waiter_id, revenue
    FROM {waiter_revenue_by_day}
    WHERE event_date = (SELECT max(event_date) FROM {waiter_revenue_by_day})
    ORDER BY round(revenue, 4) DESC NULLS LAST, waiter_id NULLS LAST
    LIMIT 10
    """,
    View(),
    audits=[audits.unique_values("waiter_id").non_blocking()],
)


@model(History(STATUS_BY_UPDATE_TIME))
def marketing_history(marketing_extracts: DataFrame) -> DataFrame:
    """SCD Type 2 history of each customer's marketing status."""
    return require_columns(marketing_extracts, SCHEMAS["marketing_extracts"])


@model()
def customer_status(marketing_history: DataFrame) -> DataFrame:
    """Each customer's current status."""
    return current_versions(marketing_history)


@model()
def customer_zips(orders: DataFrame, demographics: DataFrame) -> DataFrame:
    """Registered customers with at least one order, one row per customer and zip code."""
    customers = orders.filter("customer_id > 0").select("customer_id").distinct()
    zips = demographics.selectExpr("customer_no AS customer_id", "zip").distinct()
    return customers.join(zips, "customer_id", "left")


@model(
    Full(),
    docs=Documentation(
        columns={
            "customer_id": "The customer's number, as on their orders",
            "status": "The present marketing status",
            "zip": "A zip code that the customer has registered",
        }
    ),
)
def customer_dimension(
    customer_zips: DataFrame, customer_status: DataFrame
) -> DataFrame:
    """Customers with their marketing status, one row per zip code."""
    visible_df = customer_status.filter(col("customer_id") != UNLISTED_CUSTOMER_ID)
    with_status = lookup(
        customer_zips, visible_df.select("customer_id", "status"), "customer_id"
    )
    return with_status.select("customer_id", "status", "zip")


def _replace_with_batch(table: Table, batch: DataFrame, is_first_write: bool) -> None:
    table.replace(batch)


@model(
    Custom(_replace_with_batch),
    before=["UNCACHE TABLE IF EXISTS {table}"],
    after=["ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN"],
)
def active_customers(customer_dimension: DataFrame) -> DataFrame:
    """Active customers, whom marketing is allowed to contact."""
    return customer_dimension.filter("status = 'active'").select("customer_id", "zip")


@model(Full())
def count_customers(customer_dimension: DataFrame, *, status: str) -> DataFrame:
    """The number of customer rows with the given status."""
    matching = customer_dimension.filter(col("status") == status)
    return matching.agg(
        lit(status).alias("status"), count("*").alias("count_customers")
    )


CUSTOMER_COUNTS = count_customers.fan_out(
    {
        f"count_customers_{status}": {"status": status}
        for status in ("active", "inactive")
    }
)


@model(event_times=_map_to_event_date("orders"))
def waiters_on_duty(orders: DataFrame) -> DataFrame:
    """The waiters who served an order on each day."""
    return (
        orders.filter("waiter_id IS NOT NULL")
        .select("waiter_id", "event_date")
        .distinct()
    )


@model(
    TimeRange("event_date"),
    audits=[
        audits.not_null("waiter_id").non_blocking(),
        audits.not_empty_string("waiter_name").non_blocking(),
    ],
)
def waiter_as_customer_by_day(
    waiters_on_duty: DataFrame, customer_dimension: DataFrame, waiter_names: DataFrame
) -> DataFrame:
    """The waiters on duty who are also customers, with their names."""
    customers = customer_dimension.selectExpr("customer_id AS waiter_id")
    waiter_customers = lookup(waiters_on_duty, customers, "waiter_id", "inner")
    with_names = lookup(waiter_customers, waiter_names, {"waiter_id": "id"}, "inner")
    return with_names.selectExpr(
        "waiter_id", "name AS waiter_name", "1 AS flag", "event_date"
    )


@dataclass(frozen=True)
class TimestampedRefresh(Full):
    """Custom full-refresh model kind that records the execution time in a table property."""

    stamp_property: str

    def write(self, table: Table, batch: DataFrame, run: Run) -> None:
        table.replace(batch)
        property_sql = (
            f"{sql_string_literal(self.stamp_property)} = '{run.execution_time}'"
        )
        run.spark.sql(
            f"ALTER TABLE {table.qualified_name} SET TBLPROPERTIES ({property_sql})"
        )


@model(TimestampedRefresh(stamp_property="refreshed_for"))
def latest_order(orders: DataFrame) -> DataFrame:
    """The most recent order."""
    newest_first = orders.orderBy(
        *map(desc, ("event_date", "start_ts", "id", "loaded_at"))
    )
    return newest_first.limit(1).select(
        "id", "customer_id", "start_ts", "end_ts", "event_date"
    )


MODELS = [
    orders,
    order_lines,
    menu,
    waiter_names,
    demographics,
    priced_orders,
    customer_revenue_by_day,
    waiter_revenue_by_day,
    customer_revenue_lifetime,
    top_waiters,
    marketing_history,
    customer_status,
    customer_zips,
    customer_dimension,
    active_customers,
    *CUSTOMER_COUNTS,
    waiters_on_duty,
    waiter_as_customer_by_day,
    latest_order,
]
