"""Projects that incrementally process new files as they arrive in a landing directory.

Each function runs its project once and returns it. Call it on a schedule.
"""

from __future__ import annotations

from tablewright import audits
from tablewright.jobs.datasets import FIRST_QUARTER, SCHEMAS
from tablewright.periods import TimeLike, Unit
from tablewright.plans import (
    Managed,
    Model,
    Project,
    Refreshed,
    TimeRange,
    restate_changed_files,
)
from tablewright.sources.files import Files
from tablewright.tables import Layout, Warehouse

ITEM_MODELS = [
    Model(
        "item_days",
        """
        SELECT event_date, item_id, sum(quantity) AS quantity, :execution_date AS built_on
        FROM {order_items}
        GROUP BY event_date, item_id
        """,
        TimeRange("event_date"),
        event_times={"order_items": "event_date"},
        end=FIRST_QUARTER.last_day,
    ),
    Model(
        "days",
        """
        SELECT event_date, count(*) AS item_count, sum(quantity) AS quantity,
               min(built_on) AS items_built_on, :execution_date AS built_on
        FROM {item_days}
        GROUP BY event_date
        """,
        TimeRange("event_date", layout=Layout(grain=Unit.MONTH)),
        event_times={"item_days": "event_date"},
        end=FIRST_QUARTER.last_day,
    ),
]

PAYMENT_MODELS = [
    Model(
        "method_days",
        """
        SELECT date(transaction_timestamp) AS sale_date, payment_method,
               count(*) AS purchase_count, max(transaction_amount) AS largest_amount
        FROM {purchases}
        GROUP BY ALL
        """,
        Managed(
            "purchases",
            key=["sale_date", "payment_method"],
            layout=Layout.monthly("sale_date"),
        ),
        audits=[audits.unique_combination("sale_date", "payment_method")],
    ),
    Model(
        "method_shares",
        """
        SELECT *, purchase_count / sum(purchase_count) OVER (PARTITION BY sale_date) AS day_share
        FROM {method_days}
        """,
        Refreshed(),
    ),
]


def process_late_lines(
    warehouse: Warehouse, landing_path: str, execution_time: TimeLike
) -> Project:
    """Update daily quantities for order lines of any lateness, restating only the affected days."""
    sources = {"order_items": Files(landing_path, schema=SCHEMAS["order_items"])}
    project = Project(ITEM_MODELS, sources, warehouse, FIRST_QUARTER.start)
    restate_changed_files(project, execution_time)
    project.run(execution_time)
    return project


def process_new_payments(
    warehouse: Warehouse, landing_path: str, execution_time: TimeLike
) -> Project:
    """Update each payment method's daily metrics and share, reading each file only once."""
    sources = {"purchases": Files(landing_path, schema=SCHEMAS["purchases"])}
    project = Project(PAYMENT_MODELS, sources, warehouse, FIRST_QUARTER.start)
    project.run(execution_time)
    return project
