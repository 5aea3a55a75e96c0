"""Data-quality checks on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit

from tablewright import audits
from tablewright.functions import from_epoch_seconds
from tablewright.jobs.datasets import FEBRUARY, FIRST_QUARTER, read_table
from tablewright.operators.rows import union_all
from tablewright.operators.spines import date_spine
from tablewright.operators.timerange import filter_time_range

PURCHASE_RULES = [
    audits.not_null("payment_method", "currency"),
    audits.accepted_values("currency", ["USD", "EUR", "GBP"]),
    audits.not_accepted_values("payment_method", ["test", ""]),
    audits.accepted_range("transaction_amount", 0, 5000).named("range_inclusive"),
    audits.accepted_range("transaction_amount", low=0, inclusive=False)
    .where("payment_method = 'card'")
    .named("range_exclusive"),
    audits.forall(
        "loaded_at <= transaction_timestamp + INTERVAL 72 HOURS",
        "payment_method != 'voucher' OR transaction_amount <= 500",
    ),
]

PHONE_PATTERNS = [r"\+999-[0-9]{3}-[0-9]{4}", r"\(000\) [0-9]{3}-[0-9]{4}"]
CONTACT_RULES = [
    audits.not_empty_string("full_name").named("not_empty"),
    audits.string_length_equal("zip", 5).named("length_equal"),
    audits.string_length_between("full_name", 3, 40).named("length_between"),
    audits.match_regex("phone", [audits.whole(pattern) for pattern in PHONE_PATTERNS]),
    audits.not_match_regex("full_name", ["[ ]{2}", "[A-Z]{3}"]),
    audits.match_like("email", ["%@example.%", "%.test"]),
    audits.not_match_like("email", ["none@%", "%+%"]),
]

DAILY_LINE_STATISTICS = [
    audits.number_of_rows(250),
    audits.at_least_one("item_id"),
    audits.not_constant("quantity"),
    audits.not_null_proportion("quantity", 0.99),
    audits.mean_in_range("quantity", 2.5, 2.75),
    audits.stddev_in_range("quantity", 1.55, 4.15),
]

quantity_above = audits.sql_audit(
    "quantity_above", "SELECT * FROM {rows} WHERE quantity <= :threshold", threshold=0
)
LINE_SUITE = [
    audits.not_null("id").named("id_not_null"),
    audits.not_null("order_id", "item_id", "quantity").named("keys_not_null"),
    audits.number_of_rows(10),
    audits.unique_values("id").named("unique_id").non_blocking(),
    quantity_above().named("quantity_default"),
    quantity_above(threshold=1).named("quantity_strict").non_blocking(),
    audits.accepted_range("item_id", low=1)
    .named("item_range")
    .non_blocking()
    .skipped(),
]


def audit_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase and violated null, accepted-value, range or custom rule."""
    violations = audits.flagged_rows(
        read_table(spark, data_dir, "purchases"), PURCHASE_RULES
    )
    return violations.select("audit_name", "transaction_id", "loaded_at")


def audit_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names, zip codes, phone numbers and emails that violate a length or pattern rule."""
    violations = audits.flagged_rows(
        read_table(spark, data_dir, "customer_details"), CONTACT_RULES
    )
    return violations.select("audit_name", "id", "checked_value")


def audit_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed UUIDs, email addresses, URLs and HTTP methods."""

    def find_violations(
        table_name: str, key: str, *format_audits: audits.RowAudit
    ) -> DataFrame:
        violations = audits.flagged_rows(
            read_table(spark, data_dir, table_name), format_audits
        )
        return violations.selectExpr("audit_name", f"{key} AS row_key", "checked_value")

    customer_audits = [audits.valid_uuid("id"), audits.valid_email("email")]
    request_audits = [
        audits.valid_url("source_url"),
        audits.valid_http_method("http_method"),
    ]
    return find_violations("customer_details", "id", *customer_audits).unionByName(
        find_violations("loader_rows", "row_id", *request_audits)
    )


def audit_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations that duplicate the ID or email of an earlier registration."""
    oldest_first = ["register_ds IS NULL", "register_ds", "id"]
    audit = audits.unique_values("id", "email", order_by=oldest_first)
    customers = read_table(spark, data_dir, "customer_details").select(
        "id", "email", "register_ds"
    )
    duplicates = audit.violations(customers)
    return duplicates.select(
        "column_name", "column_value", "occurrence", "id", "register_ds"
    )


def audit_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order_id, item_id, event_date) combinations in the order lines."""
    audit = audits.unique_combination("order_id", "item_id", "event_date")
    return audit.violations(read_table(spark, data_dir, "order_items"))


def audit_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit daily order lines for row count, nulls, cardinality, mean and standard deviation."""
    lines = read_table(spark, data_dir, "order_items")
    days = date_spine(spark, "day", FIRST_QUARTER.first_day, FIRST_QUARTER.last_day)
    return audits.statistics_by(
        filter_time_range(lines, "event_date", FIRST_QUARTER),
        DAILY_LINE_STATISTICS,
        groups=days.toDF("event_date"),
    )


def audit_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the order ID sequence."""
    order_ids = read_table(spark, data_dir, "dine_orders").select("id")
    violations = audits.sequential_values("id").violations(order_ids)
    problem_expr = "if(id = previous_value, 'repeat', 'gap') AS problem"
    return violations.selectExpr("id", "previous_value AS previous_id", problem_expr)


def audit_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose time range is incomplete, inverted or overlaps the customer's next order."""
    orders = read_table(spark, data_dir, "dine_orders")
    audit = audits.exclusive_ranges("start_ts", "end_ts", key="customer_id")
    return audit.violations(orders.select("customer_id", "id", "start_ts", "end_ts"))


def audit_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines over three standard deviations from the mean of positive quantities."""
    audit = audits.z_score("quantity", 3).where("quantity > 0")
    return audit.violations(
        read_table(spark, data_dir, "order_items").select("id", "quantity")
    )


def audit_kl_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether order end and load hours diverge from the distribution of start hours."""
    orders = read_table(spark, data_dir, "dine_orders")
    start_hour = hour(from_epoch_seconds("start_ts"))
    targets = {"end_ts": from_epoch_seconds("end_ts"), "loaded_at": col("loaded_at")}
    return union_all(
        audits.symmetric_divergence(orders, start_hour, hour(timestamp)).selectExpr(
            f"'{name}' AS target_column", "*", "divergence > 0.1D AS failed"
        )
        for name, timestamp in targets.items()
    )


def audit_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of payment method against currency and weekday.

    Each test is evaluated twice: once expecting dependence and once expecting independence.
    """
    purchases = read_table(spark, data_dir, "purchases")

    def run_chi_square_test(
        name: str, other_expr: str, critical_value: float
    ) -> DataFrame:
        statistic = audits.chi_square_statistic(purchases, "payment_method", other_expr)
        expectations = statistic.selectExpr(
            f"'{name}' AS other_column",
            "explode(array(true, false)) AS expect_dependent",
            "*",
        )
        failed = audits.contradicts(critical_value, col("expect_dependent"))
        return expectations.withColumn("failed", failed)

    weekday_results = run_chi_square_test(
        "weekday", "dayofweek(transaction_timestamp)", 50.998
    )
    return run_chi_square_test("currency", "currency", 43.773).unionByName(
        weekday_results
    )


def audit_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which built-in and custom audits pass, warn or fail on February's order lines."""
    lines = filter_time_range(
        read_table(spark, data_dir, "order_items"), "event_date", FEBRUARY
    )
    return audits.audit_report(lines, LINE_SUITE)


def audit_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys with their row counts and first-seen dates."""
    orders = read_table(spark, data_dir, "dine_orders")
    lines = read_table(spark, data_dir, "order_items")
    menu = read_table(spark, data_dir, "menu_days")
    customers = read_table(spark, data_dir, "customer_details")

    def find_orphans(
        name: str, child_df: DataFrame, parent_df: DataFrame, **join_keys: str
    ) -> DataFrame:
        key_counts = child_df.groupBy(*join_keys).agg(
            count("*").alias("uses"), F.min("event_date").alias("since")
        )
        return (
            audits.foreign_key(parent_df, join_keys)
            .violations(key_counts)
            .groupBy(
                lit(name).alias("audit_name"),
                col(next(iter(join_keys))).alias("missing_key"),
            )
            .agg(F.sum("uses").alias("row_count"), F.min("since").alias("first_date"))
        )

    customer_orders = orders.filter("customer_id > 0")
    return union_all(
        [
            find_orphans("line_without_order", lines, orders, order_id="id"),
            find_orphans(
                "line_off_menu", lines, menu, item_id="id", event_date="event_date"
            ),
            find_orphans(
                "order_without_customer",
                customer_orders,
                customers,
                customer_id="customer_no",
            ),
            find_orphans("order_without_line", orders, lines, id="order_id"),
        ]
    )
