"""Write-audit-publish (WAP): publish data to a table only after it passes its audits.

Data is staged first, so the published rows are exactly the audited rows, even if the source query
is non-deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablewright.audits import Audit, AuditResults, run_audits
from tablewright.functions.predicates import case_when
from tablewright.periods import Period, span
from tablewright.session import map_concurrently
from tablewright.tables.batches import Writer
from tablewright.tables.storage import StagedRows, staged
from tablewright.tables.table import Table
from tablewright.tables.writes import overwrite_range


def _audit_and_publish(
    table: Table, df: DataFrame, audits: Sequence[Audit], publish: Writer
) -> AuditResults:
    results = run_audits(df, audits)
    if not results.failed:
        publish(table, df)
    return results


def write_audit_publish(
    table: Table, batch: DataFrame, audits: Sequence[Audit], publish: Writer
) -> AuditResults:
    """Stage and audit a batch, and ``publish`` it unless a blocking audit fails."""
    with staged(table.warehouse.folder, batch) as staged_df:
        return _audit_and_publish(table, staged_df, audits, publish)


def write_audit_publish_periods(
    table: Table,
    df: DataFrame,
    periods: Sequence[Period],
    audits: Sequence[Audit],
    workers: int = 4,
) -> dict[Period, AuditResults]:
    """Reload several periods in one scan, publishing each only if it passes the blocking audits."""
    if not periods:
        return {}
    time_column = table.time_column
    batch_ids = range(len(periods))
    batch_id_expr = case_when(
        (time_column.claimed_by(periods[i], df.schema), str(i)) for i in batch_ids
    )
    tagged_df = df.filter(time_column.claimed_by(span(periods), df.schema)).withColumn(
        "_batch", batch_id_expr
    )
    staged_batches = StagedRows(
        table.warehouse.folder, tagged_df, partition_by="_batch"
    )

    def process_batch(batch_id: int) -> AuditResults:
        batch_df = staged_batches.rows.filter(f"_batch = {batch_id}").drop("_batch")
        return _audit_and_publish(
            table, batch_df, audits, partial(overwrite_range, period=periods[batch_id])
        )

    try:
        concurrency = workers if table.layout.keeps_apart(periods, df.schema) else 1
        return dict(
            zip(
                periods,
                map_concurrently(table.spark, process_batch, batch_ids, concurrency),
            )
        )
    finally:
        staged_batches.discard()
