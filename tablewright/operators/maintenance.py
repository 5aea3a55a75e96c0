"""Delete, update, replace and merge operations that return a table's new contents.

:mod:`tablewright.tables.writes` applies them to the affected partitions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from tablewright.errors import SchemaError
from tablewright.expressions import Expression, Names, as_column, as_list, quoted
from tablewright.functions.predicates import all_of, case_when, comparable, is_not_true
from tablewright.operators.joins import lookup
from tablewright.operators.rows import Order, deduplicate, ensure_unique_key, union_all

Key = Expression | Sequence[Expression]
"""The columns or expressions that identify a row."""


def delete_where(target: DataFrame, condition: Expression) -> DataFrame:
    """Return the rows for which the condition is false or null."""
    return target.filter(is_not_true(condition))


def update_where(
    target: DataFrame,
    assignments: Mapping[str, Expression],
    condition: Expression | None = None,
) -> DataFrame:
    """Update columns where the condition is true. All assignments read the pre-update values."""
    _validate_assignments(assignments, target)
    matches = all_of(condition)
    return target.withColumns(
        {
            name: when(matches, as_column(value)).otherwise(F.col(quoted(name)))
            for name, value in assignments.items()
        }
    )


def replace_where(
    target: DataFrame, batch: DataFrame, condition: Expression
) -> DataFrame:
    """Replace the target rows that satisfy a condition with the batch rows that satisfy it."""
    return delete_where(target, condition).unionByName(batch.filter(condition))


def sum_by_key(df: DataFrame, key: Names) -> DataFrame:
    """Group by key and sum every other column."""
    keys = as_list(key)
    sums = [F.sum(quoted(name)).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def key_columns(key: Key) -> dict[str, Column]:
    """Map helper column names to the key's components, so expressions can be used as join keys."""
    return {f"_key_{index}": as_column(expr) for index, expr in enumerate(as_list(key))}


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Key, present: bool = True
) -> DataFrame:
    """Return the target rows whose key is in the batch, or is not if ``present`` is false.

    A key with a null component never matches.
    """
    key_cols = key_columns(key)
    batch_keys = batch.withColumns(key_cols).select(*key_cols).distinct()
    how = "left_semi" if present else "left_anti"
    return lookup(target.withColumns(key_cols), batch_keys, list(key_cols), how).drop(
        *key_cols
    )


def replace_by_key(
    target: DataFrame, batch: DataFrame, key: Key, order_by: Order | None = None
) -> DataFrame:
    """Delete all target rows whose key is in the batch, then append the batch.

    With ``order_by``, the batch is deduplicated to the first row per key.
    """
    if order_by is not None:
        key_cols = key_columns(key)
        batch = deduplicate(batch.withColumns(key_cols), list(key_cols), order_by).drop(
            *key_cols
        )
    return filter_by_batch_keys(target, batch, key, present=False).unionByName(batch)


@dataclass(frozen=True)
class WhenMatched:
    """A merge clause that updates or deletes a matched target row if ``condition`` is true.

    Expressions refer to the batch row as ``source`` and the existing row as ``target``. Without
    ``update`` or ``delete``, every column is overwritten from the batch row.
    """

    condition: Expression = "true"
    update: Mapping[str, Expression] | None = None
    delete: bool = False

    def value_of(self, name: str) -> Expression:
        assignments = assign_from_source(name) if self.update is None else self.update
        return assignments.get(name, f"target.{quoted(name)}")


def assign_from_source(*names: str) -> dict[str, Expression]:
    """Return assignments that copy the named columns from the batch row."""
    return {name: f"source.{quoted(name)}" for name in names}


def adding(*names: str) -> dict[str, Expression]:
    """Return assignments that add the batch values to the target values, ignoring nulls like SUM."""
    sum_template = "coalesce(target.{0} + source.{0}, target.{0}, source.{0})"
    return {name: sum_template.format(quoted(name)) for name in names}


@dataclass(frozen=True)
class Merge:
    """An upsert that updates target rows matched by key and inserts unmatched batch rows.

    Keys are compared with ``=``, so a key with a null component never matches and is always inserted.
    """

    key: Key
    when_matched: Sequence[WhenMatched] = ()
    """The first clause whose condition is true applies. If empty, the batch row overwrites the match."""
    search: Expression | None = None
    """Only target rows that pass this filter can match; the others are excluded from the join. A
    key whose target row fails the filter is therefore inserted as a duplicate."""
    match_if: Expression | None = None
    """An additional join condition over ``source`` and ``target``."""
    order_by: Order | None = None
    """The order used to deduplicate the batch by key. Without it, duplicate keys are rejected."""

    @property
    def computed_columns(self) -> set[str]:
        """The columns that a clause may set to something other than the target or source value."""
        return {
            name
            for clause in self.when_matched
            for name, value in (clause.update or {}).items()
            if not (isinstance(value, str) and value == assign_from_source(name)[name])
        }

    def first_contents(self, batch: DataFrame) -> DataFrame:
        """Return the result of merging the batch into an empty table."""
        keyed_rows, null_key_rows = self._split(batch)
        return keyed_rows.select(*map(quoted, batch.columns)).unionByName(null_key_rows)

    def apply(
        self, target: DataFrame, batch: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Return the table's contents after the merge.

        Rows that cannot match bypass the join, where null keys would cause skew. If the target is
        bucketed by the key into ``buckets`` buckets, only the batch is shuffled.
        """
        key_cols = key_columns(self.key)
        can_match = all_of(*(col.isNotNull() for col in key_cols.values()), self.search)
        candidates = target.filter(can_match).withColumns(key_cols)
        keyed_rows, null_key_rows = self._split(batch)
        keyed_rows = (
            keyed_rows.repartition(buckets, *key_cols) if buckets else keyed_rows
        )
        join_cond = all_of(
            *(f"target.{name} = source.{name}" for name in key_cols), self.match_if
        )
        joined = candidates.alias("target").join(
            keyed_rows.alias("source"), join_cond, "full"
        )
        bypassed = [
            delete_where(target, can_match),
            null_key_rows.select(*map(quoted, target.columns)),
        ]
        return union_all([self._resolve(joined, target), *bypassed])

    def _split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the batch into one row per non-null key and the rows with a null key component."""
        key_cols = key_columns(self.key)
        has_key = all_of(*(col.isNotNull() for col in key_cols.values()))
        keyed = ensure_unique_key(
            batch.filter(has_key).withColumns(key_cols), list(key_cols), self.order_by
        )
        return keyed, batch.filter(~has_key)

    def _resolve(self, joined: DataFrame, target: DataFrame) -> DataFrame:
        """Apply the first clause whose condition is true to each joined row."""
        insert = WhenMatched("target._key_0 IS NULL")
        keep = WhenMatched("source._key_0 IS NULL", update={})
        clauses = [
            insert,
            keep,
            *(self.when_matched or [WhenMatched()]),
            WhenMatched(update={}),
        ]
        for clause in clauses:
            _validate_assignments(clause.update or {}, target)

        def select_by_clause(outcomes: Iterable[Expression]) -> Column:
            return case_when(zip((clause.condition for clause in clauses), outcomes))

        if any(clause.delete for clause in clauses):
            joined = joined.filter(
                select_by_clause(str(not clause.delete) for clause in clauses)
            )
        values = (
            select_by_clause(c.value_of(name) for c in clauses)
            for name in target.columns
        )
        return joined.select(*values).toDF(*target.columns)


def classify_batch(target: DataFrame, batch: DataFrame, key: Names) -> DataFrame:
    """Add an ``outcome`` column to the batch: 'inserted', 'updated' or 'unchanged'.

    A matched row is unchanged if all its non-key columns equal the target's, using null-safe
    equality. The target is expected to have one row per key.
    """
    keys = as_list(key)
    values = struct(
        *(
            comparable(F.col(quoted(f.name)), f.dataType).alias(f.name)
            for f in target.schema
        )
    )
    stored = F.col("_stored")
    outcome = (
        when(stored.isNull(), "inserted")
        .when(stored == values, "unchanged")
        .otherwise("updated")
    )
    joined = lookup(batch, target.select(*keys, values.alias("_stored")), keys)
    return joined.withColumn("outcome", outcome).drop("_stored")


def _validate_assignments(
    assignments: Mapping[str, Expression], target: DataFrame
) -> None:
    unknown = sorted(set(assignments) - set(target.columns))
    if unknown:
        raise SchemaError(
            f"Cannot assign {unknown}: the table has only {target.columns}"
        )
