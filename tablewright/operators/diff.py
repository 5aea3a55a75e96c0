"""Table comparison, by key or as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    count_if,
    first,
    inline,
    lit,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType, FractionalType

from tablewright.expressions import (
    Expression,
    KeyPairs,
    Names,
    as_list,
    as_key_mapping,
    quoted,
)
from tablewright.functions.predicates import all_of, any_of, comparable
from tablewright.operators.columns import same_type
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import following, row_number, scan
from tablewright.operators.rows import ensure_unique_key, union_all
from tablewright.session import checkpoint

# Consecutive version pairs are broadcast up to this many versions, and shuffled above it.
FEW_TABLE_VERSIONS = 100_000

_COLUMN_REPORT_SCHEMA = (
    "column_name STRING, change_kind STRING, mismatches BIGINT, pct_match DOUBLE"
)

_ROW_COUNT_CONDITIONS = {
    "s_count": "s_exists",
    "t_count": "t_exists",
    "join_count": "s_exists AND t_exists",
    "s_only_count": "NOT t_exists",
    "t_only_count": "NOT s_exists",
    "full_match_count": "full_match",
    "partial_match_count": "s_exists AND t_exists AND NOT full_match",
}


def _row_counts() -> list[Column]:
    return [
        F.expr(f"count_if({cond}) AS {name}")
        for name, cond in _ROW_COUNT_CONDITIONS.items()
    ]


class TableDiff:
    """A row-level diff of a source and a target table, joined on a key.

    Keys are compared column by column, and all comparisons are null-safe. Only columns with the
    same name and type on both sides are compared; fractional values are rounded to ``decimals``
    places. Every report is a lazy DataFrame derived from :attr:`rows`, so persist it before
    computing several reports.

    Duplicate keys would cause a many-to-many join, so they fail the job unless ``pair_repeats`` is
    set. In that case duplicates are matched one-to-one: identical rows first, then the rest
    ordered by value. Leftover rows are reported as source-only or target-only.
    Use :func:`check_grain` to validate a key beforehand.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        on: KeyPairs,
        *,
        skip: Names = (),
        where: Expression | None = None,
        decimals: int = 3,
        ignore_case: bool = False,
        pair_repeats: bool = False,
    ):
        key_map = as_key_mapping(on)
        source, target = (
            df.filter(all_of(where)).drop(*as_list(skip)) for df in (source, target)
        )
        if ignore_case:
            source, target = (
                df.toDF(*map(str.lower, df.columns)) for df in (source, target)
            )
            key_map = {s_key.lower(): t_key.lower() for s_key, t_key in key_map.items()}

        self.keys = list(key_map)
        keys_df = source.select(*map(quoted, key_map)).union(
            target.select(*key_map.values())
        )
        self._key_type = keys_df.schema.toNullable()
        self._decimals = decimals
        self._source_types = {
            f.name: f.dataType for f in source.schema if f.name not in key_map
        }
        self._target_types = {
            f.name: f.dataType for f in target.schema if f.name not in key_map.values()
        }
        self.compared = [
            name for name in self._source_types if self._change(name) == "same"
        ]
        self.rows = self._pair(
            self._side(source, self.keys, self._source_types, "s"),
            self._side(target, list(key_map.values()), self._target_types, "t"),
            pair_repeats,
        )
        """The full outer join of both tables: the key, ``s_exists`` and ``t_exists``, each side's
        values as ``s_<name>`` and ``t_<name>``, ``<name>_matches`` and ``full_match``."""

    def summary(self, by: Names = ()) -> DataFrame:
        """Return counts and percentages of matching, mismatched and unmatched rows.

        Percentages are relative to the combined row count of both tables, so a joined pair counts
        twice. Group ``by`` leading key columns to summarize many table pairs in one job.
        """
        numerators = {
            "full_match_pct": "2 * full_match_count",
            "partial_match_pct": "2 * partial_match_count",
            "s_only_pct": "s_only_count",
            "t_only_pct": "t_only_count",
            "one_sided_pct": "s_only_count + t_only_count",
        }
        counts_df = self.rows.groupBy(*as_list(by)).agg(*_row_counts())
        total = F.expr("s_count + t_count")
        return counts_df.withColumns(
            {
                name: try_divide(F.expr(expr) * 100.0, total)
                for name, expr in numerators.items()
            }
        )

    def overview(self) -> DataFrame:
        """Return ``mismatches`` per compared column, with the row counts from :meth:`summary`."""

        def build_report(name: str) -> Column:
            is_mismatch = F.expr(
                f"s_exists AND t_exists AND NOT {quoted(f'{name}_matches')}"
            )
            return struct(
                lit(name).alias("column_name"),
                count_if(is_mismatch).alias("mismatches"),
            )

        reports = array(*map(build_report, self.compared))
        reports = reports.cast("array<struct<column_name STRING, mismatches BIGINT>>")
        counts_df = self.rows.agg(reports.alias("reports"), *_row_counts())
        return counts_df.select(inline("reports"), *_ROW_COUNT_CONDITIONS)

    def columns(self) -> DataFrame:
        """Return each non-key column's ``change_kind`` and, if compared, its match statistics."""

        def build_report(name: str) -> Column:
            mismatches, match_pct = lit(None), lit(None)
            if name in self.compared:
                matches = count_if(quoted(f"{name}_matches"))
                mismatches = count("*") - matches
                match_pct = try_divide(matches * 100.0, count("*"))
            return struct(
                lit(name).alias("column_name"),
                lit(self._change(name)).alias("change_kind"),
                mismatches.alias("mismatches"),
                match_pct.alias("pct_match"),
            )

        reports = array(
            *map(build_report, {**self._source_types, **self._target_types})
        )
        reports = reports.cast(f"array<struct<{_COLUMN_REPORT_SCHEMA}>>")
        matched_df = self.rows.filter("s_exists AND t_exists")
        return matched_df.agg(count("*"), reports.alias("reports")).select(
            inline("reports")
        )

    def samples(self, limit: int = 20) -> DataFrame:
        """Return the first ``limit`` rows of each ``sample_type``, ordered by key.

        The types are 'source_only', 'target_only' and 'common_rows' (same key, different values).
        """
        conditions = {
            "source_only": _ROW_COUNT_CONDITIONS["s_only_count"],
            "target_only": _ROW_COUNT_CONDITIONS["t_only_count"],
            "common_rows": _ROW_COUNT_CONDITIONS["partial_match_count"],
        }
        return union_all(
            self.rows.filter(condition)
            .orderBy(*map(quoted, self.keys))
            .limit(limit)
            .select(lit(sample_type).alias("sample_type"), "*")
            for sample_type, condition in conditions.items()
        )

    def _change(self, name: str) -> str:
        if name not in self._source_types:
            return "added"
        if name not in self._target_types:
            return "removed"
        is_same_type = same_type(self._source_types[name], self._target_types[name])
        return "same" if is_same_type else "retyped"

    def _side(
        self,
        table: DataFrame,
        keys: list[str],
        column_types: dict[str, DataType],
        side: str,
    ) -> DataFrame:
        """Prepare one side of the join, packing its key into a struct for null-safe comparison.

        The key's hash is the first join column, because numbers sort faster than structs.
        """
        key = struct(
            *(F.col(quoted(col)).alias(name) for col, name in zip(keys, self.keys))
        )
        values = [F.col(quoted(name)).alias(f"{side}_{name}") for name in column_types]
        keyed_df = table.select(key.cast(self._key_type).alias("_pair"), *values)
        return keyed_df.withColumns(
            {"_hash": xxhash64("_pair"), f"_in_{side}": lit(True)}
        )

    def _number_copies(self, source: DataFrame, target: DataFrame) -> list[DataFrame]:
        """Number the rows of each key so that identical source and target rows share a number."""

        def add_values_struct(rows: DataFrame, side: str) -> DataFrame:
            values = (self._value(side, name).alias(name) for name in self.compared)
            return rows.withColumn("_values", struct("_pair", *values))

        def number_duplicates(rows: DataFrame, other_df: DataFrame) -> DataFrame:
            other_counts_df = other_df.groupBy("_values").agg(
                count("*").alias("_partners")
            )
            ranked_df = scan(rows, "_values", ["_hash"], {"_twin": row_number()})
            joined_df = checkpoint(lookup(ranked_df, other_counts_df, "_values"))
            order_by = ["_twin > coalesce(_partners, 0)", "_values", "_twin"]
            numbered_df = scan(joined_df, "_pair", order_by, {"_copy": row_number()})
            return numbered_df.drop("_values", "_twin", "_partners")

        source = add_values_struct(source, "s")
        target = add_values_struct(target, "t")
        return [number_duplicates(source, target), number_duplicates(target, source)]

    def _pair(
        self, source: DataFrame, target: DataFrame, pair_repeats: bool
    ) -> DataFrame:
        on = ["_hash", "_pair"]
        if pair_repeats:
            source, target = self._number_copies(source, target)
            on.append("_copy")
        else:
            source = ensure_unique_key(source, on)
            target = ensure_unique_key(target, on)
        match_flags = {f"{name}_matches": self._matches(name) for name in self.compared}
        return (
            source.join(target, on, "full")
            .selectExpr(
                "_pair.*",
                "_in_s <=> true AS s_exists",
                "_in_t <=> true AS t_exists",
                "*",
            )
            .drop(*on, "_in_s", "_in_t")
            .withColumns(match_flags)
            .withColumn(
                "full_match", all_of("s_exists", "t_exists", *map(quoted, match_flags))
            )
        )

    def _value(self, side: str, name: str) -> Column:
        return comparable(F.col(quoted(f"{side}_{name}")), self._source_types[name])

    def _matches(self, name: str) -> Column:
        data_type = self._source_types[name]
        s_col = self._value("s", name)
        t_col = self._value("t", name)
        is_exact = (
            isinstance(data_type, DecimalType) and data_type.scale <= self._decimals
        )
        if is_exact or not isinstance(data_type, FractionalType):
            return s_col.eqNullSafe(t_col)
        decimal_type = DecimalType(38, self._decimals)
        are_close = (
            s_col.try_cast(decimal_type) == t_col.try_cast(decimal_type)
        ).eqNullSafe(True)
        return s_col.eqNullSafe(t_col) | are_close


def check_grain(rows: DataFrame, key: Names) -> DataFrame:
    """Return one row reporting whether the key is unique and non-null. All counts are exact."""
    keys = [quoted(name) for name in as_list(key)]
    has_null = any_of(*(f"{name} IS NULL" for name in keys))
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .withColumn("_has_null", has_null)
        .selectExpr(
            "coalesce(sum(_rows), 0) AS row_count",
            "count(*) AS distinct_keys",
            "coalesce(sum(if(_has_null, _rows, 0)), 0) AS null_key_rows",
        )
        .selectExpr("*", "distinct_keys = row_count AND null_key_rows = 0 AS is_sound")
    )


def diff_multiset(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables without a key.

    Compares ``columns``, which defaults to those of ``expected``. ``difference`` is 'missing' or
    'unexpected', and ``copies`` is the absolute difference in counts. A single signed count avoids
    computing two set differences.
    """
    names = list(columns or expected.columns)
    types = {name: expected.schema[name].dataType for name in names}
    map_columns = [name for name in names if "map<" in types[name].simpleString()]
    signed_df = union_all(
        df.select(*map(quoted, names), lit(sign).alias("_sign"))
        for df, sign in ((expected, 1), (actual, -1))
    )
    return (
        signed_df.groupBy(
            *(comparable(F.col(quoted(name)), types[name]) for name in names)
        )
        .agg(
            F.sum("_sign").alias("_gap"),
            *(first(quoted(c)).alias(c) for c in map_columns),
        )
        .filter("_gap != 0")
        .selectExpr(
            *map(quoted, names),
            "if(_gap > 0, 'missing', 'unexpected') AS difference",
            "abs(_gap) AS copies",
        )
    )


def consecutive_versions(rows: DataFrame, version: str) -> tuple[DataFrame, DataFrame]:
    """Pair each table version with the next, so that all pairs can be compared in one job.

    ``version`` is a date, timestamp or numeric column that identifies the version. Returns the
    earlier and later sides, with that column replaced by ``source_version`` and ``target_version``.
    """
    versions = rows.select(F.col(version).alias("source_version")).dropna().distinct()
    collected = (
        versions.orderBy("source_version")
        .limit(FEW_TABLE_VERSIONS + 1)
        .toArrow()
        .column(0)
    )
    if len(collected) <= FEW_TABLE_VERSIONS:
        pairs_table = pa.table(
            {"source_version": collected[:-1], "target_version": collected[1:]}
        )
        schema = versions.withColumn("target_version", F.col("source_version")).schema
        pairs_df = broadcast(rows.sparkSession.createDataFrame(pairs_table, schema))
    else:
        window_exprs = {"target_version": following("source_version")}
        pairs_df = scan(versions, [], ["source_version"], window_exprs).dropna()

    def build_side(join_key: str) -> DataFrame:
        return lookup(
            rows.withColumnRenamed(version, join_key), pairs_df, join_key, "inner"
        )

    return build_side("source_version"), build_side("target_version")
