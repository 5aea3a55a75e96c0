"""Statistical audits: row counts and column distributions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tablewright.audits.base import Audit, QueryAudit, StatisticAudit
from tablewright.audits.values import outside
from tablewright.expressions import Expression, as_column
from tablewright.functions.predicates import all_of
from tablewright.operators.joins import lookup
from tablewright.session import checkpoint


def _filtered_aggregate(
    agg_func: Callable[[Column], Column], column: str
) -> Callable[[Column], Column]:
    return lambda row_filter: agg_func(when(row_filter, as_column(column)))


def number_of_rows(threshold: int) -> StatisticAudit:
    """Fail unless the row count exceeds the threshold."""
    return StatisticAudit(
        "number_of_rows", count_if, lambda count, _: count <= threshold
    )


def at_least_one(column: str) -> StatisticAudit:
    """Fail if the table is non-empty and the column contains only nulls."""
    return StatisticAudit(
        "at_least_one",
        _filtered_aggregate(F.count, column),
        lambda non_null, total: (non_null == 0) & (total > 0),
    )


def not_constant(column: str) -> StatisticAudit:
    """Fail unless the column has at least two distinct non-null values."""
    return StatisticAudit(
        "not_constant", _filtered_aggregate(count_distinct, column), lambda n, _: n <= 1
    )


def not_null_proportion(column: str, threshold: float) -> StatisticAudit:
    """Fail unless the proportion of non-null values exceeds the threshold. Empty input fails."""
    count_non_null = _filtered_aggregate(F.count, column)
    return StatisticAudit(
        "not_null_proportion",
        lambda row_filter: try_divide(count_non_null(row_filter), count_if(row_filter)),
        lambda proportion, total: (total == 0) | (proportion <= threshold),
    )


def mean_in_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> StatisticAudit:
    """Fail if the mean is outside the given range."""
    out_of_range = outside(low, high, inclusive)
    return StatisticAudit(
        "mean_in_range",
        _filtered_aggregate(avg, column),
        lambda mean, _: out_of_range(mean),
    )


def stddev_in_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> StatisticAudit:
    """Fail if the sample standard deviation is outside the given range."""
    out_of_range = outside(low, high, inclusive)
    return StatisticAudit(
        "stddev_in_range",
        _filtered_aggregate(F.stddev, column),
        lambda stddev, _: out_of_range(stddev),
    )


@dataclass(frozen=True)
class _ZScoreAudit(Audit):
    column: str
    threshold: float

    def violations(self, df: DataFrame) -> DataFrame:
        value = as_column(self.column).cast("double")
        moments = struct(avg(value).alias("mean"), F.stddev(value).alias("deviation"))
        baseline = df.filter(all_of(self.condition)).agg(moments).scalar()
        score = try_divide(value - baseline["mean"], baseline["deviation"])
        return df.withColumn("z_score", score).filter(F.abs("z_score") > self.threshold)


def z_score(column: str, threshold: float) -> Audit:
    """Flag rows that are more than ``threshold`` standard deviations from the mean.

    A ``where`` condition only filters the rows used to compute the mean and standard deviation.
    """
    return _ZScoreAudit("z_score", column, threshold)


def symmetric_divergence(
    df: DataFrame, column: Expression, target: Expression
) -> DataFrame:
    """Return a single row with the symmetrised Kullback-Leibler ``divergence`` of two columns.

    The sum covers only the ``shared_values`` present in both columns. Probabilities are relative
    to the total row count.
    """
    unpivoted = posexplode(array(as_column(column), as_column(target))).alias(
        "side", "value"
    )
    in_both = "FILTER (WHERE value IS NOT NULL AND p > 0 AND q > 0)"
    return (
        df.select(unpivoted)
        .groupBy("value")
        .agg(expr("count_if(side = 0) AS p"), expr("count_if(side = 1) AS q"))
        .selectExpr(
            f"count(*) {in_both} AS shared_values",
            f"coalesce(sum((p - q) * ln(try_divide(p, q))) {in_both} / sum(p), 0) AS divergence",
        )
    )


def kl_divergence(
    column: Expression, target: Expression, threshold: float
) -> QueryAudit:
    """Fail if the :func:`symmetric_divergence` of two columns exceeds the threshold."""

    def find_violations(df: DataFrame) -> DataFrame:
        return symmetric_divergence(df, column, target).filter(
            col("divergence") > threshold
        )

    return QueryAudit("kl_divergence", find_violations)


def chi_square_statistic(
    df: DataFrame, first: Expression, second: Expression
) -> DataFrame:
    """Return a single row with the ``chi_square`` statistic and its ``degrees_of_freedom``.

    The result is empty if no row has both values. Only observed cells are summed, so the statistic
    is lower than Pearson's if a combination never occurs. The input is scanned once; all totals
    are derived from the contingency table.
    """
    pairs_df = df.select(as_column(first).alias("a"), as_column(second).alias("b"))
    contingency = pairs_df.filter("a IS NOT NULL AND b IS NOT NULL").groupBy("a", "b")
    contingency = checkpoint(contingency.agg(expr("double(count(*)) AS observed")))

    def get_marginals(column: str) -> DataFrame:
        return contingency.groupBy(column).agg(
            F.sum("observed").alias(f"{column}_total")
        )

    grand_total = contingency.agg(F.sum("observed")).scalar()
    return (
        lookup(lookup(contingency, get_marginals("a"), "a"), get_marginals("b"), "b")
        .withColumn("expected", col("a_total") * col("b_total") / grand_total)
        .selectExpr(
            "(count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS degrees_of_freedom",
            "sum(pow(observed - expected, 2) / expected) AS chi_square",
        )
        .filter("chi_square IS NOT NULL")
    )


def contradicts(critical_value: float, dependent: Column | bool) -> Column:
    """Return whether the test result, ``chi_square > critical_value``, differs from ``dependent``."""
    return (col("chi_square") > critical_value) != lit(dependent)


def chi_square(
    first: Expression, second: Expression, critical_value: float, dependent: bool = True
) -> QueryAudit:
    """Fail if two columns appear independent or, with ``dependent=False``, appear dependent."""

    def find_violations(df: DataFrame) -> DataFrame:
        statistic_df = chi_square_statistic(df, first, second)
        return statistic_df.filter(contradicts(critical_value, dependent))

    return QueryAudit("chi_square", find_violations)
