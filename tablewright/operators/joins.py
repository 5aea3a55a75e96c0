"""A lookup join for fact tables whose join keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.expressions import KeyPairs, as_key_mapping, quoted


def lookup(
    left: DataFrame, right: DataFrame, on: KeyPairs, how: str = "left"
) -> DataFrame:
    """Equi-join ``left`` to ``right``, adding the non-key columns of ``right``.

    No broadcast hint is used: adaptive query execution broadcasts a side that turns out to be
    small, and otherwise splits skewed shuffle partitions. However, skew join handling requires both
    sides to come directly from a shuffle. A dimension that was just deduplicated on the join key
    does not, because its partitioning is reused, so all fact rows of a hot key would go to one
    task. Joining on a computed copy of the key prevents that reuse.

    Spark also skips skew handling if the result is then grouped by the join key; in that case,
    aggregate before joining.
    """
    key_mapping = as_key_mapping(on)
    key_copies = [
        expr(f"least({quoted(right_key)}, {quoted(right_key)}) AS {quoted(left_key)}")
        for left_key, right_key in key_mapping.items()
    ]
    value_cols = [
        quoted(name) for name in right.columns if name not in key_mapping.values()
    ]
    joined = left.join(right.select(*key_copies, *value_cols), list(key_mapping), how)
    is_filtering_join = how in ("left_semi", "left_anti")
    return joined.select(
        *map(quoted, left.columns), *([] if is_filtering_join else value_cols)
    )
