"""Time-bounded stream-stream joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, timestamp_micros

from tablewright.errors import SchemaError
from tablewright.expressions import KeyPairs, as_key_mapping, quoted
from tablewright.functions.predicates import all_of
from tablewright.functions.times import epoch_micros, utc_timestamp

# Spark also drops rows exactly at the watermark, which has millisecond precision.
_TIE_MARGIN = timedelta(milliseconds=2)


def join_streams(
    left: DataFrame,
    right: DataFrame,
    on: KeyPairs,
    *,
    times: tuple[str, str],
    within: timedelta,
    watermark_delay: timedelta = timedelta(0),
    spread: int = 1,
    keep_unpaired: bool = False,
) -> DataFrame:
    """Join rows with equal keys whose event ``times`` are at most ``within`` apart (inclusive).

    Either row may arrive first, and each match is emitted once, in the micro-batch that completes
    it. A row stays in the state store until both streams have passed its event time by ``within``.
    No matches are lost to batch boundaries or to one stream running ahead, provided no row arrives
    more than ``watermark_delay`` behind the latest event time of its own stream. Rows with a null
    join key or event time are dropped immediately.

    The result has all left columns and the right non-key columns. If the right stream has skewed
    keys, ``spread`` salts its rows across that many state partitions and replicates the left rows
    to each. With ``keep_unpaired``, this is a left outer join: an unmatched left row with a
    non-null event time is emitted with nulls once a match is no longer possible.

    Spark checkpoints only the minimum of the two watermarks. After a restart, rows therefore stay
    in state until both streams have received new data; this does not lose any matches.
    """
    if keep_unpaired and spread > 1:
        raise ValueError(
            "The copies of a spread row cannot tell whether it stayed unpaired"
        )
    join_keys = as_key_mapping(on)
    right_value_cols = [
        name for name in right.columns if name not in join_keys.values()
    ]
    if duplicate_cols := set(right_value_cols) & set(left.columns):
        raise SchemaError(f"Both streams have the columns {sorted(duplicate_cols)}")

    def add_watermark(
        stream: DataFrame, time_col: str, watermark_col: str
    ) -> DataFrame:
        event_time = utc_timestamp(
            col(quoted(time_col)), stream.schema[time_col].dataType
        )
        delay_ms = (watermark_delay + _TIE_MARGIN) // timedelta(milliseconds=1)
        stream = stream.withColumn(
            watermark_col, timestamp_micros(epoch_micros(event_time))
        )
        return stream.dropna(subset=watermark_col).withWatermark(
            watermark_col, f"{delay_ms} milliseconds"
        )

    left_df, right_df = add_watermark(left, times[0], "_left_time"), add_watermark(
        right, times[1], "_right_time"
    )
    if spread > 1:
        left_df = left_df.withColumn(
            "_share", explode(sequence(lit(0), lit(spread - 1)))
        )
        right_df = right_df.withColumn(
            "_share", pmod(F.hash(*map(quoted, right_value_cols)), lit(spread))
        )
        join_keys["_share"] = "_share"
    max_gap = f"INTERVAL '{within.total_seconds():.6f}' SECOND"
    time_condition = f"_right_time >= _left_time - {max_gap} AND _right_time <= _left_time + {max_gap}"
    key_conditions = (
        left_df[quoted(left_key)] == right_df[quoted(right_key)]
        for left_key, right_key in join_keys.items()
    )
    joined_df = left_df.join(
        right_df,
        all_of(*key_conditions, time_condition),
        "left" if keep_unpaired else "inner",
    )
    return joined_df.select(
        *(left_df[quoted(name)] for name in left.columns),
        *(right_df[quoted(name)] for name in right_value_cols),
    )
