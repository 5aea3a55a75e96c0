"""Build and query history tables (slowly changing dimensions, SCD Type 2).

A history table has one row per version of a key, valid from ``valid_from`` (inclusive) to
``valid_to`` (exclusive). The current (open) version has a null ``valid_to``. The input is a series
of *snapshots*, each a full extract of the source at one point in time. Null keys are treated like
any other value.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewright.expressions import (
    Expression,
    KeyPairs,
    Names,
    as_column,
    as_list,
    as_key_mapping,
)
from tablewright.functions.predicates import comparable
from tablewright.functions.times import timestamp_literal, utc_timestamp
from tablewright.operators.ordering import forward_fill, scan
from tablewright.operators.rows import (
    Order,
    deduplicate,
    paginate_distinct_values,
    latest_per_key,
    ensure_unique_key,
    union_all,
)
from tablewright.periods import EPOCH, TimeLike
from tablewright.session import checkpoint

# Maximum number of snapshots per merge, which bounds the size of each key's window partition.
SNAPSHOTS_PER_MERGE = 1_000


@dataclass(frozen=True)
class ValidityColumns:
    """The names of the start and end columns of a version's validity interval."""

    start: str = "valid_from"
    end: str = "valid_to"

    def is_open(self) -> Column:
        return col(self.end).isNull()

    def contains(self, timestamp: Column) -> Column:
        return (col(self.start) <= timestamp) & (
            self.is_open() | (timestamp < col(self.end))
        )


DEFAULT_VALIDITY_COLUMNS = ValidityColumns()


@dataclass(frozen=True)
class ScdStrategy(ABC):
    """Base class for strategies that derive SCD Type 2 versions from snapshots."""

    key: Names
    _: KW_ONLY
    snapshot_time: str | None = None
    """The snapshot timestamp column. If unset, the input is treated as a single snapshot."""
    keep_snapshot_time: bool = False
    """Store the snapshot timestamp with each version to record which snapshot created it."""
    close_missing: bool = False
    """Close a key's version when it is missing from a snapshot; open a new one if it reappears."""
    start_at_epoch: bool = True
    """Backdate initial versions to 1970 so that older facts still match a version."""
    order_by: Order | None = None
    """The ordering used to deduplicate a key within a snapshot. If unset, duplicates fail."""
    validity: ValidityColumns = DEFAULT_VALIDITY_COLUMNS

    def snapshot_times(
        self, snapshots: DataFrame, after: datetime | None = None
    ) -> Iterator[list[datetime]]:
        """Return the sorted snapshot timestamps later than ``after``, in one batch per merge.

        A null snapshot timestamp raises an error.
        """
        snapshot_ts = self._taken_at(snapshots)
        if after is not None:
            snapshots = snapshots.filter(
                (snapshot_ts > timestamp_literal(after)) | snapshot_ts.isNull()
            )
        return paginate_distinct_values(snapshots, snapshot_ts, SNAPSHOTS_PER_MERGE)

    def build(self, snapshots: DataFrame) -> DataFrame:
        """Build the full history table from a series of snapshots."""
        batches = self.snapshot_times(snapshots)
        history = self.advance(None, snapshots, next(batches, [EPOCH]))
        for times in batches:
            history = checkpoint(history)
            closed_df = history.filter(~self.validity.is_open())
            history = closed_df.unionByName(self.advance(history, snapshots, times))
        return history

    def advance(
        self, history: DataFrame | None, snapshots: DataFrame, times: Sequence[datetime]
    ) -> DataFrame:
        """Apply the snapshots taken at ``times`` to ``history``, or start a new history if None.

        Returns the previously open versions, closed where necessary, and the new versions. Versions
        that were already closed never change and are omitted. This is equivalent to applying the
        snapshots sequentially but runs in a single pass: each key has at most one row per snapshot,
        so window functions over those few rows detect its changes.
        """
        records = self._entries(snapshots, times)
        columns = [name for name in records.columns if name not in ("_at", "_next_at")]
        timeline = self._mark_absences(self._with_history(records, history, times[0]))
        version_starts = self._mark_changes(timeline, columns).filter(
            "_is_first OR _is_change OR _was_gone_at IS NOT NULL"
        )
        versions = self._bound(
            version_starts, self._reaches_back(history is None, times[0])
        )
        return versions.select(*columns, self.validity.start, self.validity.end)

    @property
    def reads_closed_versions(self) -> bool:
        """Whether :meth:`advance` needs closed versions as well as open ones."""
        return False

    @property
    def _in_order(self) -> WindowSpec:
        """A per-key window ordered by snapshot time, with the stored version (null ``_at``) first."""
        return Window.partitionBy(*as_list(self.key)).orderBy("_at")

    def _taken_at(self, snapshots: DataFrame) -> Column:
        name = self.snapshot_time
        if name is None:
            raise ValueError("A series of snapshots needs a snapshot_time column")
        return utc_timestamp(col(name), snapshots.schema[name].dataType)

    def _entries(self, snapshots: DataFrame, times: Sequence[datetime]) -> DataFrame:
        """Return one row per key and snapshot, with that snapshot's timestamp and the next."""
        first = timestamp_literal(times[0])
        last = timestamp_literal(times[-1])
        snapshot_ts = self._taken_at(snapshots) if self.snapshot_time else first
        records = snapshots.withColumn("_at", snapshot_ts).filter(
            col("_at").between(first, last)
        )
        records = self._one_per_snapshot(records, [*as_list(self.key), "_at"])
        if self.snapshot_time and not self.keep_snapshot_time:
            records = records.drop(self.snapshot_time)
        times_sql = (
            "array(" + ", ".join(f"TIMESTAMP_NTZ '{time}'" for time in times) + ")"
        )
        next_snapshot_ts = expr(
            f"get({times_sql}, int(array_position({times_sql}, _at)))"
        )
        return records.withColumn("_next_at", next_snapshot_ts)

    def _with_history(
        self, records: DataFrame, history: DataFrame | None, first_time: datetime
    ) -> DataFrame:
        """Union each key's open version with its snapshot records and add its last close time."""
        null_ts = lit(None).cast("timestamp_ntz")
        records = records.withColumns(
            {self.validity.start: null_ts, "_closed_at": null_ts}
        )
        if history is None:
            return records
        is_open = self.validity.is_open()
        open_df = history.filter(is_open).withColumn(
            "_next_at", timestamp_literal(first_time)
        )
        if not self.reads_closed_versions:
            return union_all([records, open_df], fill_missing=True)
        keys = as_list(self.key)
        close_times = history.filter(~is_open).groupBy(*keys)
        close_times = close_times.agg(F.max(self.validity.end).alias("_closing"))
        return (
            union_all([records, open_df, close_times], fill_missing=True)
            .withColumn("_closed_at", F.max("_closing").over(Window.partitionBy(*keys)))
            .filter("_closing IS NULL")
        )

    def _mark_absences(self, timeline: DataFrame) -> DataFrame:
        """Record when a key went missing, both in a gap before each row and after its last row."""
        close_missing = lit(self.close_missing)
        window = self._in_order
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        expected_at = lag("_next_at").over(window)
        return timeline.withColumns(
            {
                "_is_first": row_number().over(window) == 1,
                "_was_gone_at": when(
                    close_missing & (expected_at != col("_at")), expected_at
                ),
                "_gone_at": when(close_missing, F.last("_next_at").over(full_window)),
            }
        )

    def _bound(self, version_starts: DataFrame, should_backdate: Column) -> DataFrame:
        """Set each version's validity interval, computing the end first and then the start."""
        start = self.validity.start
        end = self.validity.end
        changed_at = self._changed_at(version_starts)
        superseded_at = lead(coalesce("_was_gone_at", changed_at)).over(self._in_order)
        with_end_df = version_starts.withColumn(
            end, coalesce(superseded_at, "_gone_at")
        )

        preceding = self._in_order.rowsBetween(Window.unboundedPreceding, -1)
        has_reappeared = expr(
            "_was_gone_at IS NOT NULL OR (_is_first AND _closed_at IS NOT NULL)"
        )
        starts_at = (
            when(col("_at").isNull(), col(start))
            .when(
                has_reappeared,
                greatest(F.max(end).over(preceding), "_closed_at", changed_at),
            )
            .when(should_backdate, timestamp_literal(EPOCH))
            .otherwise(changed_at)
        )
        return with_end_df.withColumn(start, starts_at)

    def _one_per_snapshot(self, records: DataFrame, key: list[str]) -> DataFrame:
        return ensure_unique_key(records, key, self.order_by)

    @abstractmethod
    def _mark_changes(self, timeline: DataFrame, columns: list[str]) -> DataFrame:
        """Add ``_is_change``, which flags rows that supersede the previously open version."""

    @abstractmethod
    def _changed_at(self, timeline: DataFrame) -> Column:
        """Return the row's effective timestamp."""

    @abstractmethod
    def _reaches_back(self, is_first_load: bool, first_time: datetime) -> Column:
        """Return the condition for backdating a new version to the epoch."""


@dataclass(frozen=True)
class ScdByTime(ScdStrategy):
    """Opens a new version, effective at the source's update timestamp, whenever that increases.

    A null update timestamp is treated as the epoch. Duplicate keys within a snapshot resolve to
    the most recently updated row. Ties between different rows fail unless ``order_by`` is set.
    """

    updated_at: str = "updated_at"

    @property
    def reads_closed_versions(self) -> bool:
        """A reappearing key must not start before its last close time, even if updated earlier."""
        return self.close_missing

    def _one_per_snapshot(self, records: DataFrame, key: list[str]) -> DataFrame:
        if self.order_by is None:
            return latest_per_key(records, key, self.updated_at)
        return deduplicate(
            records, key, [desc(self.updated_at), *as_list(self.order_by)]
        )

    def _mark_changes(self, timeline: DataFrame, columns: list[str]) -> DataFrame:
        window = self._in_order
        if self.close_missing:
            # Restart the window when a key reappears, so earlier update timestamps are ignored.
            timeline = timeline.withColumn(
                "_stay", count("_was_gone_at").over(self._in_order)
            )
            window = Window.partitionBy(*as_list(self.key), "_stay").orderBy("_at")
        updated_at = self._changed_at(timeline)
        previous_max = F.max(updated_at).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return timeline.withColumn("_is_change", updated_at > previous_max)

    def _changed_at(self, timeline: DataFrame) -> Column:
        update_ts = utc_timestamp(
            col(self.updated_at), timeline.schema[self.updated_at].dataType
        )
        return coalesce(update_ts, timestamp_literal(EPOCH))

    def _reaches_back(self, is_first_load: bool, first_time: datetime) -> Column:
        return col("_is_first") & lit(self.start_at_epoch)


@dataclass(frozen=True)
class ScdByColumn(ScdStrategy):
    """Opens a new version, effective at the snapshot timestamp, when a tracked column changes.

    Comparisons are null-safe. Only keys in the initial snapshot are backdated to the epoch.
    """

    columns: Names | None = None
    """The columns to track for changes. Defaults to all columns."""

    def _mark_changes(self, timeline: DataFrame, columns: list[str]) -> DataFrame:
        data_columns = [name for name in columns if name != self.snapshot_time]
        tracked_columns = (
            data_columns if self.columns is None else as_list(self.columns)
        )
        values = struct(
            *(
                comparable(col(c), timeline.schema[c].dataType).alias(c)
                for c in tracked_columns
            )
        )
        return timeline.withColumn(
            "_is_change", values != lag(values).over(self._in_order)
        )

    def _changed_at(self, timeline: DataFrame) -> Column:
        return col("_at")

    def _reaches_back(self, is_first_load: bool, first_time: datetime) -> Column:
        in_first_snapshot = col("_at") == timestamp_literal(first_time)
        return in_first_snapshot & lit(is_first_load and self.start_at_epoch)


def current_versions(
    history: DataFrame, validity: ValidityColumns = DEFAULT_VALIDITY_COLUMNS
) -> DataFrame:
    """Return the current (open) versions."""
    return history.filter(validity.is_open())


def flag_current(
    history: DataFrame,
    open_end: TimeLike | None = None,
    validity: ValidityColumns = DEFAULT_VALIDITY_COLUMNS,
) -> DataFrame:
    """Add ``is_current`` and optionally replace null end times with the ``open_end`` sentinel."""
    default_end = timestamp_literal(open_end) if open_end else lit(None)
    return history.withColumns(
        {
            "is_current": validity.is_open(),
            validity.end: coalesce(validity.end, default_end),
        }
    )


def as_of(
    history: DataFrame,
    timestamps: Sequence[TimeLike],
    validity: ValidityColumns = DEFAULT_VALIDITY_COLUMNS,
) -> DataFrame:
    """Return the versions valid at each timestamp, with that timestamp in the ``as_of`` column."""
    as_of_col = explode(array(*map(timestamp_literal, timestamps))).alias("as_of")
    return history.select(as_of_col, "*").filter(validity.contains(col("as_of")))


def deleted_keys(
    history: DataFrame, key: Names, validity: ValidityColumns = DEFAULT_VALIDITY_COLUMNS
) -> DataFrame:
    """Return the latest version and ``version_count`` of each key that has no open version."""
    keys = as_list(key)
    value_cols = [name for name in history.columns if name not in keys]
    return (
        history.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), struct(validity.end, validity.start)).alias(
                "_last"
            ),
            count("*").alias("version_count"),
            count(validity.end).alias("_closed"),
        )
        .filter("_closed = version_count")
        .select(*keys, "_last.*", "version_count")
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    on: KeyPairs,
    event_time: Expression,
    *,
    keep_unmatched: bool = False,
    validity: ValidityColumns = DEFAULT_VALIDITY_COLUMNS,
) -> DataFrame:
    """Join each fact to the version that was valid at its ``event_time``.

    Facts and versions are unioned and sorted, and the latest version is forward-filled onto each
    fact. This avoids a join explosion on hot keys with long histories. As a result, an overlapping
    version effectively ends when the next one starts. If several versions share a start time, the
    one with the latest end time is used.
    """
    key_map = as_key_mapping(on)
    keys = list(key_map)
    version_cols = [name for name in history.columns if name not in key_map.values()]
    versions = history.filter(validity.contains(col(validity.start))).select(
        *(
            col(history_key).alias(fact_key)
            for fact_key, history_key in key_map.items()
        ),
        struct(*version_cols).alias("_version"),
    )
    versions = checkpoint(versions.dropna(subset=keys))
    start = col("_version")[validity.start]
    end = col("_version")[validity.end]
    union_df = union_all(
        [
            facts.withColumn("_at", as_column(event_time)),
            versions.withColumn("_at", start),
        ],
        fill_missing=True,
    )
    order_by = [
        "_at",
        "_version IS NULL",
        end.isNull(),
        end,
        xxhash64(to_json("_version")),
    ]
    filled_df = scan(
        union_df, keys, order_by, {"_last": forward_fill("_version")}
    ).filter("_version IS NULL")
    is_expired = (col("_last")[validity.end] <= col("_at")).eqNullSafe(True)
    joined_df = filled_df.withColumn("_found", when(~is_expired, col("_last")))
    if not keep_unmatched:
        joined_df = joined_df.filter("_found IS NOT NULL")
    return joined_df.select(*facts.columns, "_found.*")
