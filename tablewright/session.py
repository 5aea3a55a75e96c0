"""Utilities for Spark sessions, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Any other classic session works too."""
    builder = SparkSession.builder.appName("tablewright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a fully parallel stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors can access.

    Local sessions fall back to a temporary directory. On a cluster, it must be configured.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def checkpoint_and_check_any(rows: DataFrame, condition: str) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame and check, in the same job, whether any row matches a condition."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, count_if(expr(condition)).alias("matching"))
    )
    return checkpointed_df, bool(observation.get.get("matching"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block that reads it more than once."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[int, str]] = Counter()
_original_settings: dict[tuple[int, str], str | None] = {}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings within a block.

    Blocks may nest and overlap across threads. The first to enter sets the value, and the
    last to exit restores the original.
    """
    keys = {name: (id(spark), name) for name in settings}
    with _settings_lock:
        for name, key in keys.items():
            if not _settings_ref_counts[key]:
                _original_settings[key] = spark.conf.get(name, None)
                spark.conf.set(name, settings[name])
            _settings_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name, key in keys.items():
                _settings_ref_counts[key] -= 1
                if _settings_ref_counts[key]:
                    continue
                del _settings_ref_counts[key]
                original_value = _original_settings.pop(key)
                if original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def inherit_job_group(
    spark: SparkSession, function: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap a function so that jobs it starts on another thread inherit this thread's job group."""
    return inheritable_thread_target(spark)(function)


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Sequence[Item],
    workers: int,
) -> list[Result]:
    """Apply a function that runs Spark jobs to each item, using up to ``workers`` threads."""
    if workers <= 1 or len(items) <= 1:
        return [function(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inherit_job_group(spark, function), item) for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this library's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
