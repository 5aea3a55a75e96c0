"""Depth and row limits for a model's ``WITH RECURSIVE`` query."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tablewright.errors import RecursionLimitError
from tablewright.session import session_settings

# Maps each limit to its Spark config key and the error condition raised when it is exceeded.
_SPARK_LIMITS = {
    "max_depth": ("spark.sql.cteRecursionLevelLimit", "RECURSION_LEVEL_LIMIT_EXCEEDED"),
    "max_rows": ("spark.sql.cteRecursionRowLimit", "RECURSION_ROW_LIMIT_EXCEEDED"),
}
# Spark replans each iteration and does not reuse broadcasts between them. The driver would collect
# the joined tables on every iteration, so its load would be their size times the recursion depth.
_DISABLE_AUTO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
# These settings are session-wide, so models with their own limits must run one at a time.
_recursion_lock = threading.RLock()


@dataclass(frozen=True)
class Recursion:
    """The maximum depth and row count of a recursive query. ``None`` means unlimited.

    Spark supports only ``UNION ALL`` in recursive CTEs, so a query over a graph that may contain
    cycles must track its path and stop at visited nodes. Each iteration is one distributed join:
    while the model is being built, the session broadcasts only tables with a ``BROADCAST`` hint.
    """

    max_depth: int | None = 100
    max_rows: int | None = None

    @contextmanager
    def enforced(self, spark: SparkSession, model_name: str) -> Iterator[None]:
        """Apply the limits within a block. Exceeding one raises instead of truncating results."""
        limits = {name: getattr(self, name) for name in _SPARK_LIMITS}
        settings = {
            _SPARK_LIMITS[k][0]: str(-1 if v is None else v) for k, v in limits.items()
        }
        with _recursion_lock, session_settings(
            spark, settings | _DISABLE_AUTO_BROADCAST_SETTINGS
        ):
            try:
                yield
            except (Py4JJavaError, PySparkException) as error:
                for name, (_, error_condition) in _SPARK_LIMITS.items():
                    if error_condition in str(error):
                        raise RecursionLimitError(
                            model_name, name, limits[name]
                        ) from error
                raise
