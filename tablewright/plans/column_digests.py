"""Canonical representations of column expressions that are stable across processes.

A column's ``repr`` is unsuitable for hashing. It omits ``DISTINCT``, literal types and UDF code,
and it includes memory addresses and IDs that Spark generates per session.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession

_LAMBDA_VARIABLE_PATTERN = re.compile(r"lambda '([xyz]_\d+)")
_LITERAL_OR_VARIABLE_PATTERN = re.compile(r"'(?:[^'\\]|\\.)*'|\b[xyz]_\d+\b")
_CALL_PATTERN = re.compile(r"\((distinct )?")
_NUMBERED_CALL_MARKER = ")#"


def column_digest_parts(column: Column) -> list[Any]:
    """Return a column's normalized SQL, the ``DISTINCT`` flag of each call, and its Python UDFs."""
    expression = SparkSession.active()._jsparkSession.expression(column._jc)
    expr_string = expression.toString()
    variables = dict.fromkeys(_LAMBDA_VARIABLE_PATTERN.findall(expr_string))
    aliases = {name: f"<{index}>" for index, name in enumerate(variables)}
    sql = _LITERAL_OR_VARIABLE_PATTERN.sub(
        lambda match: aliases.get(match[0], match[0]), expression.sql()
    )
    return [sql, _CALL_PATTERN.findall(expr_string), *_extract_python_udfs(expression)]


def _extract_python_udfs(expression: JavaObject) -> Iterator[Any]:
    """Yield the function and return type of each UDF by unpickling its serialized command."""
    if _NUMBERED_CALL_MARKER not in expression.toString():
        return
    if expression.nodeName().startswith("PythonUD"):
        command = pickle.loads(expression.func().command().unsafeArray())
        # PySpark wraps large functions in a broadcast variable.
        yield getattr(command, "value", command)
    children = expression.children()
    for index in range(children.size()):
        yield from _extract_python_udfs(children.apply(index))
