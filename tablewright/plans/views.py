"""Render a model's query as self-contained SQL for use in a catalog view."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tablewright.expressions import as_schema, quoted
from tablewright.plans.models import VARIABLE_PATTERN, Model


def render_standalone_sql(
    spark: SparkSession, model: Model, relations: Mapping[str, str]
) -> str:
    """Render a SQL model with inputs and variables substituted, cast to its declared schema."""

    def to_sql_literal(value: Any) -> str:
        sql = spark._jsparkSession.expression(lit(value)._jc).sql()
        return sql.replace("{", "{{").replace("}", "}}")

    def substitute_variable(match: re.Match) -> str:
        return (
            to_sql_literal(model.variables[match[1]])
            if match[1] in model.variables
            else match[0]
        )

    if model.labels:
        raise ValueError(
            f"A view belongs to no run, so it cannot hold the labels of {model.name}"
        )
    query = VARIABLE_PATTERN.sub(substitute_variable, model.query).format(**relations)
    if model.columns is None:
        return query
    with model.declared_functions(spark):
        query_columns = {
            name.lower(): quoted(name) for name in spark.sql(query).columns
        }
    types = {
        column.name: column.dataType.simpleString()
        for column in as_schema(model.columns)
    }
    casts = (
        f"CAST({query_columns.get(n.lower(), 'NULL')} AS {types[n]}) {quoted(n)}"
        for n in types
    )
    return f"SELECT {', '.join(casts)} FROM ({query}\n)"
