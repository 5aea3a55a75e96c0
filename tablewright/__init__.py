"""Build analytical tables on Apache Spark and keep them correct as source data changes."""

from tablewright.operators.timerange import TimeColumn
from tablewright.periods import Period, Unit
from tablewright.plans import Model, Project, model
from tablewright.session import build_session
from tablewright.tables import Environment, Layout, Table, Warehouse

__all__ = [
    "Environment",
    "Layout",
    "Model",
    "Period",
    "Project",
    "Table",
    "TimeColumn",
    "Unit",
    "Warehouse",
    "build_session",
    "model",
]
