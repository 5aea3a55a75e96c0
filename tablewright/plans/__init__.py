"""Models, their kinds, and projects that load them in dependency order."""

from tablewright.plans.arrivals import restate_changed_files
from tablewright.plans.changes import ForwardOnly, Rollout, diff_environments
from tablewright.plans.freshness import Reason
from tablewright.plans.kinds import (
    Append,
    Custom,
    Embedded,
    Full,
    History,
    Kind,
    Microbatch,
    Partitions,
    Refreshed,
    Run,
    Stored,
    TimeRange,
    UniqueKey,
    View,
)
from tablewright.plans.managed import Managed
from tablewright.plans.models import Model, model
from tablewright.plans.project import Inspection, Load, Project
from tablewright.plans.recursion import Recursion

__all__ = [
    "Append",
    "Custom",
    "Embedded",
    "ForwardOnly",
    "Full",
    "History",
    "Inspection",
    "Kind",
    "Load",
    "Managed",
    "Microbatch",
    "Model",
    "Partitions",
    "Project",
    "Reason",
    "Recursion",
    "Refreshed",
    "Rollout",
    "Run",
    "Stored",
    "TimeRange",
    "UniqueKey",
    "View",
    "diff_environments",
    "model",
    "restate_changed_files",
]
