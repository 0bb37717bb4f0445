"""Sync warehouse tables from their sources using Spark."""

from loadwright.runs.log import Run, RunLog
from loadwright.session import build_session
from loadwright.targets.base import LoadReport
from loadwright.targets.layout import Layout
from loadwright.targets.table import RefusedError, Table
from loadwright.targets.versions import Step

__all__ = [
    "Layout",
    "LoadReport",
    "RefusedError",
    "Run",
    "RunLog",
    "Step",
    "Table",
    "build_session",
]
