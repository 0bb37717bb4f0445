"""Persistent log of job runs."""

import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql.types import StructType

from loadwright.frames import create_small_df
from loadwright.runs.begin_times import (
    DEFAULT_BEGIN_TIME,
    NO_OVERRIDE,
    begin_time,
    parse_override,
)
from loadwright.runs.states import RUNNING
from loadwright.targets.compaction import compact, scattered_parts
from loadwright.targets.layout import Layout
from loadwright.targets.table import Table

# Compact the log once this many of its directories are eligible for merging.
MAX_SCATTERED = 64

RUN_LOG_SCHEMA = (
    "run_id bigint, job_name string, state string, started_on timestamp_ntz, "
    "completed_on timestamp_ntz, attempt int, environment string, full_load_flag string, "
    "incremental_date string, workers int, error_message string, dag_id string, "
    "dag_run_id string, task_id string"
)


@dataclass(frozen=True)
class Run:
    """A job run, with its arguments, the scheduler task that triggered it and its outcome.

    Timestamps are in UTC. `incremental_date` is rejected unless it is 'N' or a valid timestamp.
    """

    job_name: str
    started_on: datetime
    full_load_flag: str = "N"
    incremental_date: str = NO_OVERRIDE
    environment: str = "PROD"
    dag_id: str | None = None
    dag_run_id: str | None = None
    task_id: str | None = None
    state: str = RUNNING
    completed_on: datetime | None = None
    error_message: str | None = None
    run_id: int = field(default_factory=lambda: uuid.uuid4().int >> 65)

    def __post_init__(self) -> None:
        parse_override(self.incremental_date)


class RunLog:
    """A run history table that multiple jobs can append to."""

    def __init__(self, table: Table):
        self.table = table

    def begin_time(self, job_name: str) -> datetime:
        """Return the lower time bound for the job's next incremental load."""
        if not self.table.exists():
            return DEFAULT_BEGIN_TIME
        return begin_time(self.table.read(), job_name)

    def record(self, run: Run) -> None:
        """Append `run` to the log, with nulls for any columns it does not provide.

        Recent runs are periodically compacted into one directory per 28 days, so that reads and
        appends do not slow down as the log grows.
        """
        schema = self.table.version().schema or StructType.fromDDL(RUN_LOG_SCHEMA)
        values = asdict(run)
        row = [values.get(name) for name in schema.names]
        self.table.append(create_small_df(self.table.spark, [row], schema))
        if len(scattered_parts(self.table.version())) >= MAX_SCATTERED:
            compact(self.table, Layout({"started_on": 28}))
