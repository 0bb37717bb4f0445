"""Run states. Matching is exact; an unknown state counts as neither success nor failure."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
FAILURE_STATES = (FAILED, "ERROR", "TIMEOUT", "STOPPED")


def is_succeeded() -> Column:
    return col("state") == SUCCEEDED


def failed() -> Column:
    return col("state").isin(*FAILURE_STATES)


def last_run() -> Column:
    """Aggregate to a struct of the latest run's `started_on`, `run_id` and `state`."""
    return F.max(struct("started_on", "run_id", "state"))
