"""Begin times (watermarks) for incremental loads: the start of the job's latest successful run.

Using the start rather than the end means that changes made during a run are read again by the
next one, and are never missed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from loadwright.functions.times import (
    truncate_to_second,
    time_literal,
    format_timestamp,
)
from loadwright.operators.running import Ordered, max_before
from loadwright.plans.manifests import get_manifest_name
from loadwright.runs.states import is_succeeded

# The begin time for a job that has never succeeded, and the sentinel value for no override.
DEFAULT_BEGIN_TIME = datetime(2024, 1, 1)
NO_OVERRIDE = "N"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_override(incremental_date: str) -> datetime | None:
    """Parse a job's incremental date as a begin time override, or return None if it is 'N'."""
    if incremental_date == NO_OVERRIDE:
        return None
    try:
        return datetime.strptime(incremental_date, TIME_FORMAT)
    except (TypeError, ValueError):
        raise ValueError(
            f"the incremental date must be N or yyyy-MM-dd HH:mm:ss, not {incremental_date!r}"
        ) from None


def resolve_begin_time(last_success_start: Column) -> Column:
    """Return the latest successful run's start truncated to the second, or the default if null."""
    return coalesce(
        truncate_to_second(last_success_start), time_literal(DEFAULT_BEGIN_TIME)
    )


def begin_time(runs: DataFrame, job_name: str) -> datetime:
    """Return the begin time of a job's next incremental load."""
    successful_runs = runs.where((col("job_name") == job_name) & is_succeeded())
    return successful_runs.agg(resolve_begin_time(F.max("started_on"))).collect()[0][0]


def get_begin_times(runs: DataFrame) -> DataFrame:
    """Return `manifest_name`, `n_succeeded`, `begin_time` and its `is_default` flag per job."""
    job_stats = runs.groupBy("job_name").agg(
        count_if(is_succeeded()).alias("n_succeeded"),
        F.max(when(is_succeeded(), col("started_on"))).alias("last_success"),
    )
    return job_stats.select(
        "job_name",
        get_manifest_name(col("job_name")).alias("manifest_name"),
        "n_succeeded",
        resolve_begin_time(col("last_success")).alias("begin_time"),
        col("last_success").isNull().alias("is_default"),
    )


def get_historical_begin_times(runs: DataFrame) -> DataFrame:
    """Return the begin time that each past run used, as a string, and its `basis`.

    The basis is 'override' if the run was given an incremental date, 'previous_run' if another run
    of the job had succeeded by the time it started, and otherwise 'default'.
    """
    started_on = col("started_on")
    completed_on = col("completed_on")
    run_columns = (
        "job_name",
        "run_id",
        "started_on",
        "completed_on",
        "incremental_date",
    )
    events = runs.select(
        *run_columns,
        (is_succeeded() & completed_on.isNotNull()).alias("counts"),
        lit(True).alias("is_start"),
    )
    start_events = events.withColumn("at", started_on)
    end_events = events.where("counts").withColumns(
        {"is_start": lit(False), "at": completed_on}
    )

    # A successful run with completed_on <= started_on can match itself. In that case, fall back
    # to the successful runs that both started and completed before it.
    is_end = ~col("is_start")
    is_later_event = col("counts") & (is_end == (completed_on > started_on))
    timeline = Ordered.of(
        start_events.union(end_events), ["job_name"], ["at", "is_start", "run_id"]
    ).running(
        latest=max_before(when(is_end, struct(started_on, "run_id"))),
        latest_other=max_before(when(is_later_event, started_on)),
    )
    last_success_start = when(
        col("latest.run_id") == col("run_id"), col("latest_other")
    ).otherwise(col("latest.started_on"))

    has_override = col("incremental_date") != NO_OVERRIDE
    return timeline.rows.where("is_start").select(
        "run_id",
        "job_name",
        when(has_override, "override")
        .when(last_success_start.isNotNull(), "previous_run")
        .otherwise("default")
        .alias("basis"),
        when(has_override, col("incremental_date"))
        .otherwise(format_timestamp(resolve_begin_time(last_success_start)))
        .alias("begin_time"),
    )
