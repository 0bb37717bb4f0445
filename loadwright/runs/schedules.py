"""Job schedule analysis: overdue jobs and peak concurrent worker usage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from loadwright.functions.times import (
    truncate_to_day,
    time_literal,
    whole_seconds_between,
)
from loadwright.operators.running import Ordered, sum_before
from loadwright.runs.states import last_run


def find_overdue_jobs(
    runs: DataFrame, as_of: datetime, missed_runs: int = 3
) -> DataFrame:
    """Find jobs that have not started for more than `missed_runs` times their mean interval.

    A job that is no longer triggered never fails, so it raises no failure alert. The mean interval
    is taken over a job's `n_starts` starts, excluding retries. These jobs get the `status`
    'overdue'. Jobs with too few starts to compute an interval are included as 'rhythm_unknown'.
    """
    now = time_literal(as_of)
    started = col("started_on")
    first_attempt_start = when(coalesce("attempt", lit(0)) == 0, started)
    job_stats = (
        runs.where(started <= now)
        .groupBy("job_name")
        .agg(
            count(first_attempt_start).alias("n_starts"),
            whole_seconds_between(
                F.min(first_attempt_start), F.max(first_attempt_start)
            ).alias("span"),
            last_run().alias("last"),
        )
    )
    mean_interval = when(
        col("n_starts") > 1, floor(try_divide("span", col("n_starts") - 1))
    )
    seconds_since_start = whole_seconds_between(col("last.started_on"), now)
    status = when(mean_interval.isNull(), "rhythm_unknown").when(
        seconds_since_start > mean_interval * missed_runs, "overdue"
    )
    return job_stats.where(status.isNotNull()).select(
        "job_name",
        status.alias("status"),
        "n_starts",
        col("last.started_on").alias("last_started_on"),
        col("last.state").alias("last_state"),
        mean_interval.alias("usual_gap_seconds"),
        seconds_since_start.alias("silent_seconds"),
    )


def compute_daily_worker_peaks(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Compute peak concurrent workers per environment for each day with any worker usage.

    A run uses its workers over the interval [start, end); runs still in progress end at `as_of`.
    The result has `environment`, `day`, `n_starts`, `peak_workers` and `peak_at` (when the peak was
    first reached). Runs without a positive duration and worker count are ignored.
    """
    start = col("started_on")
    end = coalesce("completed_on", time_literal(as_of))
    workers = col("workers")

    def make_event(event_time: Column, delta: Column) -> Column:
        return struct(event_time.alias("at"), delta.alias("change"))

    valid_runs = runs.where((end > start) & (workers > 0))
    # Add an event at each midnight, since a day's peak may come from runs started on earlier days.
    midnight_events = (
        valid_runs.select("environment", start.cast("date"), end.cast("date"))
        .toDF("environment", "first", "last")
        .distinct()
        .select("environment", explode(sequence("first", "last")).alias("day"))
        .select("environment", truncate_to_day(col("day")), lit(0))
    )
    worker_deltas = inline(array(make_event(start, workers), make_event(end, -workers)))
    net_deltas = (
        valid_runs.select("environment", worker_deltas)
        .union(midnight_events)
        .groupBy("environment", "at")
        .agg(
            F.sum("change").alias("net"), count_if(col("change") > 0).alias("n_starts")
        )
    )
    timeline = Ordered.of_large_groups(net_deltas, ["environment"], ["at"]).running(
        before=sum_before(col("net"))
    )
    peak = F.min(struct((-col("before") - col("net")).alias("negated"), "at"))
    return (
        timeline.rows.where(col("before") + col("net") > 0)
        .groupBy("environment", col("at").cast("date").alias("day"))
        .agg(
            F.sum("n_starts").alias("n_starts"),
            (-peak["negated"]).alias("peak_workers"),
            peak["at"].alias("peak_at"),
        )
    )
