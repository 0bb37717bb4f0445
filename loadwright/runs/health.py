"""Job health metrics: outcomes, durations, outages, overlapping runs and data gaps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from loadwright.functions.times import seconds_between, time_literal
from loadwright.operators.running import (
    Ordered,
    max_after,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from loadwright.plans.manifests import (
    APPEND_MODE,
    FULL_LOAD_ENABLED,
    entries,
    get_manifest_name,
)
from loadwright.runs.states import failed, last_run, is_succeeded


def _compute_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute the exact nearest-rank median and p95 duration of each job's successful runs."""
    seconds = seconds_between(col("started_on"), col("completed_on")).alias("seconds")
    durations = runs.where(is_succeeded() & (seconds >= 0)).select(
        "job_name", seconds, "run_id"
    )
    ranked = Ordered.of(durations, ["job_name"], ["seconds", "run_id"]).running(
        shorter=sum_before(lit(1)), longer=sum_after(lit(1))
    )
    rank = col("shorter") + 1

    def percentile(percent: int) -> Column:
        is_at_or_above = rank * 100 >= (rank + col("longer")) * percent
        return F.min(when(is_at_or_above, col("seconds"))).cast("double")

    return ranked.rows.groupBy("job_name").agg(
        percentile(50).alias("median_seconds"), percentile(95).alias("p95_seconds")
    )


def summarize_job_health(runs: DataFrame) -> DataFrame:
    """Return outcome counts, success rate, duration percentiles and latest state for each job."""
    outcomes = runs.groupBy("job_name").agg(
        count("*").alias("n_runs"),
        count_if(is_succeeded()).alias("n_succeeded"),
        count_if(failed()).alias("n_failed"),
        last_run().alias("last"),
    )
    n_finished = col("n_succeeded") + col("n_failed")
    return outcomes.join(
        _compute_duration_percentiles(runs), "job_name", "left"
    ).select(
        "job_name",
        "n_runs",
        "n_succeeded",
        "n_failed",
        try_divide("n_succeeded", n_finished).alias("success_rate"),
        "median_seconds",
        "p95_seconds",
        col("last.state").alias("last_state"),
        col("last.started_on").alias("last_started_on"),
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive job failures, with the previous and next success.

    Runs that neither succeeded nor failed are ignored.
    """
    finished = runs.where(is_succeeded() | failed()).select(
        "job_name", "started_on", "run_id", is_succeeded().alias("is_success")
    )
    sort_key = struct("started_on", "run_id")
    is_success = col("is_success")
    timeline = Ordered.of(finished, ["job_name"], ["started_on", "run_id"]).running(
        last_success=max_before(when(is_success, sort_key)),
        recovered_on=min_after(when(is_success, col("started_on"))),
    )
    return (
        timeline.rows.where(~is_success)
        .groupBy("job_name", "last_success", "recovered_on")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n_failures"))
        .select(
            "job_name",
            col("first.run_id").alias("first_run_id"),
            col("first.started_on").alias("began_on"),
            "n_failures",
            col("last_success.started_on").alias("last_success_on"),
            "recovered_on",
        )
    )


def find_overlapping_runs(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the runs that overlap other runs of the same job, with their overlap counts.

    A run is active over the interval [start, end); runs still in progress end at `as_of`.
    No self-join is needed: the overlap count is the number of other runs started before a run's
    end minus those that ended by its start, and both are running counts over the job's events.
    """
    start = col("started_on")
    end = coalesce("completed_on", time_literal(as_of))
    # Break timestamp ties as ends, then starts, then probes that read the counts at a run's start.
    end_kind, start_kind, probe_kind = 0, 1, 2
    event_structs = [
        struct(event_time.alias("at"), lit(kind).alias("kind"))
        for event_time, kind in (
            (end, end_kind),
            (start, start_kind),
            (start, probe_kind),
        )
    ]
    events = runs.where(end > start).select(
        "job_name", "run_id", inline(array(*event_structs))
    )

    kind = col("kind")
    timeline = Ordered.of(events, ["job_name"], ["at", "kind", "run_id"]).running(
        started=sum_before((kind == start_kind).cast("int")),
        ended=sum_before((kind == end_kind).cast("int")),
    )

    def get_value_at(event_kind: int, column_name: str) -> Column:
        return F.max(when(kind == event_kind, col(column_name)))

    return (
        timeline.rows.where(kind != start_kind)
        .groupBy("run_id", "job_name")
        .agg(
            get_value_at(probe_kind, "at").alias("started_on"),
            (
                get_value_at(end_kind, "started")
                - get_value_at(probe_kind, "ended")
                - 1
            ).alias("n_overlaps"),
            (
                get_value_at(probe_kind, "started")
                - get_value_at(probe_kind, "ended")
                - 1
            ).alias("active_at_start"),
        )
        .where(col("n_overlaps") > 0)
    )


def find_lookback_gaps(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Find time ranges that were missed because a job paused for longer than a lookback window.

    Returns one row per successful run and manifest entry whose lookback window starts (`gap_to`)
    after the previous successful run started (`gap_from`). `healed` is true if a later full load
    backfilled the gap.
    """
    is_full_load = col("full_load_flag").eqNullSafe(FULL_LOAD_ENABLED)
    successes = runs.where(is_succeeded()).select(
        "job_name", "started_on", "run_id", is_full_load.alias("is_full")
    )
    timeline = Ordered.of(successes, ["job_name"], ["started_on", "run_id"]).running(
        gap_from=max_before(col("started_on")), healed=max_after(col("is_full"))
    )
    run_date = col("started_on").cast("date")
    lookback_days = col("lookback_days")
    days_since_success = datediff(run_date, col("gap_from").cast("date"))
    runs_after_pause = timeline.rows.where(
        ~col("is_full") & (days_since_success > 1)
    ).withColumn("manifest_name", get_manifest_name(col("job_name")))
    lookback_entries = entries(manifests).where(
        (col("load_type") == APPEND_MODE) & (lookback_days > 0)
    )
    return (
        runs_after_pause.join(lookback_entries, "manifest_name")
        .where(days_since_success > lookback_days)
        .select(
            "run_id",
            "entry_no",
            "job_name",
            "target_tname",
            "gap_from",
            date_sub(run_date, lookback_days).cast("timestamp_ntz").alias("gap_to"),
            coalesce("healed", lit(False)).alias("healed"),
        )
    )
