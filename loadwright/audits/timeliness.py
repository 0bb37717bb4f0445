"""Timeliness audits: target freshness, late-arriving rows and load lineage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from loadwright.frames import union_with_label, union_all
from loadwright.functions.rows import LOAD_TIMESTAMP, quoted_col
from loadwright.functions.times import (
    truncate_to_second,
    time_literal,
    whole_seconds_between,
)
from loadwright.operators.increments import changed_at_or_after, lookback_start
from loadwright.operators.intervals import max_over_covering_intervals
from loadwright.operators.joins import lookup_join
from loadwright.operators.running import Ordered, min_after
from loadwright.plans.manifests import FULL_LOAD_ENABLED
from loadwright.runs.begin_times import resolve_begin_time, get_historical_begin_times
from loadwright.runs.states import is_succeeded
from loadwright.scratch import materialize


@dataclass(frozen=True)
class TablePair:
    """A source and the target that is incrementally loaded from it using `change_column`."""

    source: DataFrame
    target: DataFrame
    change_column: str


def compute_freshness(
    table_pairs: Mapping[str, TablePair], by: str, as_of: datetime
) -> DataFrame:
    """Compute the lag and pending source row count for each named target and value of `by`.

    Change timestamps after `as_of` are treated as clock errors and ignored. The targets are
    aggregated and materialized first, so Spark can broadcast the aggregates when they are small
    and avoid shuffling the sources.
    """

    def select_change_times(name: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        changed_at = quoted_col(table_pairs[name].change_column)
        valid_changed_at = when(changed_at <= time_literal(as_of), changed_at).alias(
            "changed"
        )
        return df.select(
            lit(name).alias("target_name"),
            quoted_col(by),
            valid_changed_at,
            *extra_columns
        )

    group_keys = ["target_name", by]
    sources = union_all(
        *[select_change_times(name, pair.source) for name, pair in table_pairs.items()]
    )
    targets = union_all(
        *[
            select_change_times(name, pair.target, LOAD_TIMESTAMP)
            for name, pair in table_pairs.items()
        ]
    )
    watermarks = materialize(
        targets.groupBy(*group_keys).agg(
            F.max("changed").alias("target_newest"),
            F.max(LOAD_TIMESTAMP).alias("last_load"),
        )
    ).rows

    changed_at = col("changed")
    target_newest = col("target_newest")
    is_pending = coalesce(changed_at > target_newest, changed_at.isNotNull())
    flagged_sources = lookup_join(sources, watermarks, group_keys).select(
        *group_keys, changed_at, is_pending.alias("is_pending")
    )
    source_newest = F.max(changed_at)
    lag = whole_seconds_between(
        truncate_to_second(F.max(target_newest)), truncate_to_second(source_newest)
    )
    return (
        union_all(flagged_sources, watermarks)
        .groupBy(*group_keys)
        .agg(
            source_newest.alias("source_newest"),
            F.max(target_newest).alias("target_newest"),
            F.max("last_load").alias("last_load"),
            lag.alias("lag_seconds"),
            count_if("is_pending").alias("pending_rows"),
        )
    )


def compute_lookback_coverage(
    df: DataFrame,
    by: str,
    change_column: str,
    arrival_column: str,
    candidate_days: Sequence[int],
    as_of: datetime,
) -> DataFrame:
    """Count the rows each candidate lookback would capture, miss and read, per value of `by`.

    Assumes a daily load at the time of day of `as_of`. A row is captured if it falls within the
    lookback window of the first run after its arrival. `next_batch_rows` is the number of rows
    read by the run at `as_of`.
    """
    time_of_day = as_of - lookback_start(as_of, 0)
    shifted_arrival = quoted_col(arrival_column) - lit(
        time_of_day + timedelta(microseconds=1)
    )
    first_run_day = date_add(shifted_arrival.cast("date"), 1)
    days_needed = datediff(first_run_day, quoted_col(change_column).cast("date"))

    def build_metrics(days: int) -> Column:
        in_next_batch = changed_at_or_after(
            df, change_column, lookback_start(as_of, days)
        )
        return struct(
            lit(days).alias("lookback_days"),
            count_if(col("_days_needed") <= days).alias("n_caught"),
            count_if(col("_days_needed") > days).alias("n_missed"),
            count_if(col("_days_needed").isNull()).alias("n_unknown"),
            count_if(in_next_batch).alias("next_batch_rows"),
        )

    return (
        df.withColumn("_days_needed", days_needed)
        .groupBy(quoted_col(by))
        .agg(array(*map(build_metrics, candidate_days)).alias("figures"))
        .select(quoted_col(by), inline("figures"))
    )


def _get_read_windows(target: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each successful run's read time (`at`), `begin_time` and lower bound (`reach`).

    The result also includes the next, upcoming run.
    """
    loads = (
        trace_lineage({"target": target}, runs)
        .groupBy("run_id")
        .agg(F.max(LOAD_TIMESTAMP))
    )
    begin_time = col("begin_time").try_cast("timestamp_ntz")
    is_full_load = col("full_load_flag") == FULL_LOAD_ENABLED
    past_windows = (
        runs.where(is_succeeded())
        .join(get_historical_begin_times(runs).select("run_id", "begin_time"), "run_id")
        .join(loads.toDF("run_id", "loaded_at"), "run_id", "left")
        .where(begin_time.isNotNull())
        .select(
            coalesce("loaded_at", greatest("started_on", "completed_on")).alias("at"),
            begin_time.alias("begin_time"),
            when(is_full_load, time_literal(datetime.min))
            .otherwise(begin_time)
            .alias("reach"),
        )
    )
    next_begin_time = resolve_begin_time(F.max(when(is_succeeded(), col("started_on"))))
    return past_windows.union(
        runs.agg(time_literal(datetime.max), next_begin_time, next_begin_time)
    ).distinct()


def find_missed_late_rows(
    table_pair: TablePair, arrival_column: str, runs: DataFrame
) -> DataFrame:
    """Count the permanently missed late-arriving rows for each begin time of one job's `runs`.

    A row is assigned to the first successful run that read the source after the row arrived. It is
    missed if neither that run nor a later one could select it, whether by its begin time, a date
    override or a full load. A run's read time is its load timestamp in the target, falling back to
    its end time if it has none.

    Returns `begin_time`, `rows_arrived`, `rows_missed` and `overlap_seconds`, which is how much
    earlier the increment would have had to begin to miss no rows. Rows with a null arrival or
    change timestamp are excluded.
    """
    changed_at = col("changed")
    begin_time = col("begin_time")
    is_read = col("is_read")
    arrivals = (
        table_pair.source.select(
            quoted_col(arrival_column),
            truncate_to_second(quoted_col(table_pair.change_column)),
        )
        .toDF("at", "changed")
        .dropna()
        .groupBy("at", "changed")
        .agg(count("*").alias("n"))
    )
    read_windows = materialize(_get_read_windows(table_pair.target, runs)).rows
    events = union_with_label(
        "is_read", {False: arrivals, True: read_windows}
    ).withColumn("job", lit(0))
    sort_columns = ["at", "is_read", "changed", "begin_time", "reach"]
    timeline = Ordered.of_large_groups(events, ["job"], sort_columns).running(
        next_read=min_after(when(is_read, struct("at", "begin_time"))),
        later_reach=min_after(col("reach")),
    )
    is_missed = changed_at < col("later_reach")
    row_count = coalesce("n", lit(0))
    required_overlap = when(
        is_missed, whole_seconds_between(changed_at, begin_time)
    ).otherwise(0)
    return (
        timeline.rows.withColumn(
            "begin_time", coalesce(begin_time, "next_read.begin_time")
        )
        .groupBy("begin_time")
        .agg(
            F.sum(row_count).alias("rows_arrived"),
            F.sum(when(is_missed, row_count).otherwise(0)).alias("rows_missed"),
            F.max(required_overlap).alias("overlap_seconds"),
        )
    )


def trace_lineage(targets: Mapping[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Return the row count and originating run for each named target and load timestamp.

    A load is attributed to the most recently started run that was active at its load timestamp.
    """
    load_timestamps = {name: df.select(LOAD_TIMESTAMP) for name, df in targets.items()}
    loads = materialize(
        union_with_label("target_name", load_timestamps)
        .groupBy("target_name", LOAD_TIMESTAMP)
        .agg(count("*").alias("n_rows"))
    ).rows
    run = struct("started_on", "run_id", "state")
    matched_runs = max_over_covering_intervals(
        loads, LOAD_TIMESTAMP, runs, "started_on", "completed_on", run
    )
    return loads.join(matched_runs, LOAD_TIMESTAMP, "left").select(
        "target_name",
        LOAD_TIMESTAMP,
        "n_rows",
        "covering.run_id",
        "covering.state",
        "covering.started_on",
    )
