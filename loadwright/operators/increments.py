"""Incremental load filters and load timestamp assignment."""

from collections.abc import Mapping
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    convert_timezone,
    lit,
    when,
)
from pyspark.sql.types import TimestampType

from loadwright.functions.rows import LOAD_TIMESTAMP, quoted_col, resolve_column_names
from loadwright.functions.times import instant_in_zone, time_literal


def lookback_start(run_time: datetime, days: int) -> datetime:
    """Return midnight `days` calendar days before `run_time`."""
    return datetime.combine(run_time.date(), time.min) - timedelta(days=days)


def start_point(
    run_time: datetime, lookback_days: int | None, begin_time: datetime
) -> datetime:
    """Return the lookback start if `lookback_days` is set and nonzero, otherwise `begin_time`."""
    return lookback_start(run_time, lookback_days) if lookback_days else begin_time


def changed_at_or_after(
    df: DataFrame, change_column: str, cutoff: datetime, zone: str = "UTC"
) -> Column:
    """Build a predicate for rows changed at or after `cutoff`, interpreted in time zone `zone`.

    The predicate is null for a null change time. It compares the unmodified column with a literal,
    so it can be pushed down to Parquet and JDBC sources.
    """
    (column_name,) = resolve_column_names(df, [change_column])
    lower_bound = time_literal(cutoff)
    if isinstance(df.schema[column_name].dataType, TimestampType):
        lower_bound = instant_in_zone(lower_bound, zone)
    return quoted_col(column_name) >= lower_bound


def filter_changed_since(
    df: DataFrame, change_column: str, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return rows changed in [`start`, `end`), excluding those with a null change time."""
    changed_df = df.where(changed_at_or_after(df, change_column, start))
    return (
        changed_df
        if end is None
        else changed_df.where(~changed_at_or_after(df, change_column, end))
    )


def filter_changed_since_local(
    df: DataFrame,
    change_column: str,
    start: datetime,
    zone_column: str,
    zones: Mapping[str, str],
) -> DataFrame:
    """Like `filter_changed_since`, for a change column that holds local wall-clock times.

    `zones` maps the values of `zone_column` to time zones; unmapped values default to UTC. The
    added column `local_begin` is `start` converted from UTC to the row's time zone.
    """
    start_utc = time_literal(start)
    local_begins = {
        value: convert_timezone(lit("UTC"), lit(zone), start_utc)
        for value, zone in zones.items()
    }
    local_begin = coalesce(
        *[
            when(quoted_col(zone_column) == value, begin)
            for value, begin in local_begins.items()
        ],
        start_utc
    )
    # The earliest begin time across all zones is a constant, which allows predicate pushdown.
    earliest_begin = array_min(array(start_utc, *local_begins.values()))
    change_time = quoted_col(change_column)
    return df.withColumn("local_begin", local_begin).where(
        (change_time >= earliest_begin) & (change_time >= col("local_begin"))
    )


def with_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add `_load_timestamp` as the last column, set to `run_time` for the whole batch."""
    return df.drop(LOAD_TIMESTAMP).withColumn(LOAD_TIMESTAMP, time_literal(run_time))
