"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `date_format` convert these timestamps through the session time zone, which
shifts values that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    substring_index,
)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_to_local(utc: datetime, zone: str) -> datetime:
    """Convert a UTC datetime to a naive local datetime in `zone`."""
    tz = timezone.utc if zone == "UTC" else ZoneInfo(zone)
    return (
        utc.replace(tzinfo=utc.tzinfo or timezone.utc)
        .astimezone(tz)
        .replace(tzinfo=None)
    )


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal, converting timezone-aware values to UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat(" ")).cast("timestamp_ntz")


def instant_in_zone(timestamp: Column, zone: str) -> Column:
    """Interpret `timestamp` as local time in `zone` and return it as a `timestamp_ltz`."""
    return concat(timestamp.cast("string"), lit(f" {zone}")).cast("timestamp_ltz")


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column) -> Column:
    return truncate_to_day(timestamp) + make_dt_interval(hours=hour(timestamp))


def truncate_to_second(timestamp: Column) -> Column:
    return truncate_to_day(timestamp) + make_dt_interval(
        hours=hour(timestamp), mins=minute(timestamp), secs=second(timestamp)
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")
