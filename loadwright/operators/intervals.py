"""Point-in-interval lookups that avoid a cross join."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from loadwright.functions.times import seconds_between, time_literal
from loadwright.operators.joins import lookup_join

# Microseconds since the year 1 stay below 2 ** 59 through the end of the year 9999.
_MAX_LEVEL = 59


def _to_microseconds(timestamp: Column) -> Column:
    return (seconds_between(time_literal(datetime.min), timestamp) * 1_000_000).cast(
        "bigint"
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL))))


def _bin_index(micros: Column) -> Column:
    return call_function("shiftright", micros, col("level"))


def max_over_covering_intervals(
    times_df: DataFrame,
    time_column: str,
    intervals_df: DataFrame,
    start_column: str,
    end_column: str,
    value: Column,
) -> DataFrame:
    """Return the maximum `value` over the intervals containing each distinct timestamp.

    Both endpoints are inclusive, and a null end is unbounded. The result has `time_column` and
    `covering`; timestamps outside every interval are omitted.

    Time is divided into bins whose widths are powers of two. An interval decomposes into at most
    two bins of each width, and a timestamp falls in exactly one bin of each width. Intervals are
    aggregated to one row per bin before the join, so the cost is linear regardless of their length
    or overlap.
    """
    exclusive_end = coalesce(_to_microseconds(col(end_column)) + 1, lit(2**_MAX_LEVEL))
    bounds_df = intervals_df.select(
        _to_microseconds(col(start_column)).alias("first"),
        exclusive_end.alias("past_end"),
        value.alias("covering"),
    )
    low = _bin_index(col("first") - 1) + 1
    high = _bin_index(col("past_end"))
    boundary_bins = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    interval_bins_df = (
        _explode_levels(bounds_df)
        .where(low < high)
        .select("level", explode(boundary_bins).alias("cell"), "covering")
        .dropna(subset=["cell"])
        .groupBy("level", "cell")
        .agg(F.max("covering").alias("covering"))
    )
    points_df = _explode_levels(times_df.select(time_column).distinct())
    point_bins_df = points_df.withColumn(
        "cell", _bin_index(_to_microseconds(col(time_column)))
    )
    matched_df = lookup_join(
        point_bins_df, interval_bins_df, ["level", "cell"], "inner"
    )
    return matched_df.groupBy(time_column).agg(F.max("covering").alias("covering"))
