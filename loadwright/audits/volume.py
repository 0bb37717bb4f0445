"""Forecast daily row counts to size loads and detect unusually low volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from loadwright.functions.rows import quoted_col
from loadwright.scratch import materialize

RECENT_DAYS = 28


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def forecast_volume(
    df: DataFrame, by: str, arrival_column: str, first_day: date, days: int
) -> DataFrame:
    """Forecast the daily row count per value of `by` for `days` days starting at `first_day`.

    The forecast uses all rows before `first_day` and no later ones. Each prediction is the weekday's
    baseline, scaled by the ratio of the last four weeks' average to the historical average. The
    baseline is a trimmed mean that excludes the weekday's highest and lowest counts, so a single
    promotion or outage does not skew it.

    Returns `by`, `load_date`, `actual_rows` and `predicted_rows`.
    """
    last_day = first_day + timedelta(days=days - 1)
    arrival_date = quoted_col(arrival_column).cast("date")
    daily_counts = materialize(
        df.dropna(subset=[by, arrival_column])
        .where(arrival_date <= _date_literal(last_day))
        .groupBy(quoted_col(by), arrival_date.alias("load_date"))
        .agg(count("*").alias("actual_rows"))
    ).rows
    # From here on, each group has one row per day regardless of its input size.
    series = (
        daily_counts.groupBy(quoted_col(by))
        .agg(F.min("load_date").alias("first_seen"))
        .where(col("first_seen") < _date_literal(first_day))
        .withColumn(
            "load_date", explode(sequence("first_seen", _date_literal(last_day)))
        )
        .join(daily_counts, [by, "load_date"], "left")
        .fillna(0, ["actual_rows"])
    )

    load_date = col("load_date")
    past_count = when(load_date < _date_literal(first_day), col("actual_rows"))
    recent_count = when(
        load_date >= _date_literal(first_day - timedelta(days=RECENT_DAYS)), past_count
    )
    group_window = Window.partitionBy(quoted_col(by))
    weekday_window = Window.partitionBy(quoted_col(by), weekday(load_date))
    n_weeks = count(past_count).over(weekday_window)
    trimmed_sum = (
        F.sum(past_count).over(weekday_window)
        - F.max(past_count).over(weekday_window)
        - F.min(past_count).over(weekday_window)
    )
    baseline = coalesce(
        when(n_weeks > 3, trimmed_sum / (n_weeks - 2)),
        avg(past_count).over(weekday_window),
        avg(past_count).over(group_window),
    )
    trend = coalesce(
        try_divide(
            avg(recent_count).over(group_window), avg(past_count).over(group_window)
        ),
        lit(1.0),
    )
    return series.select(
        quoted_col(by),
        "load_date",
        "actual_rows",
        (baseline * trend).alias("predicted_rows"),
    ).where(load_date >= _date_literal(first_day))
