"""Measure distribution drift between a batch and previously loaded rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    hour,
    inline,
    lit,
    log,
    signum,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loadwright.audits.reconcile import union_source_and_target
from loadwright.functions.rows import quoted_col, payload
from loadwright.scratch import materialize

NUM_QUANTILES = 20
# Numbers within about 0.5% of each other share a bucket.
_STEPS_PER_LOG_UNIT = 200


def _discretize_value(field: StructField) -> Column:
    """Return a struct of a value's text and, for numbers and times, its `step` and `position`.

    `step` is a bucket index on a fixed scale, and `position` is a numeric sort key.
    """
    value, step = quoted_col(field.name), lit(None)
    position = step
    if isinstance(field.dataType, NumericType):
        position = value.cast("double")
        magnitude = (
            floor(log(F.abs(position)) * _STEPS_PER_LOG_UNIT)
            + 1000.0 * _STEPS_PER_LOG_UNIT
        )
        step = signum(position) * coalesce(magnitude, lit(0))
    elif isinstance(field.dataType, (DateType, TimestampNTZType, TimestampType)):
        timestamp = value.cast("timestamp_ntz")
        step = position = unix_date(timestamp.cast("date")) * 24 + hour(timestamp)
    return struct(
        lit(field.name).alias("column_name"),
        step.cast("double").alias("step"),
        position.cast("double").alias("position"),
        value.cast("string").alias("text"),
    )


def _build_histograms(combined_df: DataFrame, fields: list[StructField]) -> DataFrame:
    """Count `batch` and `stored` rows per column and `value`, which may be a range of values."""
    in_batch = col("in_source")
    step = col("step")
    sortable_value = struct("position", "text")
    counts_df = materialize(
        combined_df.select("in_source", inline(array(*map(_discretize_value, fields))))
        .groupBy("column_name", "step", when(step.isNull(), col("text")).alias("value"))
        .agg(
            count_if(in_batch).alias("batch"),
            count_if(~in_batch).alias("stored"),
            F.min(when(step.isNotNull(), sortable_value)).alias("low"),
            F.max(when(step.isNotNull(), sortable_value)).alias("high"),
        )
    ).rows
    # The fixed scale bounds the size of each window partition, regardless of the row count.
    window = Window.partitionBy("column_name")
    running_total = F.sum("stored").over(window.orderBy("step"))
    total = F.sum("stored").over(window)
    lower_quantile = floor(
        try_divide((running_total - col("stored")) * NUM_QUANTILES, total)
    )
    upper_quantile = ceil(try_divide(running_total * NUM_QUANTILES, total))
    bin_bounds = array_distinct(array(F.min("low")["text"], F.max("high")["text"]))
    bins_df = (
        counts_df.where(step.isNotNull())
        .withColumn("bin", lower_quantile + upper_quantile)
        .groupBy("column_name", "bin")
        .agg(array_join(bin_bounds, " to "), F.sum("batch"), F.sum("stored"))
    )
    return (
        counts_df.where(step.isNull())
        .drop("step", "low", "high")
        .union(bins_df.drop("bin"))
    )


def compute_value_drift(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare each column's value distribution between `batch_df` and `stored_df`.

    Numbers and times are binned by NUM_QUANTILES quantiles of the stored rows, plus an underflow
    and an overflow bin. A batch of recent changes always shows high drift in its time columns.

    `distance` is the total variation distance, from 0 to 1: the fraction of batch rows that would
    have to change for the distributions to match. `new_values` counts values found only in the
    batch. `top_value` is the value whose share changed most, as text, with its `batch_share` and
    `stored_share`. Null counts as a value, and an empty side has null shares.
    """
    column_names = payload(batch_df)
    combined_df = union_source_and_target(batch_df, stored_df, column_names)
    histograms_df = _build_histograms(
        combined_df, [combined_df.schema[name] for name in column_names]
    )
    counts = materialize(histograms_df, batch=F.sum("batch"), stored=F.sum("stored"))

    def compute_share(side: str) -> Column:
        n_rows = (counts.metrics[side] or 0) // len(column_names)
        return try_divide(side, lit(n_rows)).alias(f"{side}_share")

    share_diff = F.abs(compute_share("batch") - compute_share("stored"))
    value_drift = struct(
        share_diff, "value", compute_share("batch"), compute_share("stored")
    )
    return (
        counts.rows.groupBy("column_name")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"),
            count_if(col("stored") == 0).alias("new_values"),
            F.max(value_drift).alias("top"),
        )
        .select(
            "column_name",
            F.round("distance", 6).alias("distance"),
            "new_values",
            col("top.value").alias("top_value"),
            "top.batch_share",
            "top.stored_share",
        )
    )
