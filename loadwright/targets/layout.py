"""Partition tables by key so that a load touches only the partitions containing its keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    concat_ws,
    count,
    date_from_unix_date,
    floor,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from loadwright.functions.rows import quoted_col

RANGE_COLUMN = "_range"
MAX_FITTED_RANGES = 10_000
_TEMPORAL_TYPES = (DateType, TimestampNTZType)


def _to_numeric(schema: StructType, col_name: str) -> Column:
    column = quoted_col(col_name)
    is_temporal = isinstance(schema[col_name].dataType, _TEMPORAL_TYPES)
    return (unix_date(column.cast("date")) if is_temporal else column).cast("double")


def _max_range_count(schema: StructType, col_name: str) -> Column:
    """Return an aggregate expression estimating the maximum number of ranges for a column."""
    data_type = schema[col_name].dataType
    if isinstance(data_type, StringType):
        return approx_count_distinct(quoted_col(col_name))
    if not isinstance(data_type, (IntegralType, DecimalType, *_TEMPORAL_TYPES)):
        return lit(0)
    # Estimate the span as twice the interquartile range, which is robust to sentinel values.
    quartiles = percentile_approx(_to_numeric(schema, col_name), [0.25, 0.75])
    return coalesce(2 * (quartiles[1] - quartiles[0]), lit(0))


@dataclass(frozen=True)
class Layout:
    """Range partitioning of numeric and temporal columns by `widths` (in days if temporal).

    Keys are usually sequential, so a batch touches few ranges. String columns are hash-bucketed
    instead, with the width as the bucket count; this only helps batches with fewer keys than
    buckets. Without widths, the table has one range. `fitted_to` is the row count seen by `fit`.
    """

    widths: Mapping[str, int] = field(default_factory=dict)
    fitted_to: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], rows_per_range: int) -> "Layout":
        """Compute a layout with ranges of about `rows_per_range` rows, splitting `keys` in order."""
        spans = [_max_range_count(df.schema, col_name) for col_name in keys]
        ((row_count, *spans),) = df.agg(count("*"), *spans).collect()
        target_ranges = min(row_count / rows_per_range, MAX_FITTED_RANGES)
        widths = {}
        for col_name, span in zip(keys, spans):
            if (num_ranges := min(span, target_ranges)) > 1:
                is_string = isinstance(df.schema[col_name].dataType, StringType)
                widths[col_name], target_ranges = (
                    math.ceil(num_ranges if is_string else span / num_ranges),
                    target_ranges / num_ranges,
                )
        return cls(widths, row_count)

    def is_outgrown(self, row_count: int, rows_per_range: int) -> bool:
        """Return whether the table has grown enough to refit. Explicit widths are never refitted."""
        if self.widths and self.fitted_to is None:
            return False
        return row_count > max(2 * rows_per_range, 4 * (self.fitted_to or 0))

    def range_of(self, schema: StructType) -> Column:
        """Build a row's partition value from each column's range start, e.g. `2024-03-01_40`."""

        def get_range_start(col_name: str, width: int) -> Column:
            if isinstance(schema[col_name].dataType, StringType):
                return pmod(xxhash64(quoted_col(col_name)), lit(width)).cast("string")
            lower_bound = floor(_to_numeric(schema, col_name) / float(width)) * float(
                width
            )
            if isinstance(schema[col_name].dataType, _TEMPORAL_TYPES):
                return date_from_unix_date(lower_bound.cast("int")).cast("string")
            return lower_bound.try_cast("decimal(38,0)").cast("string")

        range_starts = [
            coalesce(get_range_start(*item), lit("null"))
            for item in sorted(self.widths.items())
        ]
        return concat_ws("_", *range_starts)
