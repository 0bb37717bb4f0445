"""Detect changes by comparing source and target rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
)

from loadwright.functions.rows import columns, comparison_key, is_non_null_key, payload
from loadwright.operators.joins import lookup_join

STORED_ROWS = "_stored_rows"
CHANGED_COLUMNS = "_changed_columns"


def find_changed_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that are missing, duplicated or different in the target.

    The comparison is null-safe, and `keys` should be unique in `source_df`. Two columns are added:
    `_stored_rows` counts the target rows with the same key, and `_changed_columns` lists the
    columns that differ when there is exactly one match.
    """
    value_columns = payload(source_df, without=keys)
    target_values = struct(
        *[comparison_key(target_df, name).alias(name) for name in value_columns]
    )
    target_summary_df = (
        target_df.where(is_non_null_key(keys))
        .groupBy(*columns(keys))
        .agg(count("*").alias(STORED_ROWS), any_value(target_values).alias("_stored"))
    )
    diff_exprs = [
        when(~comparison_key(source_df, name).eqNullSafe(col("_stored")[name]), name)
        for name in value_columns
    ]
    n_stored = coalesce(col(STORED_ROWS), lit(0))
    changed_columns = array_compact(array(*diff_exprs).cast("array<string>"))
    return (
        lookup_join(source_df, target_summary_df, keys)
        .withColumns(
            {
                STORED_ROWS: n_stored,
                CHANGED_COLUMNS: when(n_stored == 1, changed_columns),
            }
        )
        .where((col(STORED_ROWS) != 1) | (size(CHANGED_COLUMNS) > 0))
        .drop("_stored")
    )
