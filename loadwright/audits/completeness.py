"""Completeness checks that detect missing rows in the warehouse without reading the source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_subtract

from loadwright.frames import union_with_label
from loadwright.functions.rows import (
    LOAD_TIMESTAMP,
    quoted_col,
    columns,
    select_non_null_keys,
)
from loadwright.operators.running import Ordered, max_before


def find_sequence_gaps(
    df: DataFrame, by: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the gaps between each group's minimum and maximum `sequence_column` values.

    The result has `by`, `first_missing`, `last_missing` and `n_missing`. Missing values are never
    enumerated, so a large outlier adds no cost. Rows with a null in `by` or `sequence_column` are
    ignored.
    """
    current = quoted_col(sequence_column)
    previous = col("_previous")
    sequence_df = select_non_null_keys(df, [*by, sequence_column]).distinct()
    ordered = Ordered.of_large_groups(sequence_df, by, [sequence_column]).running(
        _previous=max_before(current)
    )
    return ordered.rows.where(current > previous + 1).select(
        *columns(by),
        (previous + 1).alias("first_missing"),
        (current - 1).alias("last_missing"),
        try_subtract(current - 1, previous).alias("n_missing"),
    )


def find_orphan_references(
    targets: Mapping[str, DataFrame], parent_keys_df: DataFrame
) -> DataFrame:
    """Return the foreign key values in `targets` missing from the single-column `parent_keys_df`.

    Each value is reported per target with its `n_rows`, `first_load` and `last_load`. Rows are
    aggregated before the join, so even a heavily skewed key is looked up only once per target.
    """
    (join_key,) = parent_keys_df.columns
    required_columns = columns([join_key, LOAD_TIMESTAMP])
    references = {name: df.select(*required_columns) for name, df in targets.items()}
    return (
        union_with_label("target_name", references)
        .where(quoted_col(join_key).isNotNull())
        .groupBy(quoted_col(join_key), "target_name")
        .agg(
            count("*").alias("n_rows"),
            F.min(LOAD_TIMESTAMP).alias("first_load"),
            F.max(LOAD_TIMESTAMP).alias("last_load"),
        )
        .join(parent_keys_df.distinct(), join_key, "left_anti")
    )
