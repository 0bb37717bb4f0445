"""Operations on tables with multiple record versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from loadwright.frames import union_all
from loadwright.functions.rows import (
    LOAD_TIMESTAMP,
    quoted_col,
    columns,
    comparison_key,
)
from loadwright.operators.joins import lookup_join
from loadwright.operators.running import Ordered, max_before, min_after, sum_before


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest records per key by `order_by`, nulls lowest, keeping ties and duplicates.

    The latest version is found by aggregation and joined back, to avoid sorting a key in one task.
    The lookup side of that join holds only keys with multiple rows, of which there are usually few.
    """
    version = struct(*columns(order_by))
    latest_versions_df = (
        df.groupBy(*columns(keys))
        .agg(when(count("*") > 1, F.max(version)).alias("_newest"))
        .where(col("_newest").isNotNull())
    )
    is_latest = coalesce(version == col("_newest"), lit(True))
    return lookup_join(df, latest_versions_df, keys).where(is_latest).drop("_newest")


def history(
    loads: Sequence[DataFrame], keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from record snapshots.

    Snapshots are deduplicated by key and load timestamp, with later `loads` taking precedence.
    A version starts at a key's first snapshot and whenever a tracked column differs from the
    previous snapshot. The result has the keys, `version_no`, the tracked columns,
    `valid_from`, `valid_to` and `is_current`.
    """
    tracked_values = struct(*columns(tracked_columns)).alias("_values")
    ranked_df = union_all(
        *[
            load_df.select(
                *columns(keys), LOAD_TIMESTAMP, tracked_values, lit(rank).alias("_rank")
            )
            for rank, load_df in enumerate(loads)
        ]
    )
    snapshots_df = (
        ranked_df.groupBy(*columns(keys), LOAD_TIMESTAMP)
        .agg(max_by("_values", "_rank").alias("_values"))
        .select(*columns(keys), LOAD_TIMESTAMP, "_values.*")
    )

    loaded_at = quoted_col(LOAD_TIMESTAMP)
    state = struct(
        *[comparison_key(snapshots_df, name).alias(name) for name in tracked_columns]
    )
    versions = (
        Ordered.of(snapshots_df, keys, [LOAD_TIMESTAMP])
        .running(_previous=max_before(struct(loaded_at, state.alias("state"))))
        .where(~state.eqNullSafe(col("_previous.state")))
        .running(_earlier=sum_before(lit(1)), valid_to=min_after(loaded_at))
    )
    return versions.rows.select(
        *columns(keys),
        (col("_earlier") + 1).cast("int").alias("version_no"),
        *columns(tracked_columns),
        loaded_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
