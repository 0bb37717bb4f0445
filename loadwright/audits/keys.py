"""Audit key uniqueness and preview the effect of an upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.frames import union_all
from loadwright.functions.rows import (
    quoted_col,
    columns,
    comparison_key,
    select_non_null_keys,
    is_non_null_key,
    payload,
)
from loadwright.operators.sieve import sift
from loadwright.scratch import materialize

# These types are cheap to read, and equal values always have equal hashes.
_CHECKSUM_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(struct(*columns(keys)))


def _checksum(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a one-byte checksum of the non-key columns whose types are in `_CHECKSUM_TYPES`.

    Different checksums imply different rows, but equal checksums do not imply equal rows.
    """
    non_key_columns = payload(df, without=keys)
    checksum_columns = [
        name
        for name in non_key_columns
        if isinstance(df.schema[name].dataType, _CHECKSUM_TYPES)
    ]
    return (
        pmod(xxhash64(*columns(checksum_columns)), lit(256))
        if checksum_columns
        else lit(0)
    )


def _find_checksum_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key whose rows differ but all have the same checksum."""
    key = struct(*columns(keys)).alias("key")
    checksum = _checksum(df, keys).alias("checksum")
    non_key_columns = [
        comparison_key(df, name).alias(f"value_{index}")
        for index, name in enumerate(payload(df, without=keys))
    ]
    distinct_df = (
        df.where(is_non_null_key(keys))
        .select(key, checksum, *non_key_columns)
        .distinct()
    )
    is_collision = (count("*") > 1) & (F.min("checksum") == F.max("checksum"))
    return (
        distinct_df.groupBy("key")
        .agg(is_collision.alias("is_hidden"))
        .where("is_hidden")
    )


def audit_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row report on whether `keys` is a valid primary key for `df`.

    The report counts rows with a null in the key and, among the rest, the distinct, duplicate and
    conflicting keys. A key conflicts if its rows differ in more than their load timestamp.

    Keys are counted eagerly, comparing rows only by checksum. If a duplicate key's checksums all
    match, `df` is scanned again to compare that key's rows across all columns.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    # Rows with a null in the key only need counting, so collapse them before the shuffle.
    group_keys = [
        when(is_non_null_key(keys), column).alias(name)
        for column, name in zip(columns(keys), key_aliases)
    ]
    checksum = _checksum(df, keys)
    per_key_df = df.groupBy(*group_keys).agg(
        count("*").alias("n"), (F.min(checksum) != F.max(checksum)).alias("differs")
    )
    row_count = col("n")
    has_conflict = col("differs")
    is_non_null = is_non_null_key(key_aliases)
    observation = Observation()
    observed_df = per_key_df.observe(
        observation,
        _total(row_count).alias("n_rows"),
        _total(when(~is_non_null, row_count)).alias("null_key_rows"),
        count_if(is_non_null).alias("n_keys"),
        count_if(is_non_null & (row_count > 1)).alias("repeated_keys"),
        count_if(is_non_null & has_conflict).alias("conflicting_keys"),
        coalesce(F.max(when(is_non_null, row_count)), lit(0)).alias("max_rows_per_key"),
    )
    unverified_keys = materialize(
        observed_df.where(is_non_null & (row_count > 1) & ~has_conflict).select(
            _key_hash(key_aliases).alias("hash")
        )
    )

    # Prefilter false positives are harmless: those keys keep all their rows and add no collisions.
    candidates_df = (
        sift(df, _key_hash(keys), unverified_keys.rows)[0]
        if unverified_keys.count
        else df.limit(0)
    )
    metrics = {
        name: lit(value).cast("bigint") for name, value in observation.get.items()
    }
    metrics["conflicting_keys"] += count("*")
    return (
        _find_checksum_collisions(candidates_df, keys)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumn(
            "is_usable", (col("null_key_rows") == 0) & (col("repeated_keys") == 0)
        )
    )


def preview_upsert(
    batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Count the rows an upsert of `batch_df` would delete and insert, per value of key column `by`.

    Only key columns are read, and nothing is written.
    """
    key_counts_df = batch_df.groupBy(*columns(keys)).agg(count("*").alias("batch_rows"))
    is_non_null = is_non_null_key(keys)
    incoming_df = key_counts_df.select(
        quoted_col(by),
        "batch_rows",
        when(~is_non_null, col("batch_rows")).alias("null_key_rows"),
        is_non_null.cast("bigint").alias("batch_keys"),
    )
    upsert_keys_df = select_non_null_keys(batch_df, keys).distinct()
    # Spark pushes the semi join below the aggregation if it can broadcast the batch's keys.
    matched_df = (
        target_df.groupBy(*columns(keys))
        .agg(count("*").alias("deleted_rows"))
        .join(upsert_keys_df, list(keys), "left_semi")
        .select(quoted_col(by), "deleted_rows", lit(1).alias("matched_keys"))
    )
    existing_df = target_df.select(quoted_col(by), lit(1).alias("rows_before"))

    combined_df = union_all(existing_df, incoming_df, matched_df)
    metrics = [
        _total(col(name)).alias(name) for name in combined_df.columns if name != by
    ]
    rows_after = col("rows_before") - col("deleted_rows") + col("batch_rows")
    return (
        combined_df.groupBy(quoted_col(by))
        .agg(*metrics)
        .select(
            quoted_col(by),
            "rows_before",
            "batch_rows",
            "null_key_rows",
            "matched_keys",
            (col("batch_keys") - col("matched_keys")).alias("new_keys"),
            "deleted_rows",
            rows_after.alias("rows_after"),
        )
    )
