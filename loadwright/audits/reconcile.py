"""Reconcile a source with its target: row by row, by totals or checksums, or on a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from loadwright.functions.rows import (
    all_of,
    quoted_col,
    columns,
    comparison_key,
    is_non_null_key,
    payload,
    row_hash,
)

VERDICTS = ("equal", "different", "missing", "extra")


def union_source_and_target(
    source_df: DataFrame, target_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Union the given columns of both tables, flagging source rows with `in_source`.

    Unlike a full outer join, aggregating this union needs only one shuffle, allows map-side
    aggregation and treats nulls as equal.
    """
    return source_df.select(*columns(column_names), lit(True).alias("in_source")).union(
        target_df.select(*columns(column_names), lit(False))
    )


def _compare_by_key(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source, target, missing and extra row counts and a verdict for each key."""
    non_key_columns = payload(source_df, without=keys)
    combined_df = union_source_and_target(
        source_df, target_df, [*keys, *non_key_columns]
    )
    in_source = col("in_source")
    per_row_df = combined_df.groupBy(
        *columns(keys), *[comparison_key(combined_df, name) for name in non_key_columns]
    ).agg(
        count_if(in_source).alias("_in_source"),
        count_if(~in_source).alias("_in_target"),
    )
    count_diff = col("_in_source") - col("_in_target")
    per_key_df = per_row_df.groupBy(*columns(keys)).agg(
        F.sum("_in_source").alias("source_rows"),
        F.sum("_in_target").alias("target_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
    )
    verdict = (
        when(col("target_rows") == 0, "missing")
        .when(col("source_rows") == 0, "extra")
        .when(col("missing_rows") + col("extra_rows") > 0, "different")
        .otherwise("equal")
    )
    return per_key_df.withColumn("verdict", verdict)


def find_mismatched_keys(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows or duplicate counts differ between source and target.

    The comparison is null-safe, including on keys. `missing_rows` and `extra_rows` count the
    target's missing and surplus rows; `verdict` is 'missing', 'extra' or 'different'.
    """
    return _compare_by_key(source_df, target_df, keys).where(col("verdict") != "equal")


def estimate_verdict_counts(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], one_in: int = 10
) -> DataFrame:
    """Estimate the number of non-null keys per verdict by sampling one key in `one_in`.

    Sampling is by key hash, so it happens before any shuffle and selects the same keys on both
    sides and in every run. The key columns must have the same types on both sides.
    """
    is_sampled = is_non_null_key(keys) & (
        pmod(xxhash64(*columns(keys)), lit(one_in)) == 0
    )
    comparison_df = _compare_by_key(
        source_df.where(is_sampled), target_df.where(is_sampled), keys
    )
    counts_df = comparison_df.agg(
        *[count_if(col("verdict") == v).alias(v) for v in VERDICTS]
    )
    return counts_df.unpivot([], list(VERDICTS), "verdict", "sampled_keys").withColumn(
        "est_keys", col("sampled_keys") * one_in
    )


def compare_slice_totals(
    source_df: DataFrame,
    target_df: DataFrame,
    by: Sequence[str],
    amount_column: str,
    change_column: str,
) -> DataFrame:
    """Compare each side's row count, `amount_column` sum and latest change per `by` group.

    `in_balance` is true if all three metrics match.
    """
    side_filters = {"source": col("in_source"), "target": ~col("in_source")}

    def build_metrics(side_filter: Column) -> dict[str, Column]:
        return {
            "rows": count_if(side_filter),
            "amount": coalesce(
                F.sum(when(side_filter, quoted_col(amount_column))), lit(0)
            ),
            "newest": F.max(when(side_filter, quoted_col(change_column))),
        }

    metric_names = ("rows", "amount", "newest")
    metrics_by_side = {
        side: build_metrics(side_filter) for side, side_filter in side_filters.items()
    }
    totals_df = (
        union_source_and_target(
            source_df, target_df, [*by, amount_column, change_column]
        )
        .groupBy(*columns(by))
        .agg(
            *[
                metrics_by_side[side][name].alias(f"{side}_{name}")
                for name in metric_names
                for side in side_filters
            ]
        )
    )
    metrics_match = all_of(
        col(f"source_{name}").eqNullSafe(col(f"target_{name}")) for name in metric_names
    )
    return totals_df.withColumn("in_balance", metrics_match)


def find_mismatched_slices(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the `by` groups whose sums of row hashes differ between source and target.

    Only one checksum per group and task is shuffled. The probability of missing a difference is
    about 2 ** -64. The columns must have the same types on both sides.
    """
    column_names = payload(source_df)
    sign = when(col("in_source"), 1).otherwise(-1)
    # Summing 16-bit chunks avoids overflow and is much faster than one sum of wide decimals.
    hash_chunks = [
        shiftright("_hash", offset).bitwiseAND(0xFFFF) for offset in range(0, 64, 16)
    ]
    return (
        union_source_and_target(source_df, target_df, column_names)
        .withColumn("_hash", row_hash(column_names))
        .groupBy(*columns(by))
        .agg(
            all_of(F.sum(sign * chunk) == 0 for chunk in hash_chunks).alias("_is_equal")
        )
        .where(~col("_is_equal"))
        .drop("_is_equal")
    )
