"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadwright.functions.rows import all_of, quoted_col


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. After `groupBy(key)`, a plain equi-join reuses the aggregate's partitioning and
    is never split. A null-safe condition hashes different expressions, so `lookup_df` gets its own
    shuffle and a skewed key in `df` is spread across many tasks.
    """
    aliases = {name: f"_other_{index}" for index, name in enumerate(on)}
    join_condition = all_of(
        quoted_col(name).eqNullSafe(quoted_col(alias))
        for name, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
