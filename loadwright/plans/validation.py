"""Detect manifest entries that would be silently skipped, fail, or write to the same target."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    lower,
    size,
    struct,
    transform,
    when,
)

from loadwright.functions.rows import any_of, columns
from loadwright.functions.text import is_blank
from loadwright.operators.joins import lookup_join
from loadwright.plans.manifests import (
    APPEND_MODE,
    FULL,
    SOURCE_NAMES,
    TARGET_NAMES,
    entries,
    key_columns,
)


def validate_manifest_entries(manifests_df: DataFrame, environment: str) -> DataFrame:
    """Return one row per entry and failed check: `manifest_name`, `entry_no` and `problem`."""
    source_columns = columns(SOURCE_NAMES)
    target_columns = columns(TARGET_NAMES)
    target_id = struct(*[lower(name).alias(name) for name in TARGET_NAMES])
    entries_df = entries(manifests_df, environment).withColumn("target_id", target_id)
    writer_counts_df = (
        entries_df.where(~any_of(map(is_blank, target_columns)))
        .groupBy("target_id")
        .agg(count("*").alias("n_writers"))
    )

    load_type = col("load_type")
    keys = transform(key_columns(), lambda name: lower(name))
    checks = {
        "unknown_load_type": load_type.isNull() | ~load_type.isin(FULL, APPEND_MODE),
        "missing_name": any_of(map(is_blank, source_columns + target_columns)),
        "missing_cdc_column": (load_type == APPEND_MODE) & is_blank(col("cdc_column")),
        "negative_lookback": col("lookback_days") < 0,
        "bad_key": array_contains(keys, "") | (size(array_distinct(keys)) < size(keys)),
        "unresolved_placeholder": any_of(
            column.contains("{{") for column in target_columns
        ),
        "shared_target": col("n_writers") > 1,
    }
    problems = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    return (
        lookup_join(entries_df, writer_counts_df, ["target_id"])
        .select("manifest_name", "entry_no", explode(problems).alias("problem"))
        .dropna(subset=["problem"])
    )
