"""Parse manifests and build load plans from their entries.

A manifests table has one row per manifest: `manifest_name` and `table_list`, its entries in load
order.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_sub,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from loadwright.functions.text import is_blank

# The fields of a manifest entry.
ENTRY_SCHEMA = (
    "source_db string, source_schema string, source_tname string, "
    "target_db string, target_schema string, target_tname string, "
    "cdc_column string, lookback_days int, primary_key string, load_type string"
)
SOURCE_NAMES = ("source_db", "source_schema", "source_tname")
TARGET_NAMES = ("target_db", "target_schema", "target_tname")

# Literal values used in manifests and job arguments.
FULL = "full"
APPEND_MODE = "append"
ENVIRONMENT_PLACEHOLDER = "{{ENV}}"
FULL_LOAD_ENABLED = "Y"


def get_manifest_name(job_name: Column) -> Column:
    """Derive the manifest name by removing the job name's last `-suffix`, if any."""
    return regexp_replace(job_name, r"-[^-]*\z", "")


def entries(manifests_df: DataFrame, environment: str | None = None) -> DataFrame:
    """Explode manifests into one row per entry: `manifest_name`, 1-based `entry_no` and its fields.

    If an `environment` is given, it replaces the placeholder in `target_db`.
    """
    entries_df = manifests_df.select("manifest_name", posexplode("table_list")).select(
        "manifest_name", (col("pos") + 1).alias("entry_no"), "col.*"
    )
    if environment is None:
        return entries_df
    resolved_db = replace("target_db", lit(ENVIRONMENT_PLACEHOLDER), lit(environment))
    return entries_df.withColumn("target_db", resolved_db)


def qualified_table_name(name_columns: tuple[str, str, str]) -> Column:
    """Build `database.schema.table` from three columns; null if any part is null."""
    database, schema, table = name_columns
    return concat(database, lit("."), schema, lit("."), table)


def key_columns() -> Column:
    """Parse the comma-separated `primary_key` into an array of trimmed names; empty if blank."""
    primary_key = col("primary_key")
    key_names = transform(split(primary_key, ","), lambda name: trim(name))
    return when(is_blank(primary_key), array().cast("array<string>")).otherwise(
        key_names
    )


def plan(
    manifests_df: DataFrame, environment: str, full_load_flag: str | None
) -> DataFrame:
    """Build a load plan by adding `source`, `target`, `key_columns` and `mode` to each entry.

    `mode` is 'full' for a full entry or when the full-load flag is set, 'incremental' for an append
    entry, and 'skip' for any other load type.
    """
    load_type = col("load_type")
    mode = (
        when(lit(full_load_flag == FULL_LOAD_ENABLED) | (load_type == FULL), "full")
        .when(load_type == APPEND_MODE, "incremental")
        .otherwise("skip")
    )
    return entries(manifests_df, environment).withColumns(
        {
            "source": qualified_table_name(SOURCE_NAMES),
            "target": qualified_table_name(TARGET_NAMES),
            "key_columns": key_columns(),
            "mode": mode,
        }
    )


def compute_start_points(
    begin_times_df: DataFrame, manifests_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the start timestamp of each incremental table for each job's next run.

    `begin_times_df` is the result of `runs.begin_times.get_begin_times`. `basis` is 'lookback',
    'begin_time' or 'default'. A lookback outside the valid date range gives a null `start_point`.
    """
    lookback_days = col("lookback_days")
    today = run_time.date()
    in_date_range = lookback_days.between(
        (today - date.max).days, (today - date.min).days
    )
    lookback_date = when(
        in_date_range, date_sub(lit(today.isoformat()).cast("date"), lookback_days)
    )
    has_lookback = coalesce(lookback_days != 0, lit(False))

    incremental_df = entries(manifests_df).where(col("load_type") == APPEND_MODE)
    return begin_times_df.join(incremental_df, "manifest_name").select(
        "job_name",
        "entry_no",
        "source_tname",
        "cdc_column",
        when(has_lookback, "lookback")
        .when(col("is_default"), "default")
        .otherwise("begin_time")
        .alias("basis"),
        when(has_lookback, lookback_date.cast("timestamp_ntz"))
        .otherwise(col("begin_time"))
        .alias("start_point"),
    )
