"""Preview the changes a scheduled job run would make to each of its targets."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit

from loadwright.frames import create_small_df, union_all
from loadwright.functions.rows import select_non_null_keys, resolve_column_names
from loadwright.loads.sync import SyncJob, Transfer
from loadwright.operators.joins import lookup_join
from loadwright.runs.log import Run

_ENTRY_SCHEMA = "entry_no int, target string, mode string, start_point timestamp_ntz"
_OUTCOME_SCHEMA = "entry_no int, is_stored boolean, is_deleted boolean"


def _compute_row_outcomes(entry: Row, transfer: Transfer) -> DataFrame:
    """Return `is_stored` and `is_deleted` flags for each row in an entry's batch and target."""
    keys = (
        resolve_column_names(transfer.batch, entry.key_columns)
        if entry.mode == "upsert"
        else []
    )
    outcomes_df = transfer.batch.select(
        lit(False).alias("is_stored"), lit(False).alias("is_deleted")
    )
    if transfer.target.exists():
        target_df = transfer.target.read()
        is_deleted = lit(entry.mode == "full")
        if keys:
            upsert_keys_df = select_non_null_keys(transfer.batch, keys).distinct()
            target_df = lookup_join(
                target_df, upsert_keys_df.withColumn("_replaced", lit(True)), keys
            )
            is_deleted = col("_replaced")
        outcomes_df = outcomes_df.union(target_df.select(lit(True), is_deleted))
    return outcomes_df.withColumn("entry_no", lit(entry.entry_no))


def preview_run(job: SyncJob, run: Run) -> DataFrame:
    """Return the start point and the load and delete counts for each entry `run` would load.

    Each entry is compared with the current state of its target. Only change and key columns are
    read, and nothing is written or logged. An entry that would fail raises its error here.
    """
    spark = job.manifests.sparkSession
    begin_time = job.begin_time(run)
    planned_entries = []
    outcome_dfs = [create_small_df(spark, [], _OUTCOME_SCHEMA)]
    for entry in job.entries(run):
        if entry.mode != "skip":
            transfer = job.transfer(entry, begin_time, run.started_on)
            planned_entries.append(
                (entry.entry_no, entry.target, entry.mode, transfer.start_point)
            )
            outcome_dfs.append(_compute_row_outcomes(entry, transfer))

    counts_df = (
        union_all(*outcome_dfs)
        .groupBy("entry_no")
        .agg(
            count_if("is_stored").alias("rows_before"),
            count_if("is_deleted").alias("rows_to_delete"),
            count_if(~col("is_stored")).alias("rows_to_load"),
            (count("*") - count_if("is_deleted")).alias("rows_after"),
        )
    )
    return (
        create_small_df(spark, planned_entries, _ENTRY_SCHEMA)
        .join(counts_df, "entry_no", "left")
        .fillna(0)
    )
