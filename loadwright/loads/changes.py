"""Loads that compare rows with the target and write only those that differ."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, coalesce, col, lit, when

from loadwright.frames import MaterializedFrame
from loadwright.functions.rows import LOAD_TIMESTAMP, columns, select_non_null_keys
from loadwright.operators.changes import CHANGED_COLUMNS, STORED_ROWS, find_changed_rows
from loadwright.operators.increments import changed_at_or_after, with_load_timestamp
from loadwright.operators.joins import lookup_join
from loadwright.operators.versions import history
from loadwright.scratch import materialize
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import Step, retry_on_conflict

CHANGE_TYPE = "change_type"


def compute_change_images(
    batch: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the CDC records for upserting the changed rows of `batch` into `target_df`.

    The first column, `change_type`, is 'insert' for a new key. For an existing key, the new row is
    'update_after' and each row it replaces is 'update_before'.
    """
    target_cols = columns(target_df.columns)
    changed_df = find_changed_rows(batch, target_df, keys)
    change_type = when(col(STORED_ROWS) == 0, "insert").otherwise("update_after")
    replaced_df = lookup_join(
        target_df, select_non_null_keys(changed_df, keys).distinct(), keys, "left_semi"
    )
    before_df = replaced_df.select(
        lit("update_before").alias(CHANGE_TYPE), *target_cols
    )
    return changed_df.select(change_type.alias(CHANGE_TYPE), *target_cols).union(
        before_df
    )


def upsert_with_change_feed(
    batch: DataFrame,
    target: Table,
    change_feed: Table,
    keys: Sequence[str],
    clock: datetime,
) -> LoadReport:
    """Upsert the changed rows of `batch` and append their before/after images to `change_feed`.

    `keys` should be unique in `batch`. Unchanged rows keep their load timestamp. The images stay
    staged until both tables are written, so rerunning an interrupted load with the same `clock`
    completes it.
    """
    step = Step.at(f"changes of {target.path}", clock)
    batch = with_load_timestamp(batch, clock)
    target.create(batch.schema)

    def try_upsert(df: DataFrame) -> LoadReport:
        candidates = target.find(select_non_null_keys(df, keys))
        existing_df = target.matching_rows(candidates)
        changes_df = target.staging.keep(
            step, compute_change_images(df, existing_df, keys)
        )
        after_df = changes_df.where(col(CHANGE_TYPE) != "update_before").drop(
            CHANGE_TYPE
        )
        return target.swap(
            target.find(select_non_null_keys(after_df, keys), candidates.base),
            after_df,
            step,
        )

    report = target.published(step)
    if report is None:
        with target.staging.temporary(batch) as staged:
            report = retry_on_conflict(lambda: try_upsert(staged.rows))
    if (changes_df := target.staging.kept(step)) is not None:
        change_feed.append(changes_df, step)
        target.staging.release(step)
    return report


def update_scd2_history(
    batch: DataFrame, target: Table, keys: Sequence[str], tracked_columns: Sequence[str]
) -> LoadReport:
    """Merge a load-timestamped `batch` into an SCD2 table built by `operators.versions.history`.

    A change in any of `tracked_columns` closes the key's current version and opens a new one. Only
    the batch's keys are recomputed, treating each stored version as one record at its `valid_from`.
    A batch with a record older than any previously loaded is therefore rejected. Rerunning the
    latest load is idempotent.
    """

    def try_merge(staged: MaterializedFrame) -> LoadReport:
        matches = target.find(staged.rows.select(*columns(keys)))
        step = None
        if staged.count:
            first_step, step = (
                Step.at("history", staged.metrics[bound]) for bound in ("first", "last")
            )
            if matches.base.includes(Step(first_step.writer, first_step.number + 1)):
                raise ValueError(
                    f"{target.path} has sightings after {staged.metrics['first']}"
                )
        loads = [staged.rows]
        if matches.parts:
            existing_df = target.matching_rows(matches)
            loads.insert(0, existing_df.withColumnRenamed("valid_from", LOAD_TIMESTAMP))
        # More rows may arrive with the latest load timestamp, so its step must not block the write.
        step = None if matches.base.includes(step) else step
        return target.swap(matches, history(loads, keys, tracked_columns), step)

    timestamp_bounds = {"first": F.min(LOAD_TIMESTAMP), "last": F.max(LOAD_TIMESTAMP)}
    with target.staging.temporary(batch, **timestamp_bounds) as staged:
        return retry_on_conflict(lambda: try_merge(staged))


def repair_missed_changes(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    change_column: str,
    begin_time: datetime,
    clock: datetime,
) -> DataFrame:
    """Upsert the changed rows that incremental loads starting at `begin_time` would never read.

    `keys` should be unique and non-null in `source`. Returns the keys of the repaired rows with
    `replaced_rows`, `changed_columns` and `cause`: 'absent' if missing from the target, 'repeated'
    if duplicated in it, 'late' if the change time differs, or 'silent' if only other columns do.
    """
    is_outside_window = ~coalesce(
        changed_at_or_after(source, change_column, begin_time), lit(False)
    )
    missed_df = materialize(
        find_changed_rows(source.where(is_outside_window), target.read(), keys)
    ).rows
    target.upsert_staged(
        with_load_timestamp(missed_df.drop(STORED_ROWS, CHANGED_COLUMNS), clock), keys
    )

    n_stored = col(STORED_ROWS)
    cause = (
        when(n_stored == 0, "absent")
        .when(n_stored > 1, "repeated")
        .when(array_contains(CHANGED_COLUMNS, change_column), "late")
        .otherwise("silent")
    )
    return missed_df.select(
        *columns(keys),
        cause.alias("cause"),
        n_stored.alias("replaced_rows"),
        array_join(CHANGED_COLUMNS, ",").alias("changed_columns"),
    )
