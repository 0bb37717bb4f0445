"""Propagate hard and soft deletes from a source to a target."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from loadwright.functions.rows import select_non_null_keys, resolve_column_names
from loadwright.operators.increments import with_load_timestamp
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import retry_on_conflict


def sync_deletes(source: DataFrame, target: Table, keys: Sequence[str]) -> LoadReport:
    """Delete target rows whose key is no longer in `source`, which incremental loads cannot detect.

    Rows with a null key column cannot be matched to the source and are kept. Only distinct keys
    are shuffled, and only the parts containing a deleted row are rewritten.
    """
    source_keys_df = select_non_null_keys(source, resolve_column_names(source, keys))

    def try_delete() -> LoadReport:
        base_version = target.version()
        target_df = target.read(base_version)
        deleted_keys_df = select_non_null_keys(
            target_df, resolve_column_names(target_df, keys)
        ).distinct()
        deleted_keys_df = deleted_keys_df.join(
            source_keys_df.toDF(*deleted_keys_df.columns).distinct(),
            deleted_keys_df.columns,
            "left_anti",
        )
        with target.staging.temporary(deleted_keys_df) as staged:
            return (
                target.swap(target.find(staged.rows, base_version))
                if staged.count
                else LoadReport(0)
            )

    return retry_on_conflict(try_delete)


def upsert_with_deletes(
    batch: DataFrame,
    target: Table,
    keys: Sequence[str],
    is_deleted: Column,
    clock: datetime,
) -> LoadReport:
    """Upsert `batch`. Tombstones (rows matching `is_deleted`) delete their key and aren't stored."""
    with target.staging.temporary(with_load_timestamp(batch, clock)) as staged:
        active_df = staged.rows.where(~is_deleted.eqNullSafe(True))
        target.arrange(keys)
        return target.replace_keys(select_non_null_keys(staged.rows, keys), active_df)
