"""Reconcile a target with its source by reloading only the mismatched slices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from loadwright.audits.reconcile import find_mismatched_slices
from loadwright.operators.increments import with_load_timestamp
from loadwright.operators.joins import lookup_join
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import retry_on_conflict


def reload_mismatched_slices(
    source: DataFrame, target: Table, slice_columns: Sequence[str], clock: datetime
) -> LoadReport:
    """Reload each slice (rows grouped by `slice_columns`) whose checksum differs from the source.

    This repairs missing, stale, duplicate and deleted rows without requiring a key or a change
    column. Null values also form slices. Matching slices keep their rows and load timestamps.
    """

    def try_reload() -> LoadReport:
        base_version = target.version()
        with target.staging.temporary(
            find_mismatched_slices(source, target.read(base_version), slice_columns)
        ) as mismatched:
            reloaded_df = with_load_timestamp(
                lookup_join(source, mismatched.rows, slice_columns, "left_semi"), clock
            )
            return target.swap(target.find(mismatched.rows, base_version), reloaded_df)

    return retry_on_conflict(try_reload)
