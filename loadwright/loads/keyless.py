"""Prevent and remove duplicates caused by overlapping incremental loads into keyless targets."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from loadwright.operators.bags import (
    keep_load_with_most_copies,
    find_cross_load_duplicates,
    multiset_difference,
)
from loadwright.operators.increments import filter_changed_since, with_load_timestamp
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import retry_on_conflict

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendReport:
    rows_read: int
    rows_appended: int


def append_new_rows(
    source: DataFrame,
    target: Table,
    change_column: str,
    start: datetime,
    clock: datetime,
) -> AppendReport:
    """Append the rows changed at or after `start` that are not yet in the target.

    Identical rows count as separate records: if a row appears three times in the source and once
    in the target, two copies are appended. Only target rows changed at or after `start` are
    compared.
    """
    batch = filter_changed_since(source, change_column, start)
    target.create(with_load_timestamp(batch, clock).schema)

    def try_append(df: DataFrame) -> LoadReport:
        base_version = target.version()
        existing_df = filter_changed_since(
            target.read(base_version), change_column, start
        )
        return target.append(
            with_load_timestamp(multiset_difference(df, existing_df), clock),
            base=base_version,
        )

    with target.staging.temporary(batch) as staged:
        load_report = retry_on_conflict(lambda: try_append(staged.rows))
    report = AppendReport(staged.count, load_report.rows_loaded)
    log.info("%s: %s", target.path, report)
    return report


def deduplicate_across_loads(target: Table) -> int:
    """Delete duplicates introduced by overlapping loads and return the number of rows deleted.

    Identical rows with the same load timestamp are legitimate source duplicates. With different
    load timestamps they are re-ingested records, and only the load with the most copies is kept.
    """

    def try_deduplicate() -> int:
        base_version = target.version()
        with target.staging.temporary(
            find_cross_load_duplicates(target.read(base_version))
        ) as duplicates:
            matches = target.find(duplicates.rows, base_version)
            report = target.swap(
                matches, keep_load_with_most_copies(target.matching_rows(matches))
            )
        return report.rows_deleted - report.rows_loaded

    n_deleted = retry_on_conflict(try_deduplicate)
    log.info("%s: deleted %d rows that were read again", target.path, n_deleted)
    return n_deleted
