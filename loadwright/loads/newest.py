"""Upserts that never overwrite a newer version of a row with an older one."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from loadwright.functions.rows import (
    LOAD_TIMESTAMP,
    quoted_col,
    columns,
    select_non_null_keys,
    is_non_null_key,
    payload,
)
from loadwright.operators.increments import filter_changed_since, with_load_timestamp
from loadwright.operators.joins import lookup_join
from loadwright.operators.versions import get_latest_records
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import Step, retry_on_conflict

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertLatestReport:
    rows_loaded: int
    rows_deleted: int
    null_key_rows: int


def upsert_latest(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    start: datetime,
    clock: datetime,
) -> UpsertLatestReport:
    """Upsert only the latest version of each key that changed at or after `start`.

    `order_by` ranks the versions: the change column, then any tie-breakers. Identical rows are
    deduplicated, and distinct rows that tie are all kept. A key is skipped if the target has a
    later change for it. Rows with a null key column are excluded and counted in the report.
    """
    change_column = order_by[0]
    batch = filter_changed_since(source, change_column, start)
    target.create(with_load_timestamp(batch, clock).schema)
    target.arrange(keys)

    def try_upsert(latest_df: DataFrame) -> LoadReport:
        base_version = target.version()
        # Filtering is safe: a target row newer than a batch row must also be newer than `start`.
        target_latest_df = (
            filter_changed_since(target.read(base_version), change_column, start)
            .groupBy(*columns(keys))
            .agg(F.max(quoted_col(change_column)).alias("_stored"))
        )
        is_stale = coalesce(col("_stored") > quoted_col(change_column), lit(False))
        updates_df = (
            lookup_join(latest_df, target_latest_df, keys)
            .where(~is_stale)
            .drop("_stored")
        )
        with target.staging.temporary(
            with_load_timestamp(updates_df, clock)
        ) as staged_updates:
            return target.swap(
                target.find(
                    select_non_null_keys(staged_updates.rows, keys), base_version
                ),
                staged_updates.rows,
            )

    with target.staging.temporary(
        batch, null_keys=count_if(~is_non_null_key(keys))
    ) as staged:
        latest_df = get_latest_records(
            staged.rows.where(is_non_null_key(keys)), keys, order_by
        ).distinct()
        load_report = retry_on_conflict(lambda: try_upsert(latest_df))
    report = UpsertLatestReport(
        load_report.rows_loaded, load_report.rows_deleted, staged.metrics["null_keys"]
    )
    log.info("%s: %s", target.path, report)
    return report


def merge_latest(
    batch: DataFrame,
    target: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Step | None = None,
) -> LoadReport:
    """Merge a load-timestamped `batch` into `target`, keeping the latest rows for each batch key.

    The result does not depend on batch arrival order. Rows already in the target keep their load
    timestamp. `batch` is read more than once and must have non-null keys.
    """
    target.arrange(keys)

    def try_merge() -> LoadReport:
        with target.fetched(target.find(select_non_null_keys(batch, keys))) as matches:
            combined_df = (
                batch.unionByName(target.matching_rows(matches))
                if matches.parts
                else batch
            )
            latest_df = (
                get_latest_records(combined_df, keys, order_by)
                .groupBy(*columns(payload(combined_df)))
                .agg(F.min(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP))
            )
            return target.swap(matches, latest_df, step)

    return target.published(step) or retry_on_conflict(try_merge)
