"""Publish the batches left in a staging table by failed runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from loadwright.functions.rows import LOAD_TIMESTAMP, is_non_null_key
from loadwright.operators.versions import get_latest_records
from loadwright.targets.table import Table
from loadwright.targets.versions import Step


def _filter_unpublished(df: DataFrame, ledger: Table) -> DataFrame:
    if not ledger.exists():
        return df
    return df.join(ledger.read().select(LOAD_TIMESTAMP), LOAD_TIMESTAMP, "left_anti")


def _select_earliest_batches(df: DataFrame, n_batches: int) -> DataFrame:
    timestamps_df = (
        df.select(LOAD_TIMESTAMP).distinct().orderBy(LOAD_TIMESTAMP).limit(n_batches)
    )
    return df.join(timestamps_df, LOAD_TIMESTAMP, "left_semi")


def compact_batches(batches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact batches into one whose upsert equals upserting them in load timestamp order.

    Each key keeps its rows from the latest batch that contains it. Upserts never delete rows with
    a null key column, so all such rows are kept.
    """
    latest_df = get_latest_records(
        batches_df.where(is_non_null_key(keys)), keys, [LOAD_TIMESTAMP]
    )
    return latest_df.union(batches_df.where(~is_non_null_key(keys)))


def publish_backlog(
    backlog: Table,
    target: Table,
    ledger: Table,
    keys: Sequence[str],
    max_batches: int | None = None,
) -> int:
    """Upsert the pending batches in `backlog` in load order and return the number published.

    A batch is the set of rows sharing a load timestamp, which is preserved. Each published batch
    is recorded in `ledger`, so a later call resumes from the next one. Each call rewrites the
    target once, regardless of the batch count. The backlog is truncated once nothing is pending.
    """
    base_version = backlog.version()
    step = Step(f"backlog {ledger.path}", ledger.version().number + 1)
    batches_df = target.staging.kept(step)
    if batches_df is None:
        pending_df = _filter_unpublished(backlog.read(base_version), ledger)
        selected_df = (
            pending_df
            if max_batches is None
            else _select_earliest_batches(pending_df, max_batches)
        )
        batches_df = target.staging.keep(step, selected_df)

    target.upsert_staged(compact_batches(batches_df, keys), keys, step)
    ledger_report = ledger.append(
        batches_df.groupBy(LOAD_TIMESTAMP).agg(count("*").alias("n_rows"))
    )
    target.staging.release(step)
    if _filter_unpublished(backlog.read(base_version), ledger).isEmpty():
        backlog.truncate(base_version)
    return ledger_report.rows_loaded
