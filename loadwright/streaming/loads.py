"""Streaming loads: append, upsert and deduplicated change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.rows import columns, is_non_null_key
from loadwright.functions.times import utc_now
from loadwright.loads.newest import merge_latest
from loadwright.operators.increments import with_load_timestamp
from loadwright.operators.joins import lookup_join
from loadwright.streaming.batches import Checkpoint
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table
from loadwright.targets.versions import Step, retry_on_conflict


def start_append(
    stream: DataFrame, target: Table, checkpoint: Checkpoint
) -> StreamingQuery:
    """Start a query that appends each row exactly once, with its batch's load timestamp.

    `target.history()` records the row count of each batch.
    """
    target.create(with_load_timestamp(stream, utc_now()).schema)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        target.append(with_load_timestamp(batch_df, utc_now()), step)

    return checkpoint.start(stream, process_batch)


def start_upsert(
    stream: DataFrame,
    target: Table,
    quarantine: Table,
    keys: Sequence[str],
    order: Sequence[str],
    checkpoint: Checkpoint,
) -> StreamingQuery:
    """Start a query that upserts the latest record per key, ranked by `order`, into `target`.

    Rows may arrive out of order. Rows with a null key column are appended to `quarantine`.
    Batches are not staged, since rereading a micro-batch always returns the same rows.
    """
    for table in (target, quarantine):
        table.create(with_load_timestamp(stream, utc_now()).schema)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        timestamped_df = with_load_timestamp(batch_df, utc_now())
        quarantine.append(timestamped_df.where(~is_non_null_key(keys)), step)
        merge_latest(
            timestamped_df.where(is_non_null_key(keys)), target, keys, order, step
        )

    return checkpoint.start(stream, process_batch)


def append_new_rows(
    df: DataFrame, target: Table, keys: Sequence[str], step: Step | None = None
) -> LoadReport:
    """Append the rows of `df` that are not already in `target`, using null-safe equality.

    `keys` are narrow columns used to prune the stored parts before comparing; they need not be
    unique. `df` must already be deduplicated and is evaluated more than once.
    """
    target.arrange(keys)

    def try_append() -> LoadReport:
        matches = target.find(df.select(*columns(keys)))
        new_df = lookup_join(df, target.matching_rows(matches), df.columns, "left_anti")
        return target.append(new_df, step, matches.base)

    return target.published(step) or retry_on_conflict(try_append)


def start_change_log(
    stream: DataFrame, change_log: Table, keys: Sequence[str], checkpoint: Checkpoint
) -> StreamingQuery:
    """Start a query that appends rows to `change_log`, deduplicating within and across batches."""
    change_log.create(stream.schema)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        with change_log.staging.temporary(batch_df.distinct()) as staged:
            append_new_rows(staged.rows, change_log, keys, step)

    return checkpoint.start(stream, process_batch)
