"""Streaming aggregation of audit counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.rows import quoted_col, columns, is_non_null_key
from loadwright.functions.times import truncate_to_hour
from loadwright.streaming.batches import Checkpoint
from loadwright.targets.table import Table
from loadwright.targets.versions import Step


def compute_hourly_counts(
    df: DataFrame,
    group_column: str,
    keys: Sequence[str],
    change_column: str,
    arrival_column: str,
    amount_column: str,
    late_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Count total, null-key and late rows and sum the amount, per group and hour of change."""
    changed_at = quoted_col(change_column)
    return df.groupBy(
        quoted_col(group_column), truncate_to_hour(changed_at).alias("hour_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(~is_non_null_key(keys)).alias("n_null_key"),
        count_if(quoted_col(arrival_column) - changed_at > lit(late_after)).alias(
            "n_late"
        ),
        F.sum(quoted_col(amount_column)).alias("total_amount"),
    )


def start_audit(
    totals: DataFrame, audit: Table, groups: Sequence[str], checkpoint: Checkpoint
) -> StreamingQuery:
    """Start a query that upserts the streaming aggregate `totals` into `audit`.

    `totals` must be grouped by `groups`. Spark keeps the running totals in its state store and
    emits only the groups that each micro-batch updates.
    """
    audit.create(totals.schema)

    def upsert_batch(updates: DataFrame, step: Step) -> None:
        # Spark commits its state only if the batch is consumed, so stage replayed batches too.
        with audit.staging.temporary(updates) as staged:
            audit.replace_keys(staged.rows.select(*columns(groups)), staged.rows, step)

    return checkpoint.start(totals, upsert_batch, mode="update")
