"""Track each job's begin time and failure count by streaming the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadwright.frames import union_all
from loadwright.functions.times import format_timestamp
from loadwright.operators.joins import lookup_join
from loadwright.runs.begin_times import resolve_begin_time
from loadwright.runs.states import failed, is_succeeded
from loadwright.streaming.batches import Checkpoint
from loadwright.targets.table import Table
from loadwright.targets.versions import Step

STATE_SCHEMA = (
    "job_name string, last_success timestamp_ntz, "
    "last_run struct<started_on: timestamp_ntz, run_id: bigint, state: string>, "
    "n_runs bigint, failures_since bigint"
)
FAILURES_SCHEMA = "job_name string, started_on timestamp_ntz"


def _advance_states(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge `runs` into the job states. Failure counts are computed separately."""
    updates_df = runs.select(
        "job_name",
        when(is_succeeded(), col("started_on")).alias("last_success"),
        struct("started_on", "run_id", "state").alias("last_run"),
        lit(1).alias("n_runs"),
    )
    return (
        union_all(states, updates_df)
        .groupBy("job_name")
        .agg(
            F.max("last_success").alias("last_success"),
            F.max("last_run").alias("last_run"),
            F.sum("n_runs").alias("n_runs"),
        )
    )


def start_job_states(
    runs: DataFrame, states: Table, open_failures: Table, checkpoint: Checkpoint
) -> StreamingQuery:
    """Start a query that maintains one row per job in `states`. Runs may arrive out of order.

    A late-arriving success clears only failures that started at or before it. A count alone is
    therefore not enough, so `open_failures` stores the start time of every uncleared failure.
    """
    states.create(StructType.fromDDL(STATE_SCHEMA))
    open_failures.create(StructType.fromDDL(FAILURES_SCHEMA))

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        if states.published(step):
            return
        # States are committed last, so a retried batch still reads the previous states.
        with states.staging.temporary(
            _advance_states(states.read(), batch_df)
        ) as staged:
            failures_df = open_failures.read().union(
                batch_df.where(failed()).select("job_name", "started_on")
            )
            is_cleared = coalesce(col("started_on") <= col("last_success"), lit(False))
            uncleared_df = lookup_join(failures_df, staged.rows, ["job_name"]).where(
                ~is_cleared
            )
            open_failures.replace(uncleared_df.select("job_name", "started_on"), step)

            failures_by_job = open_failures.read().groupBy("job_name")
            counts_df = failures_by_job.agg(count("*").alias("failures_since"))
            updated_df = staged.rows.join(counts_df, "job_name", "left").fillna(
                0, ["failures_since"]
            )
            states.replace(updated_df, step)

    return checkpoint.start(
        runs.select("job_name", "run_id", "state", "started_on"), process_batch
    )


def summarize_job_states(states: Table) -> DataFrame:
    """Return each job's formatted `begin_time`, `failures_since`, `last_state` and `n_runs`."""
    return states.read().select(
        "job_name",
        format_timestamp(resolve_begin_time(col("last_success"))).alias("begin_time"),
        "failures_since",
        col("last_run.state").alias("last_state"),
        "n_runs",
    )
