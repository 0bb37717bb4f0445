"""Run scenarios for the scheduled retail sync jobs."""

import logging
from dataclasses import astuple
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadwright.audits.dry_run import preview_run
from loadwright.frames import union_with_label, create_small_df
from loadwright.functions.rows import LOAD_TIMESTAMP
from loadwright.functions.times import time_literal
from loadwright.loads.sync import RESULT_SCHEMA, EntryResult, SyncError, SyncJob
from loadwright.retail.data import CLOCK, CORE_JOB, ENVIRONMENT, SCHEMAS, RetailDataset
from loadwright.runs.log import Run, RunLog
from loadwright.runs.states import last_run
from loadwright.scratch import new_scratch_path
from loadwright.session import run_in_parallel
from loadwright.sources.tables import FolderSource
from loadwright.targets.table import Table
from loadwright.targets.warehouse import FolderWarehouse

log = logging.getLogger(__name__)

_REPORT_COLUMNS = (
    "entry_no",
    "target",
    "mode",
    "start_point",
    "rows_loaded",
    "target_rows",
)


def _get_core_targets(job: SyncJob) -> dict[str, tuple[str, Table]]:
    """Return the daily job's targets as (table name, table), keyed by fully qualified name."""
    return {
        entry.target: (
            entry.target_tname,
            job.warehouse.table(
                entry.target_db, entry.target_schema, entry.target_tname
            ),
        )
        for entry in job.entries(Run(CORE_JOB, CLOCK, environment=ENVIRONMENT))
        if entry.target is not None
    }


def _create_sync_job(
    spark: SparkSession, data_dir: str, with_targets: bool = True
) -> SyncJob:
    """Create a job with isolated copies of the run log and, optionally, the daily job's targets."""
    data = RetailDataset(spark, data_dir)
    job = SyncJob(
        manifests=data["manifests"],
        source=FolderSource(spark, data_dir),
        warehouse=FolderWarehouse(spark, new_scratch_path(spark, "warehouse")),
        run_log=RunLog(data.new_table("job_runs")),
    )
    tables = [("job_runs", job.run_log.table)]
    if with_targets:
        tables += _get_core_targets(job).values()
    copy_tasks = [
        partial(data.copy_into, table, name)
        for name, table in tables
        if name in SCHEMAS
    ]
    run_in_parallel(spark, *copy_tasks)
    return job


def _results_to_df(spark: SparkSession, results: list[EntryResult]) -> DataFrame:
    return create_small_df(spark, map(astuple, results), RESULT_SCHEMA)


def sync_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, and report each entry's mode, start point and row counts."""
    results = _create_sync_job(spark, data_dir).run(
        CORE_JOB, "N", "N", ENVIRONMENT, CLOCK
    )
    return _results_to_df(spark, results).select(*_REPORT_COLUMNS)


def sync_job_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the daily job's next run would load and delete, without running it."""
    job = _create_sync_job(spark, data_dir)
    return preview_run(job, Run(CORE_JOB, CLOCK, environment=ENVIRONMENT))


def sync_job_date_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with a begin time of 1 February, overriding the run log."""
    job = _create_sync_job(spark, data_dir)
    results = job.run(CORE_JOB, "N", "2024-02-01 00:00:00", ENVIRONMENT, CLOCK)
    return _results_to_df(spark, results).select(*_REPORT_COLUMNS)


def sync_job_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job in the QA environment, where it has to create its targets."""
    job = _create_sync_job(spark, data_dir, with_targets=False)
    results = job.run("retail-core-qa", "N", "N", "QA", CLOCK)
    return _results_to_df(spark, results).select(*_REPORT_COLUMNS)


def sync_job_forced_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a full load of the daily job's targets, and show that no older rows remain."""
    job = _create_sync_job(spark, data_dir)
    tables = {name: table for name, (_, table) in _get_core_targets(job).items()}
    rows_before = {name: table.count() for name, table in tables.items()}

    rows = []
    for result in job.run(CORE_JOB, "Y", "N", ENVIRONMENT, CLOCK):
        counts = (rows_before[result.target], result.rows_loaded, result.target_rows)
        oldest_load = (
            tables[result.target].read().agg(F.min(LOAD_TIMESTAMP)).collect()[0][0]
        )
        rows.append((result.entry_no, result.target, *counts, oldest_load))
        rows_before[result.target] = result.target_rows
    return create_small_df(
        spark,
        rows,
        "entry_no int, target string, rows_before bigint, rows_loaded bigint, "
        "target_rows bigint, oldest_load timestamp_ntz",
    )


def sync_job_stop_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy job, whose manifest references a dropped column, and report where it fails."""
    job = _create_sync_job(spark, data_dir, with_targets=False)
    job_name = "retail-legacy-prod"
    try:
        results = job.run(job_name, "N", "N", ENVIRONMENT, CLOCK)
    except SyncError as error:
        log.error("%s", error)
        results = error.results

    is_current_run = (col("job_name") == job_name) & (
        col("started_on") == time_literal(CLOCK)
    )
    run_state = job.run_log.table.read().where(is_current_run).agg(last_run()["state"])
    return _results_to_df(spark, results).select(
        "entry_no",
        "target_tname",
        "status",
        "target_rows",
        run_state.scalar().alias("run_state"),
        time_literal(job.run_log.begin_time(job_name)).alias("next_begin_time"),
    )


def sync_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the run is logged, a restart an hour later, and the next day's run.

    The restart rereads the same changes. Upserts are idempotent; keyless targets get duplicates.
    """
    job = _create_sync_job(spark, data_dir)
    run_results = [
        job.load(Run(CORE_JOB, CLOCK, environment=ENVIRONMENT)),
        job.run(CORE_JOB, "N", "N", ENVIRONMENT, CLOCK + timedelta(hours=1)),
        job.run(CORE_JOB, "N", "N", ENVIRONMENT, CLOCK + timedelta(days=1)),
    ]
    reports = {
        run_no: _results_to_df(spark, results)
        for run_no, results in enumerate(run_results, 1)
    }
    loaded_entries = union_with_label("run_no", reports).where(col("mode") != "skip")
    return loaded_entries.select(
        "run_no", "entry_no", "start_point", "rows_loaded", "target_rows"
    )
