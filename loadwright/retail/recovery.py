"""Recovery scenarios for interrupted and concurrent loads."""

import logging
import threading
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from loadwright.frames import union_all
from loadwright.functions.rows import LOAD_TIMESTAMP, is_non_null_key
from loadwright.functions.times import time_literal
from loadwright.loads.backfill import Backfill
from loadwright.loads.backlog import publish_backlog
from loadwright.operators.increments import filter_changed_since, with_load_timestamp
from loadwright.retail.data import (
    CLOCK,
    CORE_JOB,
    SHIPMENT_KEY,
    TILL_KEY,
    RetailDataset,
)
from loadwright.retail.loads import TILL_LOOKBACK_START
from loadwright.session import run_in_parallel
from loadwright.targets.base import LoadReport
from loadwright.targets.table import RefusedError, Table
from loadwright.targets.versions import Step

log = logging.getLogger(__name__)


def upsert_restart_with_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shipments with failed runs' batches still staged; report each staged or batch ID."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_shipments")
    leftover_rows = target.staging.keep(Step(CORE_JOB, 0), data["stg_shipments_tmp"])

    batch = with_load_timestamp(
        filter_changed_since(data["shipments"], "updated_at", data.begin_time()), CLOCK
    )
    target.upsert(batch, SHIPMENT_KEY, Step.at(CORE_JOB, CLOCK))

    combined_rows = union_all(
        leftover_rows.select("shipment_id", lit(True).alias("is_leftover")),
        batch.select("shipment_id", lit(True).alias("is_in_batch")),
        target.read().select("shipment_id", "updated_at", LOAD_TIMESTAMP),
    )
    return (
        combined_rows.groupBy("shipment_id")
        .agg(
            count("is_leftover").alias("leftover_rows"),
            (count("is_in_batch") > 0).alias("in_batch"),
            count(LOAD_TIMESTAMP).alias("target_rows"),
            F.max("updated_at").alias("newest_update"),
            F.max(LOAD_TIMESTAMP).alias("newest_load"),
        )
        .where(col("in_batch") | (col("leftover_rows") > 0))
    )


def upsert_resume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an upsert of till lines, resume it twice, and summarize the target by store."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_till_lines")
    step = Step.at(CORE_JOB, CLOCK)
    batch = with_load_timestamp(
        filter_changed_since(data["till_lines"], "modified_at", TILL_LOOKBACK_START),
        CLOCK,
    )
    try:
        # Fail validation to abort the load after its files are written but before they are published.
        Table(spark, target.path, accepts=lambda df: False).upsert(
            batch, TILL_KEY, step
        )
    except RefusedError as error:
        log.warning("the first attempt stopped: %s", error)
    for _ in range(2):
        Table(spark, target.path).resume_upsert(TILL_KEY, step)

    is_current_load = col(LOAD_TIMESTAMP) == time_literal(CLOCK)
    return (
        target.read()
        .groupBy("store_id")
        .agg(
            count_if(is_current_load).alias("loaded_rows"),
            count_if(~is_current_load).alias("kept_rows"),
            count_if(~is_non_null_key(TILL_KEY)).alias("null_key_rows"),
            F.sum("amount").alias("total_amount"),
        )
    )


def concurrent_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shipments from a backfill and the daily load concurrently; return the target.

    The second writer to publish detects the conflict and retries against the new table version.
    """
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_shipments")
    cutoff = datetime(2024, 2, 27)
    start_barrier = threading.Barrier(2)

    def upsert_range(
        start: datetime, end: datetime | None, load_time: datetime
    ) -> LoadReport:
        start_barrier.wait()
        batch = with_load_timestamp(
            filter_changed_since(data["shipments"], "updated_at", start, end), load_time
        )
        return Table(spark, target.path).upsert(batch, SHIPMENT_KEY)

    backfill = partial(
        upsert_range, datetime(2024, 2, 1), cutoff, CLOCK - timedelta(minutes=1)
    )
    run_in_parallel(spark, backfill, partial(upsert_range, cutoff, None, CLOCK))
    return target.read()


def staged_backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish shipment batches staged by failed runs, pausing after one; return the target."""
    data = RetailDataset(spark, data_dir)
    copy_tasks = (
        partial(data.copy_of, name) for name in ("stg_shipments", "stg_shipments_tmp")
    )
    target, backlog = run_in_parallel(spark, *copy_tasks)
    published_batches = data.new_table("published_batches")
    publish_backlog(backlog, target, published_batches, SHIPMENT_KEY, max_batches=1)
    publish_backlog(backlog, target, published_batches, SHIPMENT_KEY)
    return target.read()


def chunked_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2024 till lines in five chunks, pausing after two; return the progress table."""
    data = RetailDataset(spark, data_dir)
    backfill = Backfill(
        source=data["till_lines"],
        target=data.copy_of("stg_till_lines"),
        progress=data.new_table("backfill_progress"),
        keys=TILL_KEY,
        change_column="modified_at",
        starts=[
            datetime(2024, 1, 1) + timedelta(weeks=2 * chunk) for chunk in range(5)
        ],
        clock=CLOCK,
    )
    backfill.run(max_chunks=2)
    backfill.run()
    return backfill.progress.read()
