"""Streaming load jobs for the retail dataset.

Each job replays its source tables in full as micro-batches, is stopped and resumed partway
through, and returns the final stored result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.rows import LOAD_TIMESTAMP
from loadwright.operators.increments import filter_changed_since
from loadwright.retail.data import SHIPMENT_KEY, TILL_KEY, TILL_VERSION, RetailDataset
from loadwright.runs.begin_times import DEFAULT_BEGIN_TIME
from loadwright.scratch import new_scratch_path
from loadwright.streaming.arrivals import start_arrivals
from loadwright.streaming.batches import Checkpoint
from loadwright.streaming.counts import compute_hourly_counts, start_audit
from loadwright.streaming.job_states import summarize_job_states, start_job_states
from loadwright.streaming.loads import start_append, start_change_log, start_upsert
from loadwright.streaming.replay import ReplayStream, run_replays


def _new_checkpoint(spark: SparkSession) -> Checkpoint:
    return Checkpoint(new_scratch_path(spark, "progress"))


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each stock move since the default begin time exactly once."""
    data = RetailDataset(spark, data_dir)
    moves = ReplayStream(data["stock_moves"])
    target = data.new_table("live_stock_moves")
    recent_moves = filter_changed_since(moves.stream, "moved_at", DEFAULT_BEGIN_TIME)
    run_replays(
        [moves], partial(start_append, recent_moves, target, _new_checkpoint(spark))
    )
    return target.read()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each till line from a stream of out-of-order changes."""
    data = RetailDataset(spark, data_dir)
    lines = ReplayStream(data["till_lines"])
    target = data.new_table("live_till_lines")
    quarantine = data.new_table("quarantine")
    upsert_args = (TILL_KEY, TILL_VERSION, _new_checkpoint(spark))
    run_replays(
        [lines], partial(start_upsert, lines.stream, target, quarantine, *upsert_args)
    )
    return target.read()


def stream_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shipment versions to a change log, deduplicating across incremental extracts."""
    data = RetailDataset(spark, data_dir)
    extracts = ReplayStream(data["stg_shipments"].union(data["stg_shipments_tmp"]))
    versions = extracts.stream.drop(LOAD_TIMESTAMP)
    change_log = data.new_table("shipment_log")
    keys = (*SHIPMENT_KEY, "updated_at")
    run_replays(
        [extracts],
        partial(start_change_log, versions, change_log, keys, _new_checkpoint(spark)),
    )
    return change_log.read()


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain audit counts of till lines by market and hour of modification."""
    data = RetailDataset(spark, data_dir)
    lines = ReplayStream(data["till_lines"])
    audit = data.new_table("till_audit")
    totals = compute_hourly_counts(
        lines.stream, "market", TILL_KEY, "modified_at", "received_at", "amount"
    )
    group_keys = ("market", "hour_start")
    run_replays(
        [lines], partial(start_audit, totals, audit, group_keys, _new_checkpoint(spark))
    )
    return audit.read()


def stream_begin_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each job's begin time and subsequent failures as runs are logged."""
    data = RetailDataset(spark, data_dir)
    runs = ReplayStream(
        data["job_runs"].select("job_name", "run_id", "state", "started_on")
    )
    states = data.new_table("job_states")
    failures = data.new_table("open_failures")
    run_replays(
        [runs],
        partial(
            start_job_states, runs.stream, states, failures, _new_checkpoint(spark)
        ),
    )
    return summarize_job_states(states)


def stream_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested file to its object, if it arrived within a day of the due time."""
    data = RetailDataset(spark, data_dir)
    request_columns = ("request_id", "feed", "due_at", "bucket_name", "object_keys")
    requests = ReplayStream(data["feed_requests"].select(*request_columns))
    objects = ReplayStream(data["bucket_objects"].drop("content"))
    matches = data.new_table("feed_arrivals")
    seen = data.new_table("feed_sightings")
    streams = (requests.stream, objects.stream)
    checkpoint = _new_checkpoint(spark)
    run_replays(
        [requests, objects],
        partial(start_arrivals, *streams, matches, seen, checkpoint),
    )
    return matches.read()
