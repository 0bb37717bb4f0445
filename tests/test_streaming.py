"""Tests for streaming loads that replay a micro-batch after crashing before the checkpoint."""

from datetime import datetime
from functools import partial
from itertools import count
from shutil import rmtree

import pytest
from pyspark.errors import StreamingQueryException

from loadwright import Table
from loadwright.streaming.arrivals import start_arrivals
from loadwright.streaming.batches import Checkpoint
from loadwright.streaming.counts import start_audit
from loadwright.streaming.job_states import summarize_job_states, start_job_states
from loadwright.streaming.loads import start_append, start_change_log, start_upsert
from tests.support import to_multiset

D1, D2, D3, D4 = (datetime(2024, 1, day) for day in (1, 2, 3, 4))


class LandingZone:
    """A Parquet source directory that tests append to with `drop` and read through `stream`."""

    def __init__(self, spark, frame, folder, schema):
        folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))
        self.drop = lambda *rows: frame(schema, *rows).write.parquet(
            str(folder), mode="append"
        )


@pytest.fixture
def landing(spark, frame, tmp_path):
    counter = count()
    return lambda schema: LandingZone(
        spark, frame, tmp_path / f"landing{next(counter)}", schema
    )


@pytest.fixture
def checkpoint(tmp_path):
    return Checkpoint(str(tmp_path / "checkpoint"), {"availableNow": True})


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a streaming load to completion, crashing and restarting after each table commit."""
    original_commit = Table._commit

    def commit_and_crash(self, draft, report, step=None):
        report = original_commit(self, draft, report, step)
        if step is not None:
            raise InterruptedError("made-up crash")
        return report

    def run(start_query):
        for n_crashes in range(4):
            try:
                start_query().awaitTermination()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            else:
                assert n_crashes > 0
                return
        pytest.fail("the load keeps publishing")

    monkeypatch.setattr(Table, "_commit", commit_and_crash)
    return run


def test_append_writes_rows_exactly_once_and_records_batches(
    landing, table, checkpoint, run_with_crashes
):
    source, target = landing("v int"), table("t")
    for batch in ([(1,), (1,)], [(1,)]):
        source.drop(*batch)
        run_with_crashes(partial(start_append, source.stream, target, checkpoint))
    assert to_multiset(target.read().select("v")) == to_multiset([(1,)] * 3)
    history_df = target.history().dropna().select("step", "rows_loaded")
    assert to_multiset(history_df) == to_multiset([(0, 2), (1, 1)])


def test_checkpoint_reset_does_not_skip_batches(landing, table, checkpoint):
    target = table("t")
    for value in (1, 2):
        source = landing("v int")
        source.drop((value,))
        start_append(source.stream, target, checkpoint).awaitTermination()
        rmtree(checkpoint.folder)
    assert to_multiset(target.read().select("v")) == to_multiset([(1,), (2,)])


def test_upsert_keeps_latest_records_and_quarantines_once(
    landing, table, checkpoint, run_with_crashes
):
    source = landing("k int, at int, v string")
    target = table("t")
    quarantine = table("q")
    start_query = partial(
        start_upsert, source.stream, target, quarantine, ["k"], ["at"], checkpoint
    )
    for batch in (
        [(1, 2, "a"), (2, None, "a"), (None, 1, "a")],
        [(1, 1, "b"), (1, 2, "c"), (2, 1, "b")],
    ):
        source.drop(*batch, (1, 2, "a"))
        run_with_crashes(start_query)
    assert to_multiset(target.read().select("k", "at", "v")) == to_multiset(
        [(1, 2, "a"), (1, 2, "c"), (2, 1, "b")]
    )
    assert quarantine.count() == 1


def test_change_log_deduplicates_row_versions(
    landing, table, checkpoint, run_with_crashes
):
    source = landing("k int, v string")
    log = table("log")
    for batch in (
        [(1, None), (None, "a"), (1, None)],
        [(1, None), (None, "a"), (1, "")],
    ):
        source.drop(*batch)
        run_with_crashes(
            partial(start_change_log, source.stream, log, ["k"], checkpoint)
        )
    assert to_multiset(log.read()) == to_multiset([(1, None), (None, "a"), (1, "")])


def test_audit_does_not_double_count_replayed_batches(
    landing, table, checkpoint, run_with_crashes
):
    source = landing("g string")
    audit = table("audit")
    counts_df = source.stream.groupBy("g").count()
    for batch in ([("a",), (None,)], [(None,), ("b",)]):
        source.drop(*batch)
        run_with_crashes(partial(start_audit, counts_df, audit, ["g"], checkpoint))
    assert to_multiset(audit.read()) == to_multiset([("a", 1), ("b", 1), (None, 2)])


def test_late_success_clears_only_earlier_failures(
    landing, table, checkpoint, run_with_crashes
):
    runs = landing(
        "job_name string, run_id bigint, state string, started_on timestamp_ntz"
    )
    start_query = partial(
        start_job_states, runs.stream, table("states"), table("failures"), checkpoint
    )

    runs.drop(("j", 1, "FAILED", D1), ("j", 2, "ERROR", D2), ("j", 4, "TIMEOUT", D3))
    run_with_crashes(start_query)
    assert to_multiset(summarize_job_states(table("states"))) == to_multiset(
        [("j", "2024-01-01 00:00:00", 3, "TIMEOUT", 3)]
    )

    runs.drop(("j", 3, "SUCCEEDED", D2), ("j", 5, "RUNNING", D4))
    run_with_crashes(start_query)
    assert to_multiset(summarize_job_states(table("states"))) == to_multiset(
        [("j", "2024-01-02 00:00:00", 1, "RUNNING", 5)]
    )


@pytest.fixture
def arrivals(landing):
    requests = landing(
        "request_id bigint, feed string, due_at timestamp_ntz, "
        "bucket_name string, object_keys array<string>"
    )
    objects = landing(
        "bucket_name string, path string, modification_time timestamp_ntz, length bigint"
    )
    return requests, objects


def test_files_and_requests_match_regardless_of_arrival_order(
    arrivals, table, checkpoint, run_with_crashes
):
    requests, objects = arrivals
    matches, seen = table("matches"), table("seen")
    start_query = partial(
        start_arrivals, requests.stream, objects.stream, matches, seen, checkpoint
    )
    early_request = (1, "f", D2, "b", ["late", "late", "too late", None])
    late_request = (2, "f", D2, "b", ["early"])

    requests.drop(early_request)
    objects.drop(("b", "early", D1, 5))
    run_with_crashes(start_query)
    assert matches.count() == 0

    requests.drop(early_request, late_request)
    objects.drop(("b", "early", D1, 5), ("b", "late", D3, 6), ("b", "too late", D4, 7))
    run_with_crashes(start_query)
    assert to_multiset(matches.read()) == to_multiset(
        [(1, "late", "f", D2, D3, 6, True), (2, "early", "f", D2, D1, 5, False)]
    )


def test_late_request_matches_file_without_scanning_unrelated_partitions(
    arrivals, table, checkpoint
):
    requests, objects = arrivals
    matches, seen = table("matches"), table("seen")
    start_query = partial(
        start_arrivals, requests.stream, objects.stream, matches, seen, checkpoint
    )
    objects.drop(
        *[("b", f"day {day}", datetime(2024, 1, day), day) for day in range(1, 21)]
    )
    start_query().awaitTermination()

    # Delete the date partitions outside the match window so the next batch fails if it reads them.
    pruned_partitions = [
        partition
        for partition in seen.version().parts
        if partition[-2:] not in ("01", "02", "03")
    ]
    for partition in pruned_partitions:
        rmtree(f"{seen.data_folder}/{partition}")
    requests.drop((1, "f", D2, "b", ["day 3", "day 4"]))
    start_query().awaitTermination()
    assert len(pruned_partitions) == 17 and to_multiset(matches.read()) == to_multiset(
        [(1, "day 3", "f", D2, D3, 3, True)]
    )
