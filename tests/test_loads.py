"""Tests for load strategies and repairs: reporting, input validation and idempotency."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from loadwright import Layout, LoadReport, Table
from loadwright.loads.backfill import Backfill
from loadwright.loads.backlog import publish_backlog
from loadwright.loads.changes import (
    update_scd2_history,
    repair_missed_changes,
    upsert_with_change_feed,
)
from loadwright.loads.deletes import sync_deletes, upsert_with_deletes
from loadwright.loads.drift import upsert_with_schema_evolution
from loadwright.loads.keyless import (
    AppendReport,
    append_new_rows,
    deduplicate_across_loads,
)
from loadwright.loads.newest import UpsertLatestReport, merge_latest, upsert_latest
from loadwright.loads.slices import reload_mismatched_slices
from loadwright.loads.validated import (
    ValidationRules,
    ValidationReport,
    validate_and_upsert,
)
from tests.support import (
    to_multiset,
    get_data_files,
    inject_task_failure,
    list_staged_paths,
)

SOURCE_SCHEMA = "k int, v string, at timestamp_ntz"
TARGET_SCHEMA = f"{SOURCE_SCHEMA}, _load_timestamp timestamp_ntz"
D1, D2, D3, OLD, CLOCK = (datetime(2024, 1, day) for day in (1, 2, 3, 10, 11))


def fail_once(monkeypatch, method_name: str, path: str) -> None:
    """Simulate a crash on the next call to `method_name` on the table at `path`."""
    original_method = getattr(Table, method_name)
    pending_failures = iter([True])

    def fail_first_call(self, *args, **kwargs):
        if self.path == path and next(pending_failures, False):
            raise InterruptedError
        return original_method(self, *args, **kwargs)

    monkeypatch.setattr(Table, method_name, fail_first_call)


def test_sync_deletes_preserves_null_keys_and_unaffected_files(frame, table):
    rows_by_file = [(1, "", D1, OLD), (None, "", D1, OLD)], [
        (2, "", D1, OLD),
        (2, "", D2, OLD),
    ]
    target = table("t", *[frame(TARGET_SCHEMA, *rows) for rows in rows_by_file])
    files_before = get_data_files(target)
    source_df = frame(SOURCE_SCHEMA, (1, "changed", D2), (3, "new", D2))
    assert sync_deletes(source_df, target, ["k"]) == LoadReport(0, 2)
    assert sync_deletes(source_df, target, ["k"]) == LoadReport(0, 0)
    assert (
        to_multiset(target.read()) == to_multiset(rows_by_file[0])
        and get_data_files(target) < files_before
    )


def test_tombstone_deletes_matching_key_and_is_not_stored(frame, table):
    existing_rows = [(k, "old", D1, OLD) for k in (None, 1, 1, 2, 3)]
    target = table("t", frame(TARGET_SCHEMA, *existing_rows))
    batch_df = frame(
        SOURCE_SCHEMA,
        (None, "gone", D2),
        (1, "gone", D2),
        (2, None, D2),
        (9, "gone", D2),
    )
    report = upsert_with_deletes(batch_df, target, ["k"], col("v") == "gone", CLOCK)
    assert report == LoadReport(1, 3)
    assert to_multiset(target.read()) == to_multiset(
        [existing_rows[0], existing_rows[4], (2, None, D2, CLOCK)]
    )


def test_checksums_detect_swapped_nulls_and_duplicate_pairs(frame, table, spread_out):
    schema = "k int, a int, b int"
    source_rows = [(1, 1, 1), (2, None, 1), (3, 1, 1), (None, 1, 1), (5, 1, 1)]
    existing_rows = [(1, 1, 1), (2, 1, None), *[(3, 1, 1)] * 3, (None, 1, 2), (4, 1, 1)]
    existing_df = frame(
        f"{schema}, _load_timestamp timestamp_ntz",
        *[(*row, OLD) for row in existing_rows],
    )
    target = table("t", existing_df)
    reports = [
        reload_mismatched_slices(frame(schema, *source_rows), target, ["k"], CLOCK)
        for _ in "12"
    ]
    assert reports == [LoadReport(4, 6), LoadReport(0, 0)]
    assert to_multiset(target.read()) == to_multiset(
        [(1, 1, 1, OLD)] + [(*row, CLOCK) for row in source_rows[1:]]
    )


def test_quarantine_records_first_failed_rule_and_preserves_target_rows(frame, table):
    future = datetime(2025, 1, 1)
    reasons_by_row = {
        (None, "?", future): "null_key",
        (1, "?", future): "repeated_key",
        (1, "ok", D2): "repeated_key",
        (2, "?", future): "future_change",
        (3, "?", CLOCK): "unknown_value",
    }
    valid_rows = [(4, None, D2), (5, "ok", D2)]
    target = table("t", frame(TARGET_SCHEMA, (1, "ok", D1, OLD), (4, "ok", D1, OLD)))
    rules = ValidationRules(
        ["k"], "at", {"unknown_value": frame("v string", ("ok",), ("ok",))}
    )
    for _ in range(2):
        report = validate_and_upsert(
            frame(SOURCE_SCHEMA, *reasons_by_row, *valid_rows),
            target,
            table("q"),
            rules,
            CLOCK,
        )
        assert report == ValidationReport(2, 5)
    assert to_multiset(table("q").read()) == to_multiset(
        [(*row, CLOCK, reason) for row, reason in reasons_by_row.items()]
    )
    assert to_multiset(target.read()) == to_multiset(
        [(1, "ok", D1, OLD)] + [(*row, CLOCK) for row in valid_rows]
    )


def test_upsert_latest_ignores_stale_versions(frame, table):
    existing_rows = [(1, "newer", D3, OLD), (2, "same", D2, OLD), (3, "", None, OLD)]
    target = table("t", frame(TARGET_SCHEMA, *existing_rows))
    latest_rows = [(2, "a", D2), (2, "b", D2), (3, "a", D1)]
    source_df = frame(
        SOURCE_SCHEMA,
        (1, "a", D2),
        (2, "a", D1),
        (2, "a", D2),
        (None, "a", D2),
        *latest_rows,
    )
    assert upsert_latest(
        source_df, target, ["k"], ["at"], D1, CLOCK
    ) == UpsertLatestReport(3, 2, 1)
    upsert_latest(source_df, target, ["k"], ["at"], D1, CLOCK)
    assert to_multiset(target.read()) == to_multiset(
        [(1, "newer", D3, OLD)] + [(*row, CLOCK) for row in latest_rows]
    )


def test_change_feed_reconciles_with_target_after_crash(frame, table, monkeypatch):
    existing_rows = [
        (1, "same", D1, OLD),
        (2, "a", D1, OLD),
        (3, "a", D1, OLD),
        (3, "a", D1, OLD),
    ]
    target = table("t", frame(TARGET_SCHEMA, *existing_rows))
    feed = table("feed")
    batch_df = frame(
        SOURCE_SCHEMA, (1, "same", D1), (2, "A", D1), (3, "a", D1), (4, None, D1)
    )
    fail_once(monkeypatch, "append", feed.path)
    with pytest.raises(InterruptedError):
        upsert_with_change_feed(batch_df, target, feed, ["k"], CLOCK)
    for _ in range(2):
        assert upsert_with_change_feed(
            batch_df, target, feed, ["k"], CLOCK
        ) == LoadReport(3, 3)

    is_preimage = col("change_type") == "update_before"
    preimages, postimages = (
        to_multiset(feed.read().where(condition).drop("change_type"))
        for condition in (is_preimage, ~is_preimage)
    )
    assert preimages == to_multiset(existing_rows[1:]) and to_multiset(
        existing_rows
    ) - preimages + postimages == to_multiset(target.read())
    assert list_staged_paths(target) == []


def test_scd2_adds_versions_only_when_values_change(frame, table):
    target = table("history")
    second_batch = [(1, "b", D2, D2), (2, None, D2, D2)]
    for batch in (
        [(1, "a", D1, D1), (2, None, D1, D1)],
        second_batch,
        second_batch,
        [(1, "a", D3, D3)],
    ):
        update_scd2_history(frame(TARGET_SCHEMA, *batch), target, ["k"], ["v"])
    closed_rows = [(1, 1, "a", D1, D2, False), (1, 2, "b", D2, D3, False)]
    current_rows = [(1, 3, "a", D3, None, True), (2, 1, None, D1, None, True)]
    assert to_multiset(target.read()) == to_multiset(closed_rows + current_rows)


def test_scd2_rejects_out_of_order_batch(frame, table):
    target = table("history")
    for day in (D1, D3):
        update_scd2_history(
            frame(TARGET_SCHEMA, (1, "a", day, day)), target, ["k"], ["v"]
        )
    with pytest.raises(ValueError, match="has sightings after"):
        update_scd2_history(
            frame(TARGET_SCHEMA, (1, "b", D2, D2)), target, ["k"], ["v"]
        )
    assert to_multiset(target.read()) == to_multiset([(1, 1, "a", D1, None, True)])


def test_repair_missed_changes_is_idempotent(frame, table):
    existing_rows = [
        (1, "a", D1, OLD),
        (2, "a", D1, OLD),
        (3, "a", None, OLD),
        (5, "a", D1, OLD),
    ]
    target = table("t", frame(TARGET_SCHEMA, *existing_rows))
    source_rows = [
        (1, "a", D1),
        (2, "a", D2),
        (3, "a ", None),
        (4, "a", D1),
        (5, "next run", D3),
    ]

    def repair():
        return repair_missed_changes(
            frame(SOURCE_SCHEMA, *source_rows), target, ["k"], "at", D3, CLOCK
        )

    expected_causes = [
        (2, "late", 1, "at"),
        (3, "silent", 1, "v"),
        (4, "absent", 0, None),
    ]
    assert to_multiset(repair()) == to_multiset(expected_causes)
    assert repair().isEmpty()
    assert to_multiset(target.read()) == to_multiset(
        [existing_rows[0], existing_rows[3]]
        + [(*row, CLOCK) for row in source_rows[1:4]]
    )


def test_schema_evolution_reports_drift_and_adds_columns(frame, table):
    target = table(
        "t",
        frame(TARGET_SCHEMA, (1, "a", D1, OLD)),
        frame(TARGET_SCHEMA, (2, "a", D1, OLD)),
    )
    source_df = frame("EXTRA int, AT timestamp_ntz, K smallint", (7, D2, 2))
    drift, report = upsert_with_schema_evolution(
        source_df, target, ["k"], "at", D1, CLOCK
    )
    assert [field.name for field in drift.added] == ["extra"]
    assert [field.name for field in drift.missing] == ["v"]
    assert [field.name for field in drift.retyped] == ["K"]
    assert report == LoadReport(1, 1)
    assert to_multiset(target.read()) == to_multiset(
        [(1, "a", D1, OLD, None), (2, None, D2, CLOCK, 7)]
    )


@pytest.mark.parametrize(
    "schema",
    [
        "k int, extra int",
        "at timestamp_ntz, extra int",
        "k date, at date, extra int",
        "k double, at date, extra int",
    ],
)
def test_incompatible_source_schema_leaves_target_unchanged(frame, table, schema):
    target = table("t", frame(TARGET_SCHEMA, (1, "a", D1, OLD)))
    with pytest.raises(Exception, match="no column|would lose values"):
        upsert_with_schema_evolution(frame(schema), target, ["k"], "at", D1, CLOCK)
    assert target.version().number == 1


def test_append_new_rows_adds_only_missing_occurrences(frame, table):
    target = table(
        "t",
        frame(TARGET_SCHEMA, (1, None, D2, D1), (1, None, D2, OLD), (2, "a", D2, OLD)),
    )
    source_df = frame(
        SOURCE_SCHEMA, *[(1, None, D2)] * 5, (2, "a", D2), (3, "too old", D1)
    )
    assert append_new_rows(source_df, target, "at", D2, CLOCK) == AppendReport(6, 3)
    assert append_new_rows(source_df, target, "at", D2, CLOCK) == AppendReport(6, 0)
    assert to_multiset(target.read())[1, None, D2, CLOCK] == 3


def test_deduplicates_across_loads_but_not_within_a_load(frame, table):
    retained_rows = (
        [(1, None, D1, CLOCK)] * 2 + [(2, "a", D1, OLD)] + [(3, "a", D1, OLD)] * 2
    )
    cross_load_duplicates = [(1, None, D1, OLD), (2, "a", D1, CLOCK)]
    target = table(
        "t",
        frame(TARGET_SCHEMA, *retained_rows),
        frame(TARGET_SCHEMA, *cross_load_duplicates),
    )
    assert (deduplicate_across_loads(target), deduplicate_across_loads(target)) == (
        2,
        0,
    )
    assert to_multiset(target.read()) == to_multiset(retained_rows)


def test_backfill_resumes_without_rereading_source_or_deleting_backfilled_rows(
    frame, table, monkeypatch
):
    existing_rows = [(1, "old", D1, CLOCK), (2, "old", D1, OLD), (9, "old", D1, OLD)]
    target = table("t", frame(TARGET_SCHEMA, *existing_rows))
    progress = table("progress")
    source_rows = [
        (1, "a", D1),
        (None, "a", D1),
        (1, "b", D2),
        (2, "b", D2),
        (1, "c", OLD),
    ]
    backfill = Backfill(
        frame(SOURCE_SCHEMA, *source_rows),
        target,
        progress,
        ["k"],
        "at",
        [D1, D2, D3],
        CLOCK,
    )

    fail_once(monkeypatch, "append", progress.path)
    with pytest.raises(InterruptedError):
        backfill.run()
    assert (
        replace(backfill, source=inject_task_failure(backfill.source)).run(max_chunks=1)
        == 1
    )
    assert (backfill.run(), backfill.run()) == (2, 0)

    assert to_multiset(target.read()) == to_multiset(
        [(9, "old", D1, OLD)] + [(*row, CLOCK) for row in source_rows]
    )
    assert to_multiset(progress.read()) == to_multiset(
        [(1, D1, 2, 1, 4), (2, D2, 2, 1, 5), (3, D3, 1, 0, 6)]
    )
    assert list_staged_paths(target) == []


def test_backlog_is_published_in_order_then_cleared(frame, table, monkeypatch):
    first_batch = [(1, "first", D1, D1), (2, "first", D1, D1), (None, "first", D1, D1)]
    later_rows = [(1, "second", D1, D2), (1, "third", D1, D3), (1, "third", D1, D3)]
    backlog = table("backlog", frame(TARGET_SCHEMA, *later_rows, *first_batch))
    ledger = table("ledger")
    target = table("t", frame(TARGET_SCHEMA, (1, "old", D1, OLD)))

    fail_once(monkeypatch, "append", ledger.path)
    with pytest.raises(InterruptedError):
        publish_backlog(backlog, target, ledger, ["k"], max_batches=1)
    assert publish_backlog(backlog, target, ledger, ["k"], max_batches=1) == 1
    assert (
        to_multiset(target.read()) == to_multiset(first_batch) and backlog.count() == 6
    )

    assert publish_backlog(backlog, target, ledger, ["k"]) == 2
    assert to_multiset(target.read()) == to_multiset(first_batch[1:] + later_rows[1:])
    assert to_multiset(ledger.read()) == to_multiset([(D1, 3), (D2, 1), (D3, 2)])
    assert backlog.count() == 0 and list_staged_paths(target) == []


@pytest.mark.parametrize("widths", [{}, {"k": 4}])
def test_merge_latest_preserves_ties_and_original_load_timestamps_in_any_layout(
    frame, table, spread_out, widths
):
    unmatched_rows = [
        (None, "a", D1, OLD),
        (6, "a", D1, OLD),
        (6, "a", D1, OLD),
        (6, "b", D2, OLD),
    ]
    retained_rows = [(1, "a", D2, OLD), (2, None, None, OLD), (3, "a", D1, OLD)]
    dropped_rows = [(3, "a", D1, OLD), (4, "a", None, OLD)]
    target = table("t")
    target.replace(
        frame(TARGET_SCHEMA, *unmatched_rows, *retained_rows, *dropped_rows),
        layout=Layout(widths),
    )

    def merge(*rows: tuple) -> LoadReport:
        return merge_latest(frame(TARGET_SCHEMA, *rows), target, ["k"], ["at"])

    stale_rows = [(1, "b", D1, CLOCK), (1, "c", None, CLOCK), (2, None, None, CLOCK)]
    latest_rows = [(2, "", None, CLOCK), (3, "A", D1, CLOCK), (4, "b", D1, CLOCK)]
    new_key_row = (5, None, None, CLOCK)
    assert merge(*stale_rows, *latest_rows, *latest_rows) == LoadReport(6, 5)
    assert merge(new_key_row, new_key_row) == LoadReport(1)
    assert merge() == LoadReport(0)
    assert to_multiset(target.read()) == to_multiset(
        [*unmatched_rows, *retained_rows, *latest_rows, new_key_row]
    )
    assert list_staged_paths(target) == []
