"""Tests for Parquet table loads, including failure recovery and concurrent writes."""

import threading
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from loadwright import Layout, LoadReport, RefusedError, Step, Table
from loadwright.functions.rows import ColumnError
from loadwright.scratch import new_scratch_path
from loadwright.session import run_in_parallel
from loadwright.targets import staging
from loadwright.targets.versions import ConflictError
from tests.support import (
    to_multiset,
    get_data_files,
    inject_task_failure,
    list_staged_paths,
)

ROW_SCHEMA = "k1 int, k2 int, v string"
KEYS = ("k1", "k2")

rows_with_few_keys = st.lists(
    st.tuples(
        st.sampled_from([None, 0, 1]),
        st.sampled_from([None, 0, 1]),
        st.sampled_from("ab"),
    ),
    max_size=12,
)


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(old=rows_with_few_keys, batch=rows_with_few_keys)
def test_upsert_is_delete_then_insert(spark, frame, old, batch):
    target = Table(spark, new_scratch_path(spark, "target"))
    target.replace(frame(ROW_SCHEMA, *old))
    report = target.upsert(frame(ROW_SCHEMA, *batch), KEYS)

    upsert_keys = {row[:2] for row in batch if None not in row[:2]}
    unmatched_rows = [row for row in old if row[:2] not in upsert_keys]
    assert to_multiset(target.read()) == Counter(unmatched_rows + batch)
    assert report == LoadReport(len(batch), len(old) - len(unmatched_rows))
    assert list_staged_paths(target) == []


def test_upsert_keeps_batch_duplicates_and_never_matches_null_keys(
    frame, table, spread_out
):
    old = [
        (1, 1, "t"),
        (1, 1, "t2"),
        (1, 2, "t"),
        (None, 1, "t"),
        (3, None, "t"),
        (4, 4, "t"),
    ]
    batch = [(1, 1, "b"), (1, 1, "b"), (None, 1, "b"), (3, None, "b"), (9, 9, "b")]
    target = table("t", frame(ROW_SCHEMA, *old))
    assert target.upsert(frame(ROW_SCHEMA, *batch), KEYS) == LoadReport(5, 2)
    assert to_multiset(target.read()) == to_multiset(old[2:] + batch)


def test_upsert_rewrites_only_affected_partitions(frame, table):
    target = table("t")
    target.replace(
        frame(ROW_SCHEMA, *[(k, 0, "old") for k in range(8)]), layout=Layout({"k1": 2})
    )
    files_before = get_data_files(target)
    snapshot_df = target.read()
    target.upsert(frame(ROW_SCHEMA, (0, 0, "new")), KEYS)
    assert len(files_before) == 4 and len(files_before & get_data_files(target)) == 3
    target.upsert(frame(ROW_SCHEMA, (7, 0, "new")), KEYS)
    assert len(files_before & get_data_files(target)) == 2

    assert to_multiset(target.read()) == to_multiset(
        [(k, 0, "new" if k in (0, 7) else "old") for k in range(8)]
    )
    assert to_multiset(snapshot_df) == to_multiset([(k, 0, "old") for k in range(8)])


@pytest.mark.parametrize("widths", [{}, {"d.ay": 7, "at": 1}, {"v": 1}])
def test_upsert_on_temporal_and_string_keys_with_special_characters_in_path(
    spark, frame, tmp_path, widths
):
    schema = "`d.ay` date, at timestamp_ntz, name string, v int"
    key = (date(2024, 3, 10), datetime(2024, 3, 10, 2, 30, 0, 1), "é")
    target = Table(spark, str(tmp_path / "a b%20+é" / "data" / "t"))
    target.replace(frame(schema, (*key, 1)), layout=Layout(widths))
    target.append(frame(schema, (*key[:2], "É", 1)))
    target.upsert(frame(schema, (*key, 2)), ["D.AY", "at", "name"])
    assert to_multiset(target.read()) == to_multiset([(*key, 2), (*key[:2], "É", 1)])


def test_columns_are_matched_by_name_and_cast_to_target_types(frame, table):
    target = table("t", frame("k bigint, v string", (1, "old"), (2, "old")))
    target.upsert(frame("V string, K int", ("new", 1)), ["k"])
    target.append(frame("v string, k smallint", ("more", 3)))
    assert target.read().dtypes == [("k", "bigint"), ("v", "string")]
    assert to_multiset(target.read()) == to_multiset(
        [(1, "new"), (2, "old"), (3, "more")]
    )


def test_mismatched_columns_are_rejected_before_any_write(frame, table):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    with pytest.raises(ColumnError):
        target.append(frame("k1 int, k2 int, other string", (1, 1, "new")))
    with pytest.raises(ColumnError):
        target.upsert(frame(ROW_SCHEMA, (1, 1, "new")), ["k3"])
    assert target.version().number == 1 and list_staged_paths(target) == []


@pytest.mark.parametrize(
    ("stored", "offered", "value"),
    [
        ("decimal(12,2)", "decimal(14,4)", Decimal("1.2345")),
        ("int", "double", 2.9),
        ("bigint", "decimal(5,1)", Decimal("2.9")),
        ("float", "double", 0.1),
        ("double", "bigint", 2**53 + 1),
        ("date", "timestamp_ntz", datetime(2024, 1, 1, 12)),
        ("array<int>", "array<double>", [2.9]),
        ("struct<a: int>", "struct<a: int, b: int>", {"a": 1, "b": 2}),
    ],
)
def test_lossy_casts_are_rejected(frame, table, stored, offered, value):
    target = table("t", frame(f"k int, v {stored}"))
    for load in (target.append, partial(target.upsert, keys=["k"])):
        with pytest.raises(ColumnError, match="would lose values"):
            load(frame(f"k int, v {offered}", (1, value)))
    assert target.version().number == 1 and list_staged_paths(target) == []


def test_empty_append_and_upsert_keep_data_and_empty_replace_truncates(frame, table):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    files_before = get_data_files(target)
    assert (
        target.append(frame(ROW_SCHEMA))
        == target.upsert(frame(ROW_SCHEMA), KEYS)
        == LoadReport(0)
    )
    assert get_data_files(target) == files_before
    target.replace(frame(ROW_SCHEMA))
    assert target.count() == 0 and target.read().columns == ["k1", "k2", "v"]


@pytest.mark.parametrize(
    "load", [Table.replace, Table.append, partial(Table.upsert, keys=KEYS)]
)
def test_failed_load_preserves_existing_rows(frame, table, load):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    with pytest.raises(Exception, match="made-up failure"):
        load(target, inject_task_failure(frame(ROW_SCHEMA, (1, 1, "new"))))
    assert to_multiset(target.read()) == to_multiset([(1, 1, "old")])
    assert (
        list_staged_paths(target) == []
        and len(list(Path(target.path, "data").iterdir())) == 1
    )


@pytest.mark.parametrize(
    "load", [Table.replace, Table.append, partial(Table.upsert, keys=["id"])]
)
def test_task_retries_do_not_duplicate_or_double_count_rows(spark, table, load):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")

    source_df = spark.range(60_000, numPartitions=2)
    target = table("t")
    assert load(
        target, source_df.mapInArrow(fail_first_attempt, "id bigint")
    ) == LoadReport(60_000)
    assert target.count() == target.read().distinct().count() == 60_000


def test_load_is_not_published_when_result_fails_validation(spark, frame, table):
    path = table("t", frame(ROW_SCHEMA, (1, 1, "old"), (2, 2, "old"))).path
    target = Table(spark, path, accepts=lambda df: df.count() >= 2)
    with pytest.raises(RefusedError):
        target.replace(frame(ROW_SCHEMA, (1, 1, "alone")))
    assert len(list(Path(target.data_folder).iterdir())) == 1
    target.upsert(frame(ROW_SCHEMA, (1, 1, "new")), KEYS)
    assert to_multiset(target.read()) == to_multiset([(1, 1, "new"), (2, 2, "old")])


def test_partitioning_handles_null_and_boundary_keys(frame, table):
    keys = [None, -(2**63), -1, 0, 2**63 - 1]
    target = table("t")
    target.replace(frame("k bigint", *zip(keys)), layout=Layout({"k": 10}))
    assert len(target.version().parts) == 5
    assert target.replace_keys(
        frame("k bigint", (None,), (2**63 - 1,), (1,))
    ) == LoadReport(0, 2)
    assert (
        to_multiset(target.read()) == to_multiset(zip(keys[1:4]))
        and target.count() == 3
    )


def test_growing_table_is_automatically_partitioned_by_key(spark, table, spread_out):
    target = table("t")
    for start, end, expected_partitions in [(0, 60, 1), (60, 400, 1), (395, 396, 10)]:
        target.upsert(spark.range(start, end), ["id"])
        assert len(target.version().parts) == expected_partitions
    files_before = get_data_files(target)
    assert target.upsert(spark.range(390, 400), ["id"]) == LoadReport(10, 10)
    assert len(files_before - get_data_files(target)) == 1 and to_multiset(
        target.read()
    ) == to_multiset(spark.range(400))


def test_string_keys_are_hash_partitioned(frame, table, spread_out):
    target = table(
        "t", frame("k string, v int", *[(f"key {n}", 0) for n in range(400)])
    )
    target.arrange(["k"])
    files_before = get_data_files(target)
    assert target.upsert(frame("k string, v int", ("key 7", 1)), ["k"]) == LoadReport(
        1, 1
    )
    assert len(files_before) == 10 and len(files_before - get_data_files(target)) == 1


def test_full_load_keeps_layout_unless_partition_columns_change(frame, table):
    target = table("t")
    target.create(frame(ROW_SCHEMA).schema, Layout({"k1": 1}))
    target.replace(frame(ROW_SCHEMA, (1, 1, "a"), (2, 2, "b")))
    assert len(target.version().parts) == 2
    target.replace(frame("k1 string", ("x",)))
    assert target.version().layout == Layout() and to_multiset(
        target.read()
    ) == to_multiset([("x",)])


def test_replaying_published_step_is_idempotent(frame, table):
    target = table("t")
    first_step = Step("writer", 0)
    second_step = Step("writer", 1)
    for step, n in [
        (first_step, 1),
        (second_step, 2),
        (first_step, 3),
        (second_step, 4),
        (Step("other", 0), 5),
    ]:
        target.append(frame(ROW_SCHEMA, *[(n, n, "")] * n), step)
    assert target.count() == 8
    assert (target.published(first_step), target.published(second_step)) == (
        LoadReport(1),
        LoadReport(2),
    )
    assert target.published(Step("writer", 2)) is None
    history_df = target.history().select("number", "writer", "step", "rows_loaded")
    assert to_multiset(history_df) == to_multiset(
        [(1, "writer", 0, 1), (2, "writer", 1, 2), (3, "other", 0, 5)]
    )


def test_out_of_order_step_raises(frame, table):
    target = table("t")
    target.append(frame(ROW_SCHEMA, (1, 1, "later")), Step("writer", 5))
    with pytest.raises(ValueError, match="too late"):
        target.append(frame(ROW_SCHEMA, (1, 1, "earlier")), Step("writer", 4))


def test_rewrite_allows_concurrent_append_but_conflicts_on_removed_parts(frame, table):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    base_version = target.version()
    target.append(frame(ROW_SCHEMA, (2, 2, "meanwhile")))
    with pytest.raises(ConflictError):
        target.rewrite(base_version, base_version.parts, Layout({"k1": 1}))
    target.rewrite(base_version, base_version.parts, base_version.layout)
    with pytest.raises(ConflictError):
        target.rewrite(base_version, base_version.parts, base_version.layout)
    assert target.count() == 2
    assert to_multiset(target.read()) == to_multiset(
        [(1, 1, "old"), (2, 2, "meanwhile")]
    )


def test_append_adapts_to_concurrent_layout_change(frame, table, monkeypatch):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    stale_versions = iter([target.version()])
    get_latest_version = target.version
    target.replace(target.read(), layout=Layout({"k1": 1}))
    monkeypatch.setattr(
        target, "version", lambda: next(stale_versions, None) or get_latest_version()
    )
    assert target.append(frame(ROW_SCHEMA, (2, 2, "appended"))) == LoadReport(1)
    assert target.upsert(frame(ROW_SCHEMA, (2, 2, "new")), KEYS) == LoadReport(1, 1)


def test_interrupted_upsert_resumes_from_staging(frame, table, monkeypatch):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    step = Step("nightly", 1)
    batch = [(1, 1, "new"), (None, 1, "new")]
    with pytest.raises(LookupError):
        target.resume_upsert(KEYS, step)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_commit", lambda *_: 1 / 0)
        target.upsert(frame(ROW_SCHEMA, *batch), KEYS, step)
    assert (
        to_multiset(target.read()) == to_multiset([(1, 1, "old")])
        and len(list_staged_paths(target)) == 1
    )

    assert target.upsert(
        inject_task_failure(frame(ROW_SCHEMA, *batch)), KEYS, step
    ) == LoadReport(2, 1)
    assert target.resume_upsert(KEYS, step) == LoadReport(2, 1)
    assert to_multiset(target.read()) == to_multiset(batch)
    assert list_staged_paths(target) == [] and target.version().number == 2


def test_batch_staged_by_previous_process_is_published_but_not_deleted(
    frame, table, monkeypatch
):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    step = Step("nightly", 1)
    orphaned_df = target.staging.keep(step, frame(ROW_SCHEMA, (1, 1, "new")))
    monkeypatch.setattr(staging, "_made_here", {})
    assert (
        target.resume_upsert(KEYS, step)
        == target.resume_upsert(KEYS, step)
        == LoadReport(1, 1)
    )
    assert (
        to_multiset(target.read())
        == to_multiset(orphaned_df)
        == to_multiset([(1, 1, "new")])
    )
    assert target.staging.kept(step) is None

    target.staging.keep(step, frame(ROW_SCHEMA, (2, 2, "own")))
    assert to_multiset(target.staging.kept(step)) == to_multiset([(2, 2, "own")])
    target.staging.release(step)
    assert (
        sum(path.is_dir() for path in list_staged_paths(target)[0].iterdir())
        == orphaned_df.count()
        == 1
    )


def test_load_preserves_staged_data_of_other_steps(frame, table):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    failed_step = Step("nightly", 1)
    target.staging.keep(failed_step, frame(ROW_SCHEMA, (1, 1, "stale")))
    target.upsert(frame(ROW_SCHEMA, (2, 2, "new")), KEYS, Step("nightly", 2))
    assert to_multiset(target.read()) == to_multiset([(1, 1, "old"), (2, 2, "new")])
    assert to_multiset(target.staging.kept(failed_step)) == to_multiset(
        [(1, 1, "stale")]
    )


def test_swap_based_on_stale_version_raises_conflict(frame, table):
    target = table("t", frame(ROW_SCHEMA, (1, 1, "old")))
    matches = target.find(frame("k1 int", (1,)))
    target.append(frame(ROW_SCHEMA, (2, 2, "meanwhile")))
    with pytest.raises(ConflictError):
        target.swap(matches, frame(ROW_SCHEMA, (1, 1, "new")))
    assert to_multiset(target.read()) == to_multiset(
        [(1, 1, "old"), (2, 2, "meanwhile")]
    )
    assert len(list(Path(target.path, "data").iterdir())) == 2
    assert len(list(Path(target.path, "versions").rglob("version.json"))) == 2


def test_concurrent_loads_all_commit(spark, frame, table):
    target = table("t", frame(ROW_SCHEMA, *[(k, 0, "old") for k in range(4)]))
    barrier = threading.Barrier(6)

    def load(k: int) -> None:
        thread_target = Table(spark, target.path)
        batch_df = frame(ROW_SCHEMA, (k, 0, "new"))
        barrier.wait()
        (
            thread_target.upsert(batch_df, KEYS)
            if k < 3
            else thread_target.append(batch_df)
        )

    run_in_parallel(spark, *[partial(load, k) for k in range(6)])
    assert to_multiset(target.read()) == to_multiset(
        [(3, 0, "old")] + [(k, 0, "new") for k in range(6)]
    )
    assert target.version().number == 7 and list_staged_paths(target) == []


def test_missing_table_has_zero_count_and_raises_on_read(table):
    assert table("t").count() == 0
    with pytest.raises(FileNotFoundError):
        table("t").read()
