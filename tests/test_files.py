"""Tests for listing, reading and delivering files."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyarrow import fs as arrow_fs
from pyspark.sql.functions import format_string

from loadwright.feeds.exports import export_csv
from loadwright.feeds.mail import write_outbox, prepare_emails
from loadwright.feeds.shares import deliver, ingest_share_files
from loadwright.feeds.staging import stage_feed_files
from loadwright.plans.manifests import entries
from loadwright.retail.data import RetailDataset
from loadwright.runs.alerts import build_alert_cards, queue_cards
from loadwright.sources.listing import list_files
from loadwright.targets.folders import copy_files, make_file_writer, write_files
from tests.support import to_multiset, read_file_tree

YAML_MANIFEST = """
# Loaded every night.
tables:
  - source_tname: orders
    target_db: "LAKE_{{ENV}}"
    lookback_days: 3
    comment: unknown fields are ignored
  - {source_tname: ' é ', primary_key: 12}
"""


def write_file_tree(root: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")


@pytest.mark.parametrize("folders_per_visit", [1, 100])
def test_recursive_listing_returns_all_matching_files(
    spark, tmp_path, folders_per_visit
):
    matching_files = {
        "top.csv": "é",
        "_a/.b/empty.csv": "",
        "x=1/a b%20c.csv": "12",
        "d.csv/e/f/_g.csv": "1",
    }
    root = tmp_path / "a b"
    write_file_tree(root, {**matching_files, "x=1/no.CSV": "", "x=1/no.csv.tmp": ""})
    for name in matching_files:
        os.utime(root / name, ns=(0, 1_700_000_000_123_456_000))

    modified_at = datetime(2023, 11, 14, 22, 13, 20, 123456)
    listing_df = list_files(
        spark, str(root), "*.csv", folders_per_visit=folders_per_visit
    )
    assert to_multiset(listing_df) == to_multiset(
        [
            (name, Path(name).name, len(text.encode()), modified_at)
            for name, text in matching_files.items()
        ]
    )


def test_listing_can_skip_subdirectories_and_raises_on_missing_root(spark, tmp_path):
    write_file_tree(tmp_path, {"a.txt": "", "below/b.txt": ""})
    listing_df = list_files(spark, str(tmp_path), recursive=False)
    assert to_multiset(listing_df.select("path")) == to_multiset([("a.txt",)])
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_files(spark, str(tmp_path / "gone"))


def test_remote_filesystem_listing_matches_local_listing(spark, tmp_path, monkeypatch):
    write_file_tree(tmp_path, {"share/a.txt": "a", "share/below/b.txt": ""})
    local_listing = to_multiset(list_files(spark, str(tmp_path / "share")))
    remote_fs = arrow_fs.SubTreeFileSystem(str(tmp_path), arrow_fs.LocalFileSystem())
    monkeypatch.setattr(
        "loadwright.sources.listing.for_tasks", lambda _, root: (remote_fs, root)
    )
    assert (
        to_multiset(list_files(spark, "share")) == local_listing
        and len(local_listing) == 2
    )


def test_interrupted_write_preserves_existing_file(spark, tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise ConnectionError("made-up failure")

    write_file_tree(tmp_path, {"a.csv": "old"})
    with pytest.raises(ConnectionError):
        make_file_writer(spark, str(tmp_path))("a.csv", yield_chunk_then_fail())
    assert read_file_tree(tmp_path) == {"a.csv": b"old"}


def test_export_csv_overwrites_without_leaving_extra_files(frame, tmp_path):
    write_file_tree(tmp_path, {"out/1.csv": "exported yesterday"})
    df = frame("k int, v string", (1, ' a,"b"\r\n'), (2, None))
    for _ in range(2):
        export_csv(df, format_string("out/%s.csv", "k"), str(tmp_path))
    assert read_file_tree(tmp_path) == {
        "out/1.csv": b'k,v\n1," a,""b""\r\n"\n',
        "out/2.csv": b"k,v\n2,\n",
    }


def test_deliver_writes_exact_copies_and_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = RetailDataset(spark, str(awkward_dir))
    root = tmp_path / "out"
    write_file_tree(root, {"share/in/a.csv": "delivered yesterday"})
    contents = {
        (obj.bucket_name, obj.path): obj.content
        for obj in dataset["bucket_objects"].collect()
    }
    requests_by_id = {row.request_id: row for row in dataset["feed_requests"].collect()}
    for _ in range(2):
        report = deliver(
            dataset["feed_requests"], dataset["bucket_objects"], str(root)
        ).collect()
        copied = {
            row.destination: requests_by_id[row.request_id]
            for row in report
            if row.status == "copied"
        }
        assert "share/in/a.csv" in copied
        assert read_file_tree(tmp_path) == {
            f"out/{destination}": contents[
                request.bucket_name, request.object_keys[0]
            ].encode()
            for destination, request in copied.items()
        }


@pytest.mark.parametrize("path", ["../a.csv", "/a.csv", "a\\..\\..\\b.csv"])
def test_write_files_rejects_path_traversal(frame, tmp_path, path):
    with pytest.raises(Exception, match="not a path below"):
        write_files(
            frame("path string, content string", (path, "x")), str(tmp_path / "out")
        )
    assert read_file_tree(tmp_path) == {}


def test_copy_files_rejects_source_path_traversal(frame, tmp_path):
    write_file_tree(tmp_path, {"private.txt": "x", "store/a.txt": ""})
    files_df = frame("path string, source string", ("a.txt", "../private.txt"))
    with pytest.raises(Exception, match="not a path below"):
        copy_files(files_df, str(tmp_path / "store"), str(tmp_path / "out"))


def test_deliver_copies_from_store_when_listing_has_no_content(frame, tmp_path):
    write_file_tree(tmp_path, {"store/b/out/a.zip": "é"})
    schema = (
        "request_id bigint, object_keys array<string>, channel string, due_at timestamp_ntz, "
        "bucket_name string, share_name string, remote_folder string, remote_file_name string"
    )
    common_fields = ("share", datetime(2024, 1, 1), "b", "share", "in", None)
    requests_df = frame(
        schema, (1, ["out/a.zip"], *common_fields), (2, ["out/b.zip"], *common_fields)
    )
    listing_df = frame("bucket_name string, path string", ("b", "out/a.zip"))
    report_df = deliver(
        requests_df, listing_df, str(tmp_path / "out"), store=str(tmp_path / "store")
    )
    assert to_multiset(report_df.drop("destination")) == to_multiset(
        [(1, "copied", 2), (2, "missing", None)]
    )
    assert read_file_tree(tmp_path / "out") == {"share/in/a.zip": "é".encode()}


def test_ingest_copies_new_and_changed_files_byte_for_byte(table, tmp_path):
    share_dir = tmp_path / "share"
    store_dir = tmp_path / "store"
    ledger = table("ledger")
    write_file_tree(
        share_dir, {"in/same.gz": "not compressed", "in/_empty.gz": "", "left.txt": ""}
    )
    (share_dir / "large.gz").write_bytes(bytes(range(256)) * 10_000)

    def ingest() -> int:
        return ingest_share_files(
            str(share_dir), str(store_dir), ledger, "*.gz"
        ).rows_loaded

    assert (ingest(), ingest()) == (3, 0)
    write_file_tree(share_dir, {"in/_empty.gz": "filled", "new/é.gz": "é"})
    assert ingest() == 2

    expected = read_file_tree(share_dir)
    del expected["left.txt"]
    assert read_file_tree(store_dir) == expected
    expected_sizes = [(path, len(content)) for path, content in expected.items()]
    assert to_multiset(ledger.read().select("path", "file_bytes")) == to_multiset(
        expected_sizes
    )


def test_redelivered_feed_file_replaces_only_its_own_rows(frame, table):
    staged = table("staged")
    quarantine = table("quarantine")
    initial_files = {"a.csv": "n\n1\nx", "b.csv": "n\n2", "c.csv": "n\n3"}
    for files, n_quarantined in (
        (initial_files, 1),
        ({"a.csv": "n\n4", "c.csv": ""}, 0),
    ):
        rows = [("b", *file) for file in files.items()]
        objects_df = frame("bucket_name string, path string, content string", *rows)
        stage_feed_files(objects_df, "n int", staged, quarantine, datetime(2024, 1, 1))
        assert quarantine.count() == n_quarantined
    assert to_multiset(staged.read().select("path", "n")) == to_multiset(
        [("a.csv", 4), ("b.csv", 2)]
    )


def test_outbox_excludes_failed_emails(spark, awkward_dir, table):
    dataset = RetailDataset(spark, str(awkward_dir))
    outbox = table("outbox")
    failures = table("failures")
    write_outbox(
        prepare_emails(dataset["feed_requests"], dataset["bucket_objects"]),
        outbox,
        failures,
    )
    assert {row.status for row in outbox.read().collect()} == {"ready", "no_data"}
    assert {row.status for row in failures.read().collect()} == {"failed"}


def test_queues_one_valid_alert_card_per_run(frame, tmp_path):
    schema = (
        "run_id bigint, state string, dag_id string, dag_run_id string, task_id string"
    )
    runs = [(1, "TIMEOUT", 'a "b"\n', None, "t"), (2, "SUCCEEDED", "d", "r", "t")]
    for logged_runs in (runs[:1], runs):
        cards = build_alert_cards(
            frame(schema, *logged_runs), failure_image="https://example.invalid/x.png"
        )
        queue_cards(cards, str(tmp_path / "outbox"))

    files = tmp_path.glob("outbox/*.json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    cards = {record["run_id"]: record["card"] for record in map(json.loads, lines)}
    assert len(lines) == 2 and cards[2]["summary"] == "DBT Success"
    assert cards[1] == {
        "@type": "MessageCard",
        "@context": "http://schema.org/extensions",
        "themeColor": "0076D7",
        "summary": "DBT Failed",
        "sections": [
            {
                "activityTitle": "DAG FAILED:",
                "activitySubtitle": 'a "b"\n @ ',
                "activityImage": "https://example.invalid/x.png",
                "facts": [{"name": "Task Id", "value": "t"}],
            }
        ],
    }
