"""Tests for the scheduled sync job and its CLI."""

import json
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from loadwright import (
    Run,
    RunLog,
    Table,
)
from loadwright.__main__ import main
from loadwright.runs.alerts import build_alert_cards
from tests.support import make_entry

CLOCK = datetime(2024, 3, 2, 6, 0, 0, 900000)
ROWS = [
    (1, datetime(2023, 12, 31)),
    (2, datetime(2024, 1, 1)),
    (3, datetime(2024, 3, 2, 6)),
    (4, None),
]
FULL = make_entry("things", "all", load_type="full")
KEYED_ENTRY = make_entry("things", "keyed", "at", key="id")
KEYLESS_ENTRY = make_entry("things", "keyless", "at")


def test_run_log_compaction_bounds_directory_count(table, monkeypatch):
    monkeypatch.setattr("loadwright.runs.log.MAX_SCATTERED", 3)
    run_log = RunLog(table("log"))
    for hours in range(7):
        run_log.record(Run("job", CLOCK + timedelta(hours=hours)))
        assert len(run_log.table.version().parts) < 3
    assert run_log.table.read().count() == run_log.table.count() == 7


def test_cli_logs_filename_of_malformed_manifest(spark, tmp_path, caplog):
    # The manifest is intentionally truncated.
    (tmp_path / "shop.yaml").write_text('{"tables": [{')
    path_args = [
        f"--{name}={tmp_path}" for name in ("manifests", "warehouse", "run-log")
    ]
    assert main(["sync", "shop-prod", *path_args]) == 1 and "shop.yaml" in caplog.text
