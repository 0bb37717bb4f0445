"""Run and look after sync jobs from the command line: `python -m loadwright --help`."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from loadwright.audits.dry_run import preview_run
from loadwright.database import Database
from loadwright.functions.times import utc_now
from loadwright.loads.sync import SyncError, SyncJob
from loadwright.plans.validation import validate_manifest_entries
from loadwright.runs.alerts import build_alert_cards, cards_to_messages
from loadwright.runs.log import Run, RunLog
from loadwright.sending import send_pending, make_folder_sender, make_webhook_sender
from loadwright.session import get_cli_session
from loadwright.sources.manifest_files import read_manifest_files
from loadwright.sources.tables import (
    CatalogSource,
    DatabaseSource,
    FolderSource,
    Source,
)
from loadwright.targets import compaction
from loadwright.targets.layout import Layout
from loadwright.targets.table import Table
from loadwright.targets.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    FolderWarehouse,
    Warehouse,
)

log = logging.getLogger("loadwright")


def _create_database(spark: SparkSession, url: str, options: Path | None) -> Database:
    return Database(spark, url, json.loads(options.read_text()) if options else {})


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source is None:
        return CatalogSource(spark)
    if not args.source.startswith("jdbc:"):
        return FolderSource(spark, args.source)
    splits = dict(split.split("=", 1) for split in args.split)
    return DatabaseSource(
        _create_database(spark, args.source, args.source_options), splits, args.reads
    )


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return (CatalogWarehouse if args.publish else FolderWarehouse)(
            spark, args.warehouse
        )
    connection = _create_database(spark, args.warehouse, args.warehouse_options)
    return DatabaseWarehouse(connection, truncate=args.truncate)


def _preview_job(job: SyncJob, args: Namespace) -> int:
    arguments = (args.full_load_flag, args.incremental_date, args.environment)
    preview = preview_run(job, Run(args.job_name, args.clock or utc_now(), *arguments))
    for entry in sorted(preview.collect()):
        outcome = f"{entry.rows_to_load} to load, {entry.rows_to_delete} to delete"
        print(f"{entry.entry_no}. {entry.target} ({entry.mode}): {outcome}")
    return 0


def _run_job(job: SyncJob, args: Namespace) -> int:
    arguments = (args.full_load_flag, args.incremental_date, args.environment)
    try:
        results, code = job.run(args.job_name, *arguments, args.clock, args.task), 0
    except SyncError as error:
        log.error("%s", error)
        results, code = error.results, 1
    for result in results:
        counts = f"{result.rows_loaded} loaded, {result.target_rows} stored"
        outcome = counts if result.status == "loaded" else result.status
        print(f"{result.entry_no}. {result.target} ({result.mode}): {outcome}")
    return code


def sync(spark: SparkSession, args: Namespace) -> int:
    """Bring every table of a job's manifest up to date; fail if a table does."""
    files = read_manifest_files(spark, args.manifests)
    if names := files.set_aside(args.job_name):
        log.error("the job's manifest is broken or stands twice: %s", ", ".join(names))
        return 1
    source = _create_source(spark, args)
    warehouse = _create_warehouse(spark, args)
    run_log = RunLog(Table(spark, args.run_log))
    job = SyncJob(files.manifests, source, warehouse, run_log, args.source_zone)
    return _preview_job(job, args) if args.dry_run else _run_job(job, args)


def validate(spark: SparkSession, args: Namespace) -> int:
    """List unreadable manifests and entries with problems; fail if there are any."""
    files = read_manifest_files(spark, args.manifests)
    unreadable = files.unreadable.select("file_name").collect()
    problems = validate_manifest_entries(files.manifests, args.environment).collect()
    for (name,) in sorted(unreadable):
        print(f"{name}: unreadable")
    for name, entry_no, problem in sorted(problems):
        print(f"{name}, entry {entry_no}: {problem}")
    return 1 if unreadable or problems else 0


def alert(spark: SparkSession, args: Namespace) -> int:
    """Send a chat card for each scheduled run that has had none; fail if one does not go out."""
    if args.folder:
        send = make_folder_sender(spark, args.folder, "json")
    else:
        send = make_webhook_sender(args.webhook_file.read_text().strip())
    messages = cards_to_messages(build_alert_cards(Table(spark, args.run_log).read()))
    report = send_pending(
        messages, Table(spark, args.receipts), send, utc_now(), args.senders
    )
    print(f"{report.sent} sent, {report.failed} failed")
    return 1 if report.failed else 0


def compact(spark: SparkSession, args: Namespace) -> int:
    """Gather the files that loads have added to a table into one folder for each range."""
    cuts = (item.partition("=") for item in args.by)
    layout = (
        Layout({name: int(width or 1) for name, _, width in cuts}) if args.by else None
    )
    report = compaction.compact(Table(spark, args.table), layout)
    print(f"{report.rows_loaded} rows rewritten")
    return 0


def _add_sync_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("job_name", help="the manifest's name and a -suffix, such as retail-core-prod")
    add("--manifests", required=True, help="folder of YAML or JSON manifest files")
    add(
        "--source",
        help="folder of Parquet tables, or a JDBC URL; default: Spark's catalog",
    )
    add("--warehouse", required=True, help="folder for the targets, or a JDBC URL")
    add(
        "--publish", action="store_true", help="show Parquet targets in Spark's catalog"
    )
    add(
        "--truncate",
        action="store_true",
        help="empty database targets by TRUNCATE, not DELETE",
    )
    add("--run-log", required=True, help="folder of the run log")
    add("--environment", default="PROD", help="replaces {{ENV}} in target databases")
    add(
        "--full-load-flag",
        default="N",
        choices=["N", "Y"],
        help="Y loads every table in full",
    )
    add(
        "--incremental-date",
        default="N",
        help="a UTC begin time, 'yyyy-MM-dd HH:mm:ss', or N",
    )
    add(
        "--clock",
        type=datetime.fromisoformat,
        help="the run's start in UTC; default: now",
    )
    add(
        "--dry-run",
        action="store_true",
        help="only count the rows that would come and go",
    )
    add(
        "--task",
        nargs=3,
        default=(),
        metavar=("DAG", "DAG_RUN", "TASK"),
        help="the ids of the scheduler task that starts this run, for its alert card",
    )
    add("--source-zone", default="UTC", help="time zone of the source's change columns")
    add(
        "--source-options",
        type=Path,
        help="JSON file of JDBC options, such as the password",
    )
    add("--warehouse-options", type=Path, help="the same for the warehouse")
    add(
        "--reads",
        type=int,
        default=8,
        help="connections over which a database table is read",
    )
    add(
        "--split",
        action="append",
        default=[],
        metavar="TABLE=COLUMN",
        help="the column that divides a table among those connections; may be repeated",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loadwright", description="Keep warehouse tables up to date."
    )
    commands = parser.add_subparsers(required=True)

    def command(action: Callable[[SparkSession, Namespace], int]) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        return own

    _add_sync_arguments(command(sync))

    add = command(validate).add_argument
    add("manifests", help="folder of YAML or JSON manifest files")
    add("--environment", default="PROD", help="replaces {{ENV}} in target databases")

    alerts = command(alert)
    alerts.add_argument("--run-log", required=True, help="folder of the run log")
    alerts.add_argument(
        "--receipts", required=True, help="folder of the record of sent cards"
    )
    alerts.add_argument(
        "--senders", type=int, help="how many cards may be under way at once"
    )
    add = alerts.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--webhook-file", type=Path, help="file that holds the URL to post the cards to"
    )
    add("--folder", help="folder to drop the cards into")

    add = command(compact).add_argument
    add("table", help="folder of a target or of the run log")
    add(
        "--by",
        action="append",
        default=[],
        metavar="COLUMN[=WIDTH]",
        help="lay the table out anew by ranges of this column, in days for times; may be repeated",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.action(get_cli_session(f"loadwright {args.action.__name__}"), args)


if __name__ == "__main__":
    sys.exit(main())
