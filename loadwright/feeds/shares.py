"""Deliver feed files to file shares and ingest inbound files from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    struct,
    when,
)

from loadwright.feeds.objects import OBJECT_KEY_COLUMNS, join_object_content
from loadwright.functions.text import file_name, is_safe_path
from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize
from loadwright.sources.listing import list_files
from loadwright.targets.base import LoadReport
from loadwright.targets.folders import copy_files, write_files
from loadwright.targets.table import Table


def plan_deliveries(requests: DataFrame, readable_objects: DataFrame) -> DataFrame:
    """Resolve the source object, `destination` and `status` of each distinct share request.

    The source is the request's first key. The status is 'missing' if the source is not in
    `readable_objects`, 'refused' if the destination is not a safe path, 'replaced' if a request
    that is due later delivers to the same destination, and 'copied' otherwise.
    """
    source_key = get("object_keys", 0)
    destination_name = coalesce(
        nullif("remote_file_name", lit("")), file_name(source_key)
    )
    destination = concat(
        "share_name", lit("/"), "remote_folder", lit("/"), destination_name
    )
    share_requests = (
        requests.where(col("channel") == "share")
        .withColumns({"path": source_key, "destination": destination})
        .select("request_id", "due_at", *OBJECT_KEY_COLUMNS, "destination")
        .distinct()
    )
    available_keys = (
        readable_objects.select(*OBJECT_KEY_COLUMNS)
        .distinct()
        .withColumn("is_available", lit(True))
    )
    validation_error = when(col("is_available").isNull(), "missing").when(
        ~is_safe_path(col("destination")), "refused"
    )
    checked_requests = lookup_join(
        share_requests, available_keys, OBJECT_KEY_COLUMNS
    ).withColumn("obstacle", validation_error)
    latest_requests = (
        checked_requests.where(col("obstacle").isNull())
        .groupBy("destination")
        .agg(F.max(struct("due_at", "request_id"))["request_id"].alias("winner"))
    )
    copy_status = when(col("winner") == col("request_id"), "copied").otherwise(
        "replaced"
    )
    return lookup_join(checked_requests, latest_requests, ["destination"]).select(
        "request_id",
        *OBJECT_KEY_COLUMNS,
        "destination",
        coalesce("obstacle", copy_status).alias("status")
    )


def deliver(
    requests: DataFrame, objects: DataFrame, root: str, store: str | None = None
) -> DataFrame:
    """Copy the requested files to `<root>/<share>/<folder>/<name>`, overwriting existing files.

    Files are streamed from `<store>/<bucket>/<path>` if `store` is given, and otherwise written
    from the listing's `content`. Returns `request_id`, `destination`, `status` and, for copied
    files, `file_bytes`.
    """
    readable_objects = objects if store else objects.where(col("content").isNotNull())
    delivery_plan = materialize(plan_deliveries(requests, readable_objects)).rows
    is_copied = col("status") == "copied"
    files_to_copy = delivery_plan.where(is_copied)
    path = col("destination").alias("path")
    if store:
        source = concat_ws("/", *OBJECT_KEY_COLUMNS).alias("source")
        written_files = copy_files(files_to_copy.select(path, source), store, root)
    else:
        written_files = write_files(
            join_object_content(files_to_copy, objects).select(path, "content"), root
        )
    file_sizes = written_files.withColumnRenamed("path", "destination")
    return delivery_plan.join(file_sizes, "destination", "left").select(
        "request_id",
        "destination",
        "status",
        when(is_copied, col("file_bytes")).alias("file_bytes"),
    )


def ingest_share_files(
    share: str, store: str, ledger: Table, pattern: str = "*"
) -> LoadReport:
    """Copy new and changed files from the `share` folder to the same relative paths under `store`.

    `ledger` tracks one row per copied file: its `path`, its `length` and `modification_time` on the
    share, and the `file_bytes` of the copy. It is upserted last, so files from an interrupted run
    are copied again on retry. The share is not modified.
    """
    state_columns = ["path", "length", "modification_time"]
    pending_files = list_files(ledger.spark, share, pattern).select(*state_columns)
    if ledger.exists():
        pending_files = pending_files.join(ledger.read(), state_columns, "left_anti")
    copied_files = copy_files(
        pending_files.withColumn("source", col("path")), share, store
    )
    return ledger.upsert(pending_files.join(copied_files, "path"), ["path"])
