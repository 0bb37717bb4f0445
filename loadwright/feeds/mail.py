"""Prepare feed delivery emails and queue them in an outbox. This module does not send them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    struct,
    transform,
    when,
)

from loadwright.feeds.presence import (
    explode_expected_keys,
    lookup_objects,
    prepend_no_data_note,
)
from loadwright.functions.text import file_name, null_to_empty
from loadwright.targets.table import Table

_HEADER_COLUMNS = (
    "request_id",
    "sender",
    "recipients",
    "title",
    "body_text",
    "body_html",
    "bucket_name",
)


def prepare_emails(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Build one email per distinct mail request, attaching the files that exist.

    `status` is 'failed' if any key matches only as a prefix, so its file cannot be fetched;
    'no_data' if no key matches anything, in which case both bodies start with the no-data note; and
    'ready' otherwise. `attachment_keys` lists the attached objects and `attachments` their file
    names.
    """
    email_requests = requests.where(col("channel") == "mail")
    has_match = col("n_matches") > 0
    has_exact_match = col("exact_time").isNotNull()
    # The size of this collect_list is bounded by the number of keys in the request.
    attachments = collect_list(when(has_exact_match, struct("key_no", "object_key")))
    attachment_summary = (
        lookup_objects(explode_expected_keys(email_requests), objects)
        .groupBy("request_id")
        .agg(
            when(bool_or(has_match & ~has_exact_match), "failed")
            .when(bool_or(has_match), "ready")
            .otherwise("no_data")
            .alias("status"),
            array_sort(attachments)["object_key"].alias("attachment_keys"),
        )
    )
    no_data = col("status") == "no_data"
    text, html = (
        prepend_no_data_note(no_data, col(body)) for body in ("body_text", "body_html")
    )
    has_both_bodies = (null_to_empty(text) != "") & (null_to_empty(html) != "")
    return (
        email_requests.select(*_HEADER_COLUMNS)
        .distinct()
        .join(attachment_summary, "request_id")
        .select(
            "request_id",
            "status",
            "sender",
            concat_ws(", ", "recipients").alias("to_line"),
            "title",
            text.alias("body_text"),
            html.alias("body_html"),
            when(has_both_bodies, "alternative").otherwise("mixed").alias("subtype"),
            transform("attachment_keys", file_name).alias("attachments"),
            array_compact(coalesce("recipients", array())).alias("recipients"),
            "bucket_name",
            "attachment_keys",
        )
    )


def write_outbox(emails: DataFrame, outbox: Table, failures: Table) -> None:
    """Overwrite `outbox` with the sendable `emails` and `failures` with the failed ones."""
    is_failed = col("status") == "failed"
    with outbox.staging.temporary(emails) as staged:
        failures.replace(staged.rows.where(is_failed))
        outbox.replace(staged.rows.where(~is_failed))
