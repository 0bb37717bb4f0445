"""Build complete MIME messages, including attachments, from outbox emails."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    format_string,
    greatest,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    size,
    struct,
    substring,
    when,
)

from loadwright.feeds.objects import OBJECT_KEY_COLUMNS, deduplicate_objects
from loadwright.frames import union_all
from loadwright.functions import mime
from loadwright.functions.text import file_name, null_to_empty
from loadwright.functions.times import time_literal
from loadwright.operators.joins import lookup_join

# Attachments are split into chunks of about 1 MB, each encoding to a whole number of base64 lines.
_CHUNK_BYTES = 57 * 16_384


def _explode_attachments(emails: DataFrame) -> DataFrame:
    keys = posexplode("attachment_keys").alias("key_no", "path")
    return emails.select("request_id", "bucket_name", keys)


def validate_emails(emails: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `attached_bytes` and `obstacle`, the email's first validation error or null if valid.

    Checks run in order: 'bad_sender', 'no_recipient', 'bad_recipient' if any recipient is not a
    valid mailbox, and 'unreadable_attachment' if an object has no content.
    """
    object_sizes = objects.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.max(octet_length("content")).alias("size")
    )
    attachment_stats = (
        lookup_join(_explode_attachments(emails), object_sizes, OBJECT_KEY_COLUMNS)
        .groupBy("request_id")
        .agg(
            F.sum("size").alias("attached_bytes"),
            bool_or(isnull("size")).alias("_has_gap"),
        )
    )
    validation_error = (
        when(~mime.is_mailbox(col("sender")), "bad_sender")
        .when(size("recipients") == 0, "no_recipient")
        .when(~forall("recipients", mime.is_mailbox), "bad_recipient")
        .when(col("_has_gap"), "unreadable_attachment")
    )
    emails_with_stats = emails.join(attachment_stats, "request_id", "left").fillna(
        0, ["attached_bytes"]
    )
    return emails_with_stats.withColumn("obstacle", validation_error).drop("_has_gap")


def _build_body() -> Column:
    """Build a plain text, HTML or multipart/alternative body, defaulting to empty plain text."""
    text = null_to_empty(col("body_text"))
    html = null_to_empty(col("body_html"))
    text_part = mime.text_part(text, "plain")
    html_part = mime.text_part(html, "html")
    delimiter, close_delimiter = (
        mime.boundary_delimiter("alternative", is_closing)
        for is_closing in (False, True)
    )
    multipart = concat(
        mime.format_headers(mime.multipart_headers("alternative")),
        delimiter,
        text_part,
        delimiter,
        html_part,
    )
    return (
        when(html == "", text_part)
        .when(text == "", html_part)
        .otherwise(concat(multipart, close_delimiter))
    )


def compose_messages(
    emails: DataFrame,
    objects: DataFrame,
    sent_at: datetime,
    num_senders: int | None = None,
) -> DataFrame:
    """Build MIME messages for `sending.send_pending` from `emails` that passed validation.

    Each message is the concatenation of its rows' `payload` in `piece_no` order, and is never held
    in memory as a whole. The Message-ID is deterministic per request, so receiving mailboxes can
    drop duplicates.

    If `num_senders` is set, messages are repartitioned across that many tasks before base64 encoding
    inflates their attachments by a third. `send_pending` reuses this partitioning if it is given
    the same number.
    """
    sender_domain = regexp_extract("sender", r"@([^@>]+)>?$", 1)
    headers = {
        "Message-ID": format_string(
            "<feed-request-%s@%s>", "request_id", sender_domain
        ),
        "Date": mime.format_date_header(time_literal(sent_at)),
        "From": mime.mailbox(col("sender")),
        "To": mime.format_mailbox_list(col("recipients")),
        "Subject": mime.encode_header_text(col("title")),
        "MIME-Version": lit("1.0"),
        **mime.multipart_headers("mixed"),
    }
    delimiter = mime.boundary_delimiter("mixed")
    offset = col("offset")
    null_content = lit(None).cast("binary")

    def build_chunk(
        part_no: Column, chunk_offset: Column, *texts: Column, content=null_content
    ) -> list[Column]:
        sort_key = struct(part_no.alias("part_no"), chunk_offset.alias("offset")).alias(
            "piece_no"
        )
        text = concat_ws("", *texts).alias("text")
        return [
            col("request_id").alias("message_id"),
            sort_key,
            text,
            content.alias("content"),
        ]

    max_offset = greatest(octet_length("content") - 1, lit(0))
    object_offsets = deduplicate_objects(
        objects, _explode_attachments(emails)
    ).withColumn("offset", explode(sequence(lit(0), max_offset, lit(_CHUNK_BYTES))))
    content = substring(col("content").cast("binary"), offset + 1, _CHUNK_BYTES)
    attachment_chunks = lookup_join(
        _explode_attachments(emails),
        object_offsets.withColumn("content", content),
        OBJECT_KEY_COLUMNS,
        "inner",
    )
    attachment_headers = when(
        offset == 0,
        concat(delimiter, mime.format_attachment_headers(file_name(col("path")))),
    )
    chunks = union_all(
        emails.select(
            build_chunk(
                lit(-1), lit(0), mime.format_headers(headers), delimiter, _build_body()
            )
        ),
        attachment_chunks.select(
            build_chunk(
                col("key_no"), offset, attachment_headers, content=col("content")
            )
        ),
        emails.select(
            build_chunk(
                size("attachment_keys"), lit(0), mime.boundary_delimiter("mixed", True)
            )
        ),
    )
    if num_senders:
        chunks = chunks.repartition(num_senders, "message_id")
    payload = concat_ws("", "text", mime.encode_base64(col("content")))
    return chunks.select("message_id", "piece_no", payload.alias("payload"))
