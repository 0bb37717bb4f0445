"""Validation and delivery jobs for the retail feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    nullif,
    size,
    when,
)

from loadwright.feeds import presence
from loadwright.feeds.exports import export_csv, read_exported_csv
from loadwright.feeds.inventory import compute_folder_usage
from loadwright.feeds.mail import write_outbox, prepare_emails
from loadwright.feeds.messages import compose_messages, validate_emails
from loadwright.feeds.objects import with_binary_content
from loadwright.feeds.shares import deliver
from loadwright.feeds.staging import stage_feed_files
from loadwright.frames import union_all
from loadwright.functions.rows import LOAD_TIMESTAMP
from loadwright.retail.data import CLOCK, RetailDataset
from loadwright.scratch import materialize, new_scratch_path
from loadwright.sending import send_pending, get_sender_count, make_folder_sender

FEED_FILE_SCHEMA = (
    "store_id bigint, business_date date, sku string, units int, amount decimal(12,2)"
)


def _read_requests_and_objects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = RetailDataset(spark, data_dir)
    return data["feed_requests"], data["bucket_objects"]


def feed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each expected feed file against the object listing, by prefix and by exact name."""
    return presence.check_key_presence(*_read_requests_and_objects(spark, data_dir))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expected and present files per feed and day, with the notification message."""
    return presence.build_daily_summary(*_read_requests_and_objects(spark, data_dir))


def feed_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file delivery timeliness for each feed."""
    return presence.summarize_timeliness(*_read_requests_and_objects(spark, data_dir))


def unclaimed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report object store usage by folder at every depth, including unrequested objects."""
    requests, objects = _read_requests_and_objects(spark, data_dir)
    return compute_folder_usage(objects, requests)


def feed_mail_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all feed emails and return the stored outbox and failure records."""
    data = RetailDataset(spark, data_dir)
    outbox = data.new_table("mail_outbox")
    failures = data.new_table("mail_failures")
    write_outbox(
        prepare_emails(data["feed_requests"], data["bucket_objects"]), outbox, failures
    )
    return (
        outbox.read()
        .union(failures.read())
        .drop("recipients", "bucket_name", "attachment_keys")
    )


def feed_mail_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write outbox emails with attachments to a pickup folder and report why any were not sent."""
    data = RetailDataset(spark, data_dir)
    listing = data["bucket_objects"]
    receipts = data.new_table("mail_receipts")
    objects = with_binary_content(listing, data["object_bytes"])
    emails = prepare_emails(data["feed_requests"], listing)
    outbox = materialize(emails.where(col("status") != "failed")).rows
    is_sendable = isnull("obstacle")
    n_bytes = F.sum(when(is_sendable, col("attached_bytes")))
    materialized = materialize(validate_emails(outbox, objects), n_bytes=n_bytes)
    validated = materialized.rows
    n_senders = get_sender_count(spark, materialized.metrics["n_bytes"] or 0)

    messages = compose_messages(validated.where(is_sendable), objects, CLOCK, n_senders)
    folder_sender = make_folder_sender(spark, new_scratch_path(spark, "pickup"), "eml")
    send_pending(messages, receipts, folder_sender, CLOCK, n_senders)
    attempts = receipts.read().select(
        col("message_id").alias("request_id"),
        coalesce("error", lit("sent")).alias("result"),
    )
    return validated.join(attempts, "request_id", "left").select(
        "request_id",
        coalesce("obstacle", "result").alias("outcome"),
        size("recipients").alias("n_recipients"),
        size("attachments").alias("n_attachments"),
        "attached_bytes",
    )


def share_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the requested files into share folders, and report each request's outcome."""
    return deliver(
        *_read_requests_and_objects(spark, data_dir), new_scratch_path(spark, "shares")
    )


def feed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all CSV feed files and return both the parsed and the quarantined rows."""
    data = RetailDataset(spark, data_dir)
    staged = data.new_table("feed_rows")
    quarantine = data.new_table("feed_quarantine")
    stage_feed_files(
        data["bucket_objects"], FEED_FILE_SCHEMA, staged, quarantine, CLOCK
    )
    return union_all(staged.read(), quarantine.read()).drop(LOAD_TIMESTAMP)


def feed_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales by store and SKU to one feed file per day, then read the files back."""
    data = RetailDataset(spark, data_dir)
    root = new_scratch_path(spark, "feed_files")
    folder = "exports/takings"
    # Pre-aggregate by product so that best sellers do not skew the join.
    product_sales = (
        data["stg_till_lines"]
        .groupBy("store_id", "business_date", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
    )
    skus = data["products"].select("product_id", nullif("sku", lit("")).alias("sku"))
    daily_sales = (
        product_sales.join(skus, "product_id", "left")
        .groupBy("store_id", "business_date", "sku")
        .agg(
            F.sum("units").alias("units"),
            F.sum("amount").cast("decimal(22,2)").alias("amount"),
        )
    )
    date_label = coalesce(col("business_date").cast("string"), lit("undated"))
    export_csv(daily_sales, format_string(f"{folder}/takings_%s.csv", date_label), root)
    return read_exported_csv(spark, root, folder, daily_sales.schema)
