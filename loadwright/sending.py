"""Send emails and alert cards to external systems, recording a receipt for each attempt."""

import math
import urllib.request
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull

from loadwright.functions.times import time_literal
from loadwright.session import get_task_count
from loadwright.targets.folders import make_file_writer, stream_each_group
from loadwright.targets.table import Table

# Sends one message given its ID and payload chunks, and raises on failure. Runs on the executors.
Sender = Callable[[int, Iterable[bytes]], object]

TIMEOUT_SECONDS = 30
# Bytes of message chunks that one task can sort without spilling.
BYTES_PER_SENDER = 64 << 20


@dataclass(frozen=True)
class SendReport:
    sent: int
    failed: int


def make_folder_sender(spark: SparkSession, root: str, extension: str) -> Sender:
    """Return a sender that writes `<id>.<extension>` to `root`, e.g. a mail pickup directory."""
    write = make_file_writer(spark, root)
    return lambda message_id, chunks: write(f"{message_id}.{extension}", chunks)


def make_webhook_sender(url: str) -> Sender:
    """Return a sender that posts each message to `url` as JSON."""

    def post(message_id: int, chunks: Iterable[bytes]) -> None:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(url, b"".join(chunks), headers)
        urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS).close()

    return post


def get_sender_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of tasks for sending `n_bytes` of messages, assuming no rate limit."""
    return max(get_task_count(spark), math.ceil(n_bytes / BYTES_PER_SENDER))


def send_pending(
    messages: DataFrame,
    receipts: Table,
    send: Sender,
    tried_at: datetime,
    senders: int | None = None,
) -> SendReport:
    """Send the `messages` that have not been delivered yet.

    `messages` has `message_id` and `payload`. A message of any size may be split across rows
    ordered by `piece_no`. Each attempt appends a row to `receipts` with `message_id`, `error` and
    `tried_at`. A failed or rejected message does not block the others and is retried on the next
    call. `senders` sets the number of tasks, for rate-limited services.

    Delivery is at-least-once: a retried task resends its messages.
    """

    def try_send(message_id: int, chunks: Iterable[bytes]) -> str | None:
        try:
            send(message_id, chunks)
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    sort_columns = {"piece_no"}.intersection(messages.columns)
    pending = messages.select(
        col("message_id").cast("bigint"), *sort_columns, col("payload").cast("binary")
    )
    if receipts.exists():
        pending = pending.join(
            receipts.read().where(isnull("error")), "message_id", "left_anti"
        )
    error_metrics = Observation()
    attempts = (
        stream_each_group(pending, try_send, "error string", senders)
        .withColumn("tried_at", time_literal(tried_at))
        .observe(error_metrics, count("error").alias("n"))
    )
    n_attempts = receipts.append(attempts).rows_loaded
    return SendReport(n_attempts - error_metrics.get["n"], error_metrics.get["n"])
