"""Tests for composing and sending emails. All names and addresses are fictitious."""

import email
import email.policy
import json
import random
from datetime import datetime, timezone
from email.header import decode_header, make_header
from unittest.mock import patch

import pytest

from loadwright.feeds.mail import prepare_emails
from loadwright.feeds.messages import compose_messages, validate_emails
from loadwright.feeds.objects import with_binary_content
from loadwright.feeds.presence import NO_DATA_NOTE
from loadwright.retail import feeds
from loadwright.retail.data import SCHEMAS
from loadwright.runs.alerts import build_alert_cards, cards_to_messages
from loadwright.scratch import materialize
from loadwright.sending import (
    SendReport,
    send_pending,
    get_sender_count,
    make_folder_sender,
    make_webhook_sender,
)
from tests.support import to_multiset, configured, capture_shuffle_sizes, read_file_tree

REQUESTS_SCHEMA = (
    "request_id bigint, channel string, bucket_name string, object_keys array<string>, "
    "sender string, recipients array<string>, title string, body_text string, body_html string"
)
# This time falls in a DST gap in the test session's time zone.
CLOCK = datetime(2024, 3, 10, 2, 30, 5, 999)
FILES = {
    "out/a.csv": "é,1\r\n" * 200,
    "out/empty.csv": "",
    'out/é "*%+ ;.csv': "--=_part--",
}
ANN_EMAIL = "ann@example.invalid"


@pytest.fixture
def objects(frame):
    files = {**FILES, "out/unread.zip": None}
    rows = [(path, "b", 1, CLOCK, content) for path, content in files.items()]
    return frame(SCHEMAS["bucket_objects"], *rows, *rows)


@pytest.fixture
def mails(frame, objects):
    def build_emails(*requests: dict):
        defaults = dict(
            keys=[],
            sender=ANN_EMAIL,
            recipients=[ANN_EMAIL],
            title=None,
            text=None,
            html=None,
        )
        rows = [
            (n, "mail", "b", *{**defaults, **overrides}.values())
            for n, overrides in enumerate(requests)
        ]
        return prepare_emails(frame(REQUESTS_SCHEMA, *rows), objects)

    return build_emails


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a helper that sends emails to a directory and returns their payloads in ID order."""

    def send_emails(emails_df, objects_df) -> list[str]:
        sender = make_folder_sender(spark, str(tmp_path / "pickup"), "eml")
        assert not send_pending(
            compose_messages(emails_df, objects_df, CLOCK), table("r"), sender, CLOCK
        ).failed
        return [
            payload.decode()
            for _, payload in sorted(read_file_tree(tmp_path / "pickup").items())
        ]

    return send_emails


def parts(message) -> list[tuple]:
    return [
        (
            part.get_content_type(),
            part.get_filename(),
            part.get_payload(decode=True).decode(),
        )
        for part in message.walk()
        if not part.is_multipart()
    ]


def test_messages_round_trip_through_email_parser(mails, objects, deliver, spread_out):
    title = "Größe \U0001f600 " * 20 + "\r\nBcc: eve@example.invalid"
    recipients = [ANN_EMAIL, None, "Zoë, Desk <zoe@example.invalid>"]
    keys = [*FILES, "absent", "out/a.csv"]
    full_request = dict(
        keys=keys, recipients=recipients, title=title, text="hi\n", html="<p>é</p>"
    )
    payloads = deliver(mails(full_request, {}, dict(keys=["out/empty.csv"])), objects)
    full_message, no_data_message, no_body_message = map(
        email.message_from_string, payloads
    )

    def get_header(name: str) -> str:
        return str(make_header(decode_header(full_message[name].replace("\r\n", ""))))

    assert get_header("Subject") == title and full_message["Bcc"] is None
    assert get_header("To") == f"{ANN_EMAIL}, Zoë, Desk <zoe@example.invalid>"
    assert full_message["Message-ID"] == "<feed-request-0@example.invalid>"
    attachments = [
        ("application/octet-stream", key[len("out/") :], FILES[key])
        for key in keys
        if key in FILES
    ]
    bodies = [("text/plain", None, "hi\n"), ("text/html", None, "<p>é</p>")]
    assert parts(full_message) == bodies + attachments
    assert [text for *_, text in parts(no_data_message)] == [NO_DATA_NOTE] * 2
    assert parts(no_body_message) == [("text/plain", None, ""), attachments[1]]
    parsed_message = email.message_from_string(payloads[0], policy=email.policy.strict)
    assert parsed_message.get_body().get_content() == "<p>é</p>"
    assert len(list(parsed_message.iter_attachments())) == len(attachments)

    for payload in payloads:
        message = email.message_from_string(payload, policy=email.policy.strict)
        assert message["Date"].datetime == CLOCK.replace(
            microsecond=0, tzinfo=timezone.utc
        )
        assert (
            message["To"].addresses[0].addr_spec == ANN_EMAIL
            and not message["To"].defects
        )
        assert payload.isascii() and max(map(len, payload.split("\r\n"))) <= 90


def test_delivers_email_with_30_mb_attachment(frame, mails, objects, deliver):
    large_content = random.Random(0).randbytes(30_000_000)
    bytes_df = frame(
        SCHEMAS["object_bytes"],
        ("out/unread.zip", "b", large_content),
        ("out/a.csv", "b", b""),
    )
    content_df = with_binary_content(objects, materialize(bytes_df).rows)
    emails_df = validate_emails(
        mails(dict(keys=["out/unread.zip", "out/a.csv"])), content_df
    )
    (payload,) = deliver(
        materialize(emails_df.where("obstacle IS NULL")).rows, content_df
    )
    _, *attachments = email.message_from_string(payload).get_payload()
    contents = [part.get_payload(decode=True) for part in attachments]
    assert contents == [large_content, FILES["out/a.csv"].encode()]


def test_attachments_are_shuffled_only_to_compose_and_send(spark, frame, tmp_path):
    random_bytes = random.Random(0).randbytes
    files = {f"out/{random_bytes(20).hex()}": random_bytes(20_000) for _ in range(400)}
    requests = [
        (n, "mail", "b", [path], ANN_EMAIL, [ANN_EMAIL], "", "", "")
        for n, path in enumerate(files)
    ]
    listing_rows = [(path, "b", 1, CLOCK, None) for path in files]
    content_rows = [
        (path, "b", payload) for path, payload in {**files, "unlisted": b"x"}.items()
    ]
    tables = {
        "feed_requests": frame(REQUESTS_SCHEMA, *requests),
        "bucket_objects": frame(SCHEMAS["bucket_objects"], *listing_rows),
        "object_bytes": frame(SCHEMAS["object_bytes"], *content_rows, content_rows[0]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    small_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "4kb"}
    with configured(spark, small_broadcast_conf), capture_shuffle_sizes() as sizes:
        result_df = feeds.feed_mail_dispatch(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        (n, "sent", 1, 1, 20_000) for n in range(400)
    )
    assert 1 < sum(sizes) / sum(map(len, files.values())) < 2.35


def test_sender_count_scales_with_payload_size(spark):
    assert [get_sender_count(spark, n_bytes) for n_bytes in (0, 1 << 30, 10 << 30)] == [
        8,
        16,
        160,
    ]


def test_email_validation_reports_first_error(mails, objects):
    cases = [
        (dict(sender=None, recipients=None), "bad_sender"),
        (dict(sender=f"{ANN_EMAIL}\n"), "bad_sender"),
        (dict(recipients=[None]), "no_recipient"),
        (dict(recipients=[ANN_EMAIL, "ann"], keys=["out/unread.zip"]), "bad_recipient"),
        (dict(keys=["out/a.csv"] * 2 + ["out/unread.zip"]), "unreadable_attachment"),
        (dict(keys=["out/a.csv"] * 2), None),
    ]
    validated_df = validate_emails(mails(*[case for case, _ in cases]), objects)
    results = sorted(validated_df.select("request_id", "obstacle").collect())
    assert [row.obstacle for row in results] == [
        expected_error for _, expected_error in cases
    ]


def test_retries_only_undelivered_messages(spark, frame, table, tmp_path):
    messages_df = frame("message_id int, payload string", (1, "a"), (2, "é"))
    receipts = table("r")
    sender = make_folder_sender(spark, str(tmp_path / "pickup"), "eml")

    def fail_second_message(message_id: int, payload: bytes) -> None:
        if message_id == 2:
            raise ConnectionError("refused")

    assert send_pending(
        messages_df, receipts, fail_second_message, CLOCK, senders=1
    ) == SendReport(1, 1)
    assert [
        send_pending(messages_df, receipts, sender, CLOCK).sent for _ in range(2)
    ] == [1, 0]
    assert read_file_tree(tmp_path / "pickup") == {"2.eml": "é".encode()}
    attempts = [(1, None), (2, "ConnectionError: refused"), (2, None)]
    assert to_multiset(receipts.read()) == to_multiset(
        (*attempt, CLOCK) for attempt in attempts
    )


def test_webhook_posts_alert_card_as_json(frame):
    schema = (
        "run_id bigint, state string, dag_id string, dag_run_id string, task_id string"
    )
    (message,) = cards_to_messages(
        build_alert_cards(frame(schema, (7, "FAILED", "d", "r", "t")))
    ).collect()
    with patch("urllib.request.urlopen") as urlopen:
        make_webhook_sender("https://example.invalid/hook")(
            message.message_id, [message.payload.encode()]
        )
    (request,) = urlopen.call_args.args
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://example.invalid/hook",
    )
    assert json.loads(request.data)["sections"][0]["activityTitle"] == "DAG FAILED:"
