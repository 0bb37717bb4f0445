"""PII detection tests. All addresses and numbers are synthetic or issuer-published examples."""

import re
import time

import pytest
from pyspark.sql.functions import col

from loadwright.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_random_texts,
    sha256,
)
from tests.support import to_multiset

CARD_NUMBER = "4111111111111111"


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find spans of the four base PII types using simple reference regexes and validators."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(str(list(weighted)))) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    spans = pii.find_spans(text, pii.RECOGNIZERS, pii.MIN_SCORE)
    return [(kind, text[start:end]) for kind, start, end, _ in spans]


def test_sample_base_spans_match_reference(spark, sample, sample_texts):
    rows = index_by_id(queries.personal_data(spark, str(sample)))
    assert rows.keys() == sample_texts.keys() and any(
        row.n_email for row in rows.values()
    )
    for doc_id, text in sample_texts.items():
        spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert rows[doc_id].base_sha256 == sha256(",".join(spans))
        assert sum(rows[doc_id][1:5]) == len(spans)
        assert rows[doc_id].spans.startswith(",".join(spans))


def test_base_spans_match_reference_in_random_contexts():
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1",
        "255",
        "256",
        "0",
        " ",
        "-",
        "+1 ",
        "(",
        "1.2.",
        "é",
    ]
    kinds = {recognizer.kind for recognizer in pii.BASE_RECOGNIZERS}
    for text in generate_random_texts(
        [*fragments, CARD_NUMBER, "x@y.z", " order "], 20_000
    ):
        spans = pii.find_spans(text, pii.RECOGNIZERS, pii.MIN_SCORE)
        assert [span[:3] for span in spans if span[0] in kinds] == find_reference_spans(
            text
        )


@pytest.mark.parametrize(
    ("kind", "text", "miscopied"),
    [
        ("card", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("payment_card", "378282246310005", "378282246310006"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "BE68 5390 0754 7034", "BE68 5390 0754 7035"),
        ("iban", "DE89370400440532013000", "DE89370400440532013001"),
        ("nir", "2 69 05 49 588 157 80", "2 69 05 49 588 157 81"),
        ("dni", "12345678Z", "12345678A"),
        ("ssn", "219-09-9999", "666-09-9999"),
        ("ip", "192.0.2.255", "192.0.2.256"),
        ("ipv6", "2001:db8::8a2e:370:7334", "12:30:45"),
    ],
)
def test_reports_only_matches_that_pass_validation(kind, text, miscopied):
    assert find_pii_matches(f"nir, dni or ssn \U0001f600 {text} BIC") == [(kind, text)]
    assert find_pii_matches(f"nir, dni or ssn \U0001f600 {miscopied} BIC") == []


def test_context_words_adjust_score():
    def get_score(text: str) -> float:
        return pii.find_spans(text, pii.RECOGNIZERS, 0)[0][3]

    assert (
        get_score(f"Visa {CARD_NUMBER}")
        > get_score(CARD_NUMBER)
        > get_score(f"order {CARD_NUMBER}")
        >= pii.MIN_SCORE
    )
    assert find_pii_matches("Call 202-555-0143") == [("local_number", "202-555-0143")]
    assert (
        find_pii_matches("202-555-0143")
        == find_pii_matches(f"Call {'x' * 60} 202-555-0143")
        == []
    )


def test_detects_adjacent_phone_and_card_numbers():
    phone = "+1 (202) 555-0143"
    assert find_pii_matches(f"{phone} {CARD_NUMBER}") == [
        ("payment_card", CARD_NUMBER),
        ("dialled_number", phone),
    ]


@pytest.mark.parametrize("unit", ["a", "0", "1.", "a@", "+1", "1 ", "a:", "AB12 "])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_matches(unit * 100_000 + " @ 1")
    assert time.process_time() - start_time < 10


def test_redaction_preserves_non_pii_text(documents):
    pii_text = f"\U0001f600 ann@example.invalid, x@192.0.2.1 and {CARD_NUMBER}."
    redacted = documents(pii_text, *EDGE_CASE_TEXTS).select(pii.redact_pii(col("text")))
    assert to_multiset(redacted) == to_multiset(
        zip(["\U0001f600 <EMAIL>, <EMAIL> and <CARD>.", *EDGE_CASE_TEXTS])
    )


def test_handles_invalid_utf8(frame):
    # The leading byte is deliberately invalid UTF-8.
    malformed_docs = frame("doc_id long, text binary", (1, b"\xff ann@example.invalid"))
    assert pii.detect_pii(malformed_docs).first().spans == [("email", 2, 21, 0.9)]
    assert (
        malformed_docs.select(pii.redact_pii(col("text"))).first()[0]
        == "\ufffd <EMAIL>"
    )
