"""Secret scanning tests. All passwords, keys and tokens are fake."""

import re
from dataclasses import replace

import pytest

from loadwright.llm import queries
from loadwright.llm.secret_scan import BASE_RULES, RULES, Rule, scan_versions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_random_texts,
    sha256,
)
from tests.support import to_multiset, inject_task_failure, get_final_plan

VERSIONS_SCHEMA = "path string, version int, text string"
LEAK = "\U0001f600 token = 'abcdef'"
KEY = "AKIA" + "X" * 16


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find spans of the three base secret types using simple reference regexes."""
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", f"(?ai){assignment}", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_base_spans_match_reference(spark, sample, sample_texts):
    result = queries.secrets(spark, str(sample))
    rows = index_by_id(result)
    assert rows.keys() == sample_texts.keys() and any(
        row.n_assign for row in rows.values()
    )
    for doc_id, text in sample_texts.items():
        spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert rows[doc_id].base_sha256 == sha256(",".join(spans))
        assert sum(rows[doc_id][1:4]) == len(spans)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))


def test_base_spans_match_reference_in_random_contexts(documents, table, spread_out):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        "'",
        "\n",
        "\U0001f600",
        "f",
    ]
    texts = generate_random_texts(
        [*fragments, "0123456789ab", "AKIA", "012345678901", "token=x"], 3000, 16
    )
    texts += [*EDGE_CASE_TEXTS, f"{LEAK} " * 20_000, "0" * 500_000]
    rows = index_by_id(
        scan_versions(
            documents(*texts), table("ledger"), ["doc_id"], BASE_RULES
        ).findings
    )
    assert [rows[n].spans for n in range(len(texts))] == [
        find_reference_spans(text or "") for text in texts
    ]


def test_detects_additional_credential_formats(documents, table):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_password": "://ann:made-up@",
    }
    docs = documents(
        *[f"see {secret} here" for secret in secrets.values()], "https://a.invalid/@b"
    )
    result = scan_versions(docs, table("ledger"), ["doc_id"]).findings.select("spans")
    expected = [[(kind, 4, 4 + len(secret))] for kind, secret in secrets.items()]
    assert to_multiset(result) == to_multiset(zip([*expected, []]))


def test_incremental_scan_processes_only_new_blob_rule_pairs(frame, table):
    ledger = table("ledger")
    leak_spans = [("assign", 2, 17)]
    history = [("a", 1, LEAK), ("a", 2, "mended"), ("copy", 1, LEAK)]
    initial_scan = scan_versions(frame(VERSIONS_SCHEMA, *history), ledger)
    assert initial_scan.pairs_scanned == 2 * len(RULES)
    assert to_multiset(initial_scan.findings) == to_multiset(
        [("a", 1, leak_spans), ("a", 2, []), ("copy", 1, leak_spans)]
    )

    history += [(None, None, LEAK)] * 2
    cached_scan = scan_versions(frame(VERSIONS_SCHEMA, *history), ledger)
    assert cached_scan.pairs_scanned == 0 and ledger.version().number == 1
    assert to_multiset(cached_scan.findings) - to_multiset(
        initial_scan.findings
    ) == to_multiset([(None, None, leak_spans)] * 2)

    new_blob_scan = scan_versions(
        frame(VERSIONS_SCHEMA, *history, ("b", 1, KEY)), ledger
    )
    assert new_blob_scan.pairs_scanned == len(RULES)
    assert to_multiset(new_blob_scan.findings) - to_multiset(
        cached_scan.findings
    ) == to_multiset([("b", 1, [("access", 0, 20)])])

    updated_rules = [
        replace(RULES[0], min_length=7),
        *RULES[1:],
        Rule("word", "mended"),
    ]
    rescan = scan_versions(
        frame(VERSIONS_SCHEMA, *history[:2]), ledger, rules=updated_rules
    )
    assert rescan.pairs_scanned == 4
    assert to_multiset(rescan.findings) == to_multiset(
        [("a", 1, []), ("a", 2, [("word", 0, 6)])]
    )
    assert "abcdef" not in str(ledger.read().collect())


def test_failed_scan_does_not_write_ledger(frame, table):
    with pytest.raises(Exception, match="made-up failure"):
        scan_versions(
            inject_task_failure(frame(VERSIONS_SCHEMA, ("a", 1, LEAK))), table("ledger")
        )
    assert not table("ledger").exists()
