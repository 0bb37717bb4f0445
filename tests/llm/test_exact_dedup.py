import re

import pytest

from loadwright.llm import queries, sql
from loadwright.llm.exact_dedup import find_duplicate_groups
from loadwright.operators import sieve
from tests.llm.support import assert_equals_sql
from tests.support import to_multiset, get_final_plan


def test_sample_matches_reference_sql_without_python_udfs(spark, sample):
    result = queries.exact_duplicates(spark, str(sample))
    assert_equals_sql(result, sql.EXACT_DUPLICATES, sample)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))


@pytest.mark.parametrize("bitmap_words", [1, sieve.BITMAP_WORDS])
def test_groups_documents_by_whitespace_normalized_text(
    documents, monkeypatch, bitmap_words
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", bitmap_words)
    long_prefix = "é" * 200_000
    groups = [
        ["a b", "a\tb", "a \r\n\v\f b"],
        [None, ""],
        [" ", "\n\n"],
        [" a b"],
        ["a b "],
        ["A b"],
        ["a b"],
        [f"{long_prefix} x", f"{long_prefix}  x"],
        [f"{long_prefix} y"],
        *[[f"text {n}"] for n in range(100)],
    ]
    texts = [text for group in groups for text in group]
    expected = [
        (texts.index(text), texts.index(group[0]), len(group), text is group[0])
        for group in groups
        for text in group
    ]
    assert to_multiset(find_duplicate_groups(documents(*texts))) == to_multiset(
        expected
    )


def test_counts_duplicate_rows_and_null_ids(frame, spread_out):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c")]
    result = find_duplicate_groups(frame("doc_id long, text string", *rows))
    assert to_multiset(result) == to_multiset(
        [(1, 1, 3, True)] * 2
        + [(1, 1, 1, True), (None, 1, 3, False), (None, None, 1, True)]
    )
