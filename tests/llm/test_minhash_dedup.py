import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import queries, sql
from loadwright.llm.minhash_dedup import near_duplicate_groups
from loadwright.llm.shingles import MinHasher, hash_shingles
from tests.llm.support import assert_equals_sql, smallest_reachable
from tests.support import to_multiset


def words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def make_borderline_texts() -> list[str]:
    """Build clusters with Jaccard similarity around 0.8, a chain, and texts sharing a prefix."""
    rng, texts = random.Random(0), []
    for cluster in range(4):
        for _ in range(60):
            tokens = words(100 * cluster, 100 * cluster + 50).split()
            for position in rng.sample(range(0, 50, 2), rng.randint(2, 9)):
                tokens[position] += rng.choice("xy")
            texts.append(" ".join(tokens))
    texts += [words(1000 + 4 * step, 1050 + 4 * step) for step in range(40)]
    texts += [
        f"{words(2000, 2040)} {words(n, n + 3 + n % 9)}" for n in range(3000, 4600, 20)
    ]
    rng.shuffle(texts)
    return texts


def expected_groups(
    texts: list[str], is_candidate_pair=lambda i, j: True
) -> dict[int, int]:
    word_sets = [set(text.split()) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(word_sets)), 2)
        if 5 * len(word_sets[i] & word_sets[j]) >= 4 * len(word_sets[i] | word_sets[j])
        and is_candidate_pair(i, j)
    ]
    return smallest_reachable(range(len(word_sets)), edges)


def test_sample_matches_reference_sql(spark, sample):
    result = queries.near_duplicate_texts(spark, str(sample))
    assert_equals_sql(result, sql.NEAR_DUPLICATE_TEXTS, sample)


def test_borderline_groups_match_brute_force(documents, spread_out):
    texts = make_borderline_texts()
    result = near_duplicate_groups(
        documents(*texts), shingle_words=1, block_shingles=3000
    )
    assert dict(result.select("doc_id", "component_id").collect()) == expected_groups(
        texts
    )


def test_star_edges_preserve_connectivity_within_buckets(documents):
    # Use a single one-row band so that no other bucket can compensate for a missed edge.
    texts = make_borderline_texts()
    hasher = MinHasher(bands=1, rows=1)
    buckets = [
        hasher.buckets(shingles)[0] for shingles in hash_shingles(pa.array(texts), 1)
    ]
    result = near_duplicate_groups(
        documents(*texts), shingle_words=1, bands=1, rows_per_band=1
    )
    expected = expected_groups(texts, lambda i, j: buckets[i] == buckets[j])
    assert dict(result.select("doc_id", "component_id").collect()) == expected


def test_handles_short_blank_long_and_duplicate_documents(frame):
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "", 0, 3),
        (4, " One\ttwo ", 1, 4),
        (5, "one TWO", 1, 4),
        (6, "two one", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, words(0, 8), 4, 9),
        (10, words(0, 9), 5, 9),
        (11, words(0, 11), 7, 11),
        (12, words(100, 100_104), 100_000, 12),
        (13, words(900, 100_104), 99_200, 12),
        (14, "a " * 1000, 1, 14),
    ]
    rows = [case[:2] for case in cases] + [
        (5, "one TWO"),
        (9, "less"),
        (None, "one two"),
    ]
    result = near_duplicate_groups(frame("doc_id long, text string", *rows))
    assert to_multiset(result) == to_multiset(
        (doc_id, n, group, doc_id == group) for doc_id, _, n, group in cases
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hasher = MinHasher(bands=32, rows=8)
    pairs = [
        pa.array(
            [
                words(start, start + size),
                words(start + size // 3, start + size + size // 3),
            ]
        )
        for start in range(0, 500_000, 5000)
    ]
    agreement = [
        np.equal(*map(hasher.signature, hash_shingles(pair, 1))).mean()
        for pair in pairs
    ]
    assert np.mean(agreement) == pytest.approx(0.5, abs=0.02)
