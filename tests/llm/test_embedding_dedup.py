import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadwright.llm import queries, sql
from loadwright.llm.embedding_dedup import Hashing, find_near_duplicate_vectors
from tests.llm.support import assert_equals_sql
from tests.support import to_multiset


@pytest.fixture(scope="module")
def clustered(tmp_path_factory):
    """Directory of synthetic vectors: duplicates, tight and loose clusters, a chain, outliers."""
    rng = np.random.default_rng(0)
    specs = [(40, 0.0), (150, 0.02), (100, 0.12), (120, 0.25), (2, 0.1), (200, 100.0)]
    clusters = [
        rng.normal(size=32) + noise * rng.normal(size=(n, 32)) for n, noise in specs
    ]
    angles = 0.25 * np.arange(15)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
    )
    vectors = rng.permutation(
        np.vstack([*clusters, chain, clusters[3][:9]]).astype(np.float32)
    )
    input_dir = tmp_path_factory.mktemp("clustered")
    table = pa.table(
        {"vec_id": np.arange(len(vectors)) * 7 - 50, "embedding": list(vectors)}
    )
    pq.write_table(table, input_dir / "embeddings.parquet")
    return input_dir


def test_sample_matches_reference_sql(spark, sample):
    result = queries.near_duplicate_embeddings(spark, str(sample))
    assert_equals_sql(result, sql.NEAR_DUPLICATE_EMBEDDINGS, sample)


@pytest.mark.parametrize("block_vectors", [25, 1024])
def test_counts_each_similar_pair_once(spark, clustered, spread_out, block_vectors):
    embeddings = queries.table(spark, str(clustered), "embeddings")
    result = find_near_duplicate_vectors(
        embeddings, recall=1 - 1e-7, block_vectors=block_vectors
    )
    assert_equals_sql(result, sql.NEAR_DUPLICATE_EMBEDDINGS, clustered)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(frame, monkeypatch):
    def fail_on_compare(rows, threshold):
        raise AssertionError("a tile was compared")

    # Every pair of these vectors has a cosine similarity of about 0.99.
    rng = np.random.default_rng(2)
    vectors = rng.choice([-1, 1], 64) + 0.1 * rng.normal(size=(3000, 64))
    df = frame("vec_id int, embedding array<double>", *enumerate(vectors.tolist()))
    monkeypatch.setattr("loadwright.llm.embedding_dedup._compare", fail_on_compare)
    assert to_multiset(find_near_duplicate_vectors(df)) == to_multiset(
        (n, 2999, 0, n == 0) for n in range(3000)
    )


@pytest.mark.parametrize("n_vectors", [100, 10**6])
def test_lsh_meets_target_recall_at_similarity_threshold(n_vectors):
    base, orthogonal = np.random.default_rng(1).normal(size=(2, 2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    buckets = Hashing.for_corpus(n_vectors, 0.95, recall=0.99).buckets
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    assert (buckets(base) == buckets(similar)).any(axis=1).mean() >= 0.98
    assert (buckets(base) == buckets(orthogonal)).mean() <= 0.2 / n_vectors + 1e-5


def test_handles_invalid_extreme_and_duplicate_vectors(frame):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    similar = [(10, [1.0, 1.0]), (11, [1e300, 1e300]), (12, [5e-324, 5e-324])]
    others = [
        (10, [1.0, 1.0]),
        (11, None),
        (None, [1.0, 1.0]),
        (13, [1.0] * 3),
        (14, [-1.0] * 2),
    ]
    df = frame(
        "vec_id int, embedding array<double>", *enumerate(invalid), *similar, *others
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(7), 13, 14]]
    duplicates = [(vec_id, 2, 10, vec_id == 10) for vec_id, _ in similar]
    assert to_multiset(find_near_duplicate_vectors(df)) == to_multiset(
        singletons + duplicates
    )
