import math
import random
import re
from collections import Counter, defaultdict
from itertools import islice, product
from statistics import mean
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from loadwright.llm import kneser_ney, queries
from loadwright.llm.quality import classify_quality
from loadwright.llm.vocabulary import UNSEEN_SPELLINGS
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id

BOUNDARY_TOKEN = "<edge>"


def prose(seed: int, size: int = 60) -> str:
    """Generate synthetic text from a Markov chain over 200 words with skewed transitions."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) <= size:
        step = min(int(rng.paretovariate(0.7)), 199)
        word_ids.append((word_ids[-1] + step) % 200)
    return " ".join(
        chr(97 + word_id // 20) + chr(97 + word_id % 20) for word_id in word_ids[1:]
    )


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], vocab_size: int):
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.n_ids = vocab_size
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(ngram_counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            y = can_estimate and n[1] / (n[1] + 2 * n[2])
            estimates = [
                can_estimate and k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
            ]
            self.discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def trigrams(text: str) -> list[tuple]:
        tokens = [BOUNDARY_TOKEN, BOUNDARY_TOKEN, *text.split(), BOUNDARY_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.n_ids
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: str) -> float:
        probabilities = [
            self.probability(ngram)
            / (1 if ngram[-1] in self.followers[()] else UNSEEN_SPELLINGS)
            for ngram in self.trigrams(text)
        ]
        return math.exp(-mean(map(math.log, probabilities)))


@pytest.mark.parametrize(("shard_tokens", "task_tokens"), [(10**6, 10**6), (15, 20)])
def test_sharded_perplexities_match_reference_model(
    documents, shard_tokens, task_tokens
):
    trusted = [prose(seed) for seed in range(150)] + ["", prose(0)]
    texts = [prose(seed, seed % 40) for seed in range(140, 540)] + [
        "aa",
        "zz aa",
        prose(1, 9000),
    ]
    models = kneser_ney.train(documents(*trusted), shard_tokens=shard_tokens)
    result = index_by_id(
        kneser_ney.compute_perplexities(
            documents(*texts), models, task_tokens=task_tokens
        )
    )

    reference = ReferenceKneserNeyModel(trusted, len(models.vocabulary.counts))
    assert models.trigram_discounts[0] == pytest.approx(reference.discounts[3])
    assert reference.discounts[3] != reference.discounts[2] != [0, 0.5, 1, 1.5]
    assert models.unigram_probabilities.sum() == pytest.approx(1)
    for doc_id, text in enumerate(texts):
        assert result[doc_id].n_tokens == len(text.split())
        assert result[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-5
        )


def test_large_vocabulary_counts_each_recurring_token_separately(documents):
    # Generate more distinct words than 16-bit token IDs can represent.
    words = list(map("".join, islice(product(ascii_lowercase, repeat=4), 70_000)))
    shuffled = random.Random(0).sample(words, len(words))
    tokens = words + shuffled + shuffled[:40_000]
    trusted = [
        " ".join(tokens[start : start + 500]) for start in range(0, len(tokens), 500)
    ]
    texts = [
        *map(" ".join, (shuffled[:12], words[::-7000], words[-3:])),
        "zzzx zzzy zzzz",
        "",
    ]
    result = index_by_id(
        kneser_ney.compute_perplexities(
            documents(*texts), kneser_ney.train(documents(*trusted))
        )
    )

    # The boundary token, the repetition marker and 48 token classes also have IDs.
    reference = ReferenceKneserNeyModel(trusted, len(words) + 50)
    for doc_id, text in enumerate(texts):
        assert result[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-5
        )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    docs, labels = (
        queries.table(spark, input_dir, name) for name in ("documents", "labels")
    )
    trusted = docs.join(
        labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    predictions = classify_quality(docs, trusted).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_computes_quantile_threshold_per_language(frame, documents):
    plain = [(n, prose(n), "plain") for n in range(1000, 1100)]
    reversed_rows = [(n, prose(n)[::-1], None) for n in range(2000, 2100)]
    docs = frame("doc_id long, text string, lang string", *plain, *reversed_rows)
    trusted = documents(*map(prose, range(200)))
    rows = classify_quality(
        docs, trusted, quantile=0.8, tolerance=1, floor_quantile=0
    ).collect()
    for lang in ("plain", None):
        lang_rows = [row for row in rows if row.lang == lang]
        threshold = np.quantile([row.perplexity for row in lang_rows], 0.8)
        assert [row.threshold for row in lang_rows] == pytest.approx(
            [threshold] * 100, rel=0.002
        )
        assert sum(row.kept for row in lang_rows) == pytest.approx(80, abs=1)


def test_rejects_junk_without_bias_toward_training_texts(frame, documents, spread_out):
    trusted = [prose(seed) for seed in range(200)]
    # Deliberately low-quality texts.
    junk = [
        None,
        " ",
        "aa " * 80,
        re.sub(" ", "!! ", prose(1).upper()),
        EDGE_CASE_TEXTS[7],
    ]
    texts = [*trusted[:50], *map(prose, range(500, 550)), *junk]
    rows = [(n, text, "plain") for n, text in enumerate(texts)]
    docs = frame(
        "doc_id long, text string, lang string", *rows, rows[0], (None, "aa", None)
    )
    result = index_by_id(classify_quality(docs, documents(*trusted)))
    assert [result[n].kept for n in range(len(result))] == [True] * 100 + [False] * len(
        junk
    )
    train_ppl, held_out_ppl = (
        mean(result[n + offset].perplexity for n in range(50)) for offset in (0, 50)
    )
    assert train_ppl == pytest.approx(held_out_ppl, rel=0.15)


def test_heavy_duplication_does_not_misclassify_other_documents(frame, documents):
    near_duplicates = [f"{prose(1, 200)} {prose(seed, 3)}" for seed in range(150)]
    groups = {
        ("small", True): [*near_duplicates, *map(prose, range(500, 520))],
        ("large", True): list(map(prose, range(600, 900))),
        ("large", False): ["$$ %% " * 30] * 300,
    }
    rows = [(text, *key) for key, texts in groups.items() for text in texts]
    schema = "doc_id long, text string, lang string, is_clean boolean"
    docs = frame(schema, *[(n, *row) for n, row in enumerate(rows)])
    result = index_by_id(
        classify_quality(docs, documents(*near_duplicates, *map(prose, range(200))))
    )
    assert [result[n].kept for n in range(len(rows))] == [
        is_clean for *_, is_clean in rows
    ]


def test_high_junk_ratio_does_not_shift_trusted_text_threshold(frame):
    schema = "doc_id long, text string, lang string"
    clean = [(n, prose(n), "plain") for n in range(400)]
    # Synthetic junk: near-duplicates of one text, and unrelated texts from a single source.
    near_duplicates = [
        (n, f"{prose(1, 200)} {prose(n, 3)}".upper(), "plain") for n in range(400, 800)
    ]
    distinct_junk = [(n, prose(n).upper(), "plain") for n in range(800, 1200)]
    trusted = frame(schema, *clean[:200])
    baseline = index_by_id(classify_quality(frame(schema, *clean), trusted))
    result = classify_quality(
        frame(schema, *clean[100:], *near_duplicates, *distinct_junk), trusted
    ).collect()
    assert {row.doc_id for row in result if row.kept} == set(range(100, 400))
    assert {row.threshold for row in result} == {baseline[0].threshold}


def test_near_duplicates_count_once_toward_threshold(frame):
    schema = "doc_id long, text string, lang string"
    plain = [(n, prose(n), "plain") for n in range(200)]
    other = [(n, prose(n), "other") for n in range(200, 300)]
    near_duplicates = [
        (n, f"{prose(-1000, 200)} {prose(n, 3)}", "plain") for n in range(300, 600)
    ]
    # Synthetic junk in the language that has no trusted text.
    junk = [
        (n, f"{prose(1, 200).upper()} {prose(n, 3)}", "other") for n in range(600, 900)
    ]
    docs = frame(schema, *plain, *other, *near_duplicates, *junk)
    result = index_by_id(
        classify_quality(docs, frame(schema, *plain, *near_duplicates))
    )
    assert [result[n].kept for n in range(900)] == [True] * 600 + [False] * 300
    upper_quartile = np.quantile(
        [result[n].perplexity for n in (*range(200), 300)], 0.75
    )
    assert result[0].threshold == pytest.approx(8 * upper_quartile, rel=0.002)


def test_keeps_all_documents_when_trusted_corpus_is_empty(frame, documents):
    docs = frame(
        "doc_id long, text string, lang string", (1, "a b c", "x"), (2, "d!", "x")
    )
    assert [row.kept for row in classify_quality(docs, documents()).collect()] == [
        True,
        True,
    ]
