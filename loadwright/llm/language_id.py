"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 values. For each bit, a logistic classifier on hashed
byte n-grams separates the positive languages from the negative ones. The prediction is the language
whose codeword has the lowest loss. Each bit is weighted by its classifier's accuracy on that
language, which makes decoding robust to a few bit errors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from loadwright.frames import MaterializedFrame
from loadwright.llm.documents import select_texts
from loadwright.llm.tasks import map_groups, map_texts
from loadwright.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
FEATURE_BITS = 17
DOCUMENTS_PER_TASK = 2000
_EPOCHS, _MIN_STEPS, _LEARNING_RATE = 4, 4000, 4.0
# Masks that select the first two, three and four bytes of a four-byte window.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1/-1 values per language.

    For up to six languages, use an exhaustive code with one bit per binary split. Otherwise,
    generate 100 random codes and choose the one with the largest minimum Hamming distance.
    """
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, -1.0, 1.0)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (n_languages, 1)), round(10 * math.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the full text's hashed n-gram indices and square-rooted relative frequencies."""
    data = b" %b   " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )
    windows = np.ndarray(len(data) - 4, "<u4", data, strides=(1,))
    hashes = (windows & _NGRAM_MASKS) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - FEATURE_BITS
    )
    indices, counts = np.unique(hashes, return_counts=True)
    return indices, np.sqrt(counts / hashes.size, dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    `code` (codewords) and `trust` (bit reliability weights) have one row per language. `weights`
    has one row per feature.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin. A positive margin predicts +1."""
        indices, values = _extract_features(text)
        return values @ self.weights.take(indices, axis=0)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as a softmax over negative weighted codeword losses."""
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Scale the losses: codewords differ in about half their bits, all using the same evidence.
        scores = np.exp((losses.min() - losses) / max(len(margins) / 2, 1))
        return scores / scores.sum()


def _sample_per_language(
    labelled_docs: DataFrame, per_language: int
) -> tuple[list[str], MaterializedFrame]:
    """Return the sorted languages and a stratified sample of at most `per_language` texts each.

    Each row includes its `language` index, that language's `n_texts`, and its `rank` among them.
    """
    valid_docs = select_texts(labelled_docs, col("lang").cast("string")).where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    # Pre-sample slightly more rows than needed to bound the per-language collect_set.
    fractions = lit(
        [(1.2 * per_language + 20) / doc_counts[name] for name in languages]
    )
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    keyed_docs = valid_docs.select(
        language_index.cast("int").alias("language"), sample_key.alias("draw"), "text"
    )
    candidates = keyed_docs.where(
        col("draw") < fractions.cast("array<double>")[col("language")]
    )
    candidates = materialize(candidates.distinct()).rows
    lowest_keys = F.slice(sort_array(collect_set("draw")), 1, per_language).alias(
        "lowest"
    )
    rank_columns = size("lowest").alias("n_texts"), posexplode("lowest").alias(
        "rank", "draw"
    )
    ranks = (
        candidates.groupBy("language")
        .agg(lowest_keys)
        .select("language", *rank_columns)
    )
    return languages, materialize(candidates.join(ranks, ["language", "draw"]))


def _run_gradient_descent(
    examples: list[list[tuple]], codewords: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights for all bits with SGD, visiting languages round-robin."""
    weights = np.zeros((1 << FEATURE_BITS, codewords.shape[1]), np.float32)
    n_steps = max(_EPOCHS * sum(map(len, examples)), _MIN_STEPS)
    for step in range(n_steps):
        round_index, language = divmod(step, len(codewords))
        indices, values = examples[language][round_index % len(examples[language])]
        targets = codewords[language]
        active_weights = weights.take(indices, axis=0)
        neg_gradient = targets * np.exp(
            -np.logaddexp(0, targets * (values @ active_weights))
        )
        weights[indices] = active_weights + np.outer(
            values, _LEARNING_RATE * (1 - step / n_steps) * neg_gradient
        )
    return weights


def _fit_weights(sample: MaterializedFrame, codewords: np.ndarray) -> np.ndarray:
    """Fit weights on each partition of the sample and average them."""
    n_partitions = max(1, math.ceil(sample.count / DOCUMENTS_PER_TASK))
    # Replicate languages with fewer rows than partitions so every partition has every language.
    partition_ids = sequence(
        col("rank") % n_partitions, lit(n_partitions - 1), "n_texts"
    )
    partitioned = sample.rows.withColumn("part", explode(partition_ids))

    def fit_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        examples: list[list[tuple]] = [[] for _ in codewords]
        for row in rows:
            examples[row["language"]].append(_extract_features(row["text"]))
        # Use fixed-point integers so the sum is order-independent.
        scaled_weights = np.rint(
            _run_gradient_descent(examples, codewords).ravel() * 1e6
        ).astype(np.int64)
        yield np.flatnonzero(scaled_weights), scaled_weights[scaled_weights != 0]

    partition_weights = map_groups(
        partitioned,
        ["part"],
        fit_partition,
        "cell long, weight long",
        ["rank"],
        n_partitions,
    )
    totals = (
        partition_weights.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros((1 << FEATURE_BITS, codewords.shape[1]), np.float32)
    weights.flat[totals["cell"].to_numpy()] = totals["weight"].to_numpy() / (
        1e6 * n_partitions
    )
    return weights


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalized to a mean of 1 in each row."""

    def find_correct_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            margins = np.array(
                [model.margins(text) for text in batch["text"].to_pylist()]
            )
            row_indices, bits = np.nonzero(margins * model.code[languages] > 0)
            yield languages[row_indices], bits

    correct_bits = map_texts(
        sample.select("language", "text"), find_correct_bits, "language int, bit long"
    )
    correct_counts = np.ones(model.code.shape)
    for language, bit, count in (
        correct_bits.groupBy("language", "bit").count().collect()
    ):
        correct_counts[language, bit] += count
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)


def train(labelled_docs: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Train a classifier for `lang` on at most `per_language` distinct texts per language.

    Rows with a null `lang` or no letters are ignored. The model is deterministic and does not
    depend on how the input is partitioned.
    """
    languages, sample = _sample_per_language(labelled_docs, per_language)
    codewords = build_codewords(len(languages))
    model = LanguageModel(
        languages, codewords, _fit_weights(sample, codewords), np.ones(codewords.shape)
    )
    return (
        replace(model, trust=_estimate_bit_reliability(sample.rows, model))
        if codewords.size
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.75
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `ambiguous` for every input row.

    `score` is the predicted language's probability. The prediction is ambiguous if it exceeds the
    next highest by less than `min_score_gap`. Ties are broken alphabetically. The result is
    UNDETERMINED with score 0 if the text is null or has no letters, or if the model is empty.

    Duplicate rows and rows with a null id are preserved, and texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """

    def predict(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probs = model.decode(model.margins(text))
        *_, second_score, top_score = sorted([0.0, *probs.tolist()])
        return (
            model.languages[probs.argmax()],
            top_score,
            top_score - second_score < min_score_gap,
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield batch["doc_id"], *zip(*map(predict, batch["text"].to_pylist()))

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_texts(select_texts(docs), predict_batches, schema)
