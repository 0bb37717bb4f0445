"""Trigram language models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

All training trigrams are counted without pruning. The counts grow with the training corpus, so they
are stored in sharded tables. To score a corpus, its trigrams are partitioned by context and joined
with the counts in each shard, which returns a partial log loss for each document. Unigram counts
for rare tokens are packed alongside their ids. Only the common-token unigram statistics and the
discounts are serialized with the tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    least,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from loadwright.frames import union_all
from loadwright.llm import ngram_shards as shards
from loadwright.llm.documents import select_texts
from loadwright.llm.ngram_shards import BOUNDARY_ID, ID_MASK, ID_BITS
from loadwright.llm.tasks import iter_rows, map_batches, map_groups
from loadwright.llm.vocabulary import (
    COMMON_TOKENS,
    REPEAT_TOKEN_ID,
    Vocabulary,
    learn_vocabulary,
)
from loadwright.scratch import materialize

_MIN_SHARDS = 8
_LOAD_SAMPLE_FRACTION = 0.01
# Each model scores a large corpus in this many passes, releasing shuffle files after each pass.
_NUM_PASSES = 3
# Fixed-point units per nat. Losses are summed as integers so the result is order-independent.
_COST_SCALE = 1 << 20
_COUNTS_SCHEMA = "model int, shard int, counts binary"
# Row kinds, in the order that a scoring task receives them.
_BIGRAMS, _TRIGRAMS, _POSTINGS = range(3)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more.

    `counts_of_counts` holds the number of n-grams with a count of 1, 2, 3 and 4. Falls back to
    fixed defaults when there is too little data for a valid estimate.
    """
    if counts_of_counts.all():
        count = np.arange(1, 4)
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimate = (
            count - (count + 1) * scale * counts_of_counts[1:] / counts_of_counts[:3]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.array([0, 0.5, 1, 1.5])


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, indices, -1)


class _NgramLevel:
    """Probability table for one n-gram order. Requires all n-grams of each context it covers."""

    def __init__(self, ngram_counts: shards.NgramCounts, discount: np.ndarray):
        contexts, tokens, counts = ngram_counts
        run_starts = shards.find_run_starts(contexts)
        ranks = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(tokens))
        )
        ngram_discounts = discount[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, run_starts)
        self._keys = ranks << ID_BITS | tokens
        self._contexts = contexts[run_starts]
        # The appended entries are the defaults for missing keys (index -1).
        self._own = np.append((counts - ngram_discounts) / totals[ranks], 0)
        self._spare = np.append(
            np.add.reduceat(ngram_discounts, run_starts) / totals, 1
        )

    def probability(
        self, contexts: np.ndarray, ids: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Return the discounted probabilities plus `backoff_probs` times the backoff weights."""
        ranks = _find_key_indices(self._contexts, contexts)
        return (
            self._own[_find_key_indices(self._keys, ranks << ID_BITS | ids)]
            + self._spare[ranks] * backoff_probs
        )


class _UnigramLevel:
    """Unigram distribution built from the counts of counts (1 to 4, and 5+) and the total count."""

    def __init__(self, counts_of_counts: np.ndarray, total: int, vocab_size: int):
        self._discount = discounts(counts_of_counts[:4])
        self._total = max(total, 1)
        backoff_weight = (
            self._discount[[1, 2, 3, 3, 3]] @ counts_of_counts / total if total else 1
        )
        self._share = backoff_weight / vocab_size

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return continuation probabilities interpolated with the uniform distribution."""
        return (
            counts - self._discount[np.minimum(counts, 3)]
        ) / self._total + self._share


@dataclass(frozen=True)
class TrigramModels:
    """Trigram models that share a vocabulary.

    `trigrams` holds raw counts and `bigrams` holds continuation counts (the number of distinct
    preceding tokens), with one row per model and shard. `starts` defines the shard boundaries.
    `unigrams` is the vocabulary table with continuation counts (`counts`) for each rare token. The
    remaining fields have one entry per model, and `unigram_probabilities` covers the common ids.
    """

    vocabulary: Vocabulary
    starts: np.ndarray
    trigrams: DataFrame
    bigrams: DataFrame
    unigrams: DataFrame
    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unigram_levels: list[_UnigramLevel]
    unigram_probabilities: np.ndarray


def _shard_ngrams(
    contexts: np.ndarray, tokens: np.ndarray, shard_starts: np.ndarray
) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Yield each shard's id, its packed n-gram counts, and the input indices of its n-grams."""
    order, run_starts = shards.sort_and_group_ngrams(contexts, tokens)
    offsets = np.append(run_starts, len(order))
    contexts = contexts[order[run_starts]]
    tokens = tokens[order[run_starts]]
    counts = np.diff(offsets)
    for shard, span in shards.split_by_shard(contexts, shard_starts):
        packed = shards.pack_counts(contexts[span], tokens[span], counts[span])
        yield shard, packed, order[offsets[span.start] : offsets[span.stop]]


def _aggregate_counts(
    partial_counts: DataFrame, n_shards: int, n_models: int
) -> tuple[DataFrame, np.ndarray]:
    """Sum partial counts and return the materialized table with each model's discounts."""

    def merge_shard_counts(rows: Iterator[dict]) -> Iterator[tuple]:
        for (model, shard), runs in groupby(rows, itemgetter("model", "shard")):
            *ngrams, counts = shards.merge_counts(row["counts"] for row in runs)
            yield [model], [shard], [shards.pack_counts(*ngrams, counts)], [
                _counts_of_counts(counts)
            ]

    schema = f"{_COUNTS_SCHEMA}, spectrum array<long>"
    n_groups = n_models * n_shards
    keyed_counts = partial_counts.withColumn(
        "group", col("model") * n_shards + col("shard")
    )
    counts_df = materialize(
        map_groups(
            keyed_counts, ["group"], merge_shard_counts, schema, n_groups=n_groups
        )
    ).rows
    totals = counts_df.groupBy("model").agg(
        *[F.sum(col("spectrum")[index]) for index in range(4)]
    )
    counts_of_counts = np.zeros((n_models, 4))
    for model, *histogram in totals.collect():
        counts_of_counts[model] = histogram
    return counts_df.drop("spectrum"), np.array(
        [discounts(row) for row in counts_of_counts]
    )


def _build_unigrams(
    bigrams: DataFrame, vocabulary: Vocabulary, n_models: int
) -> tuple[DataFrame, list[_UnigramLevel], np.ndarray]:
    """Return the rare-token counts, per-model unigram levels, and common-token probabilities."""

    def count_continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_rows(batches):
            ids, counts = np.unique(
                shards.unpack_counts(row["counts"])[1], return_counts=True
            )
            yield np.full(len(ids), row["model"]), ids, counts

    partial_counts = map_batches(
        bigrams, count_continuations, "model long, code long, n long"
    )
    counts_df = materialize(
        partial_counts.groupBy("model", "code").agg(F.sum("n").alias("n"))
    ).rows
    counts_of_counts, totals = np.zeros((2, n_models, 5), np.int64)
    histogram = counts_df.groupBy("model", least("n", lit(5))).agg(
        F.count("*"), F.sum("n")
    )
    for model, n, n_distinct, total in histogram.collect():
        counts_of_counts[model, n - 1], totals[model, n - 1] = n_distinct, total
    levels = [
        _UnigramLevel(*stats, vocabulary.size)
        for stats in zip(counts_of_counts, totals.sum(axis=1))
    ]

    common_counts = np.zeros((n_models, len(vocabulary.common)), np.int64)
    common_table = counts_df.where(col("code") < len(vocabulary.common)).toArrow()
    common_counts[common_table["model"].to_numpy(), common_table["code"].to_numpy()] = (
        common_table["n"].to_numpy()
    )
    model_sums = [
        F.sum(when(col("model") == model, col("n"))) for model in range(n_models)
    ]
    counts_by_code = counts_df.groupBy("code").agg(array(*model_sums).alias("counts"))
    rare_tokens = materialize(vocabulary.rare.join(counts_by_code, "code", "left")).rows
    return (
        rare_tokens,
        levels,
        np.array([level.probability(n) for level, n in zip(levels, common_counts)]),
    )


def train(
    training_docs: DataFrame,
    model: Column | None = None,
    n_models: int = 1,
    common_tokens: int = COMMON_TOKENS,
    shard_tokens: int = 1_500_000,
) -> TrigramModels:
    """Train on all documents, with `model` assigning each an index from 0 to `n_models` - 1.

    Tokens that occur more than once are counted individually; the rest count toward their class.
    Null text is treated as empty, and duplicate texts are counted each time. A word that repeats
    the previous two is excluded from training, because n-gram models would otherwise give such runs
    a high probability. A model with no training text is uniform. `common_tokens` sets how many
    tokens tasks can encode without a table lookup, and `shard_tokens` is the target number of
    tokens per shard. Neither affects the probabilities.
    """
    texts = select_texts(
        training_docs, (lit(0) if model is None else model).alias("model")
    )
    vocabulary = learn_vocabulary(texts, common_tokens)
    shards_per_model = max(
        _MIN_SHARDS, math.ceil(vocabulary.counts.sum() / n_models / shard_tokens)
    )
    shard_starts = shards.compute_shard_starts(
        vocabulary.firsts, vocabulary.counts, shards_per_model
    )

    def count_trigrams(batch: pa.RecordBatch, _: int) -> Iterator[tuple]:
        contexts, tokens, doc_indices = shards.trigrams(batch["codes"])
        model_ids = batch["model"].to_numpy()
        for model_id in np.unique(model_ids).tolist():
            mask = (model_ids == model_id)[doc_indices] & (tokens != REPEAT_TOKEN_ID)
            for shard, counts, _ in _shard_ngrams(
                contexts[mask], tokens[mask], shard_starts
            ):
                yield [model_id], [shard], [counts]

    def count_bigram_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple]:
        for row in iter_rows(batches):
            contexts, tokens, _ = shards.unpack_counts(row["counts"])
            for shard, counts, _ in _shard_ngrams(
                contexts & ~ID_MASK, tokens, shard_starts
            ):
                yield [row["model"]], [shard], [counts]

    layout = len(shard_starts), n_models
    trigrams, trigram_discounts = _aggregate_counts(
        vocabulary.map_encoded(texts, count_trigrams, _COUNTS_SCHEMA), *layout
    )
    bigrams, bigram_discounts = _aggregate_counts(
        map_batches(trigrams, count_bigram_continuations, _COUNTS_SCHEMA), *layout
    )
    unigrams, *unigram_params = _build_unigrams(bigrams, vocabulary, n_models)
    tables = trigrams, bigrams, unigrams
    return TrigramModels(
        vocabulary,
        shard_starts,
        *tables,
        trigram_discounts,
        bigram_discounts,
        *unigram_params,
    )


def _build_postings(
    texts: DataFrame, models: TrigramModels, model_id: int, salt_counts: np.ndarray
) -> DataFrame:
    """Build trigram counts and document postings for each batch of texts and each shard.

    To reduce skew, each shard is split into `salt_counts[shard]` salted partitions keyed by `lane`.
    """
    shard_starts = models.starts

    def emit_postings(batch: pa.RecordBatch, batch_index: int) -> Iterator[tuple]:
        salted_keys = np.cumsum(salt_counts) - salt_counts + batch_index % salt_counts
        contexts, tokens, doc_indices = shards.trigrams(batch["codes"])
        doc_ids = batch["doc_id"].to_numpy()
        for shard, counts, source_indices in _shard_ngrams(
            contexts, tokens, shard_starts
        ):
            shard_doc_indices = doc_indices[source_indices]
            in_shard = np.bincount(shard_doc_indices, minlength=len(doc_ids)) > 0
            packed_indices = shards.pack_arrays(
                (np.cumsum(in_shard) - 1)[shard_doc_indices]
            )
            packed_doc_ids = shards.pack_arrays(np.diff(doc_ids[in_shard], prepend=0))
            yield [salted_keys[shard]], [counts], [packed_indices], [packed_doc_ids]

    shifted_count = shiftleft(coalesce(col("counts")[model_id], lit(0)), ID_BITS)
    rare_tokens = models.unigrams.select(
        "bucket", "token", (col("code") + shifted_count).alias("code")
    )
    schema = "lane int, counts binary, places binary, doc_ids binary"
    return replace(models.vocabulary, rare=rare_tokens).map_encoded(
        texts, emit_postings, schema
    )


def _estimate_shard_loads(texts: DataFrame, models: TrigramModels) -> np.ndarray:
    """Estimate the tokens to score per model and shard, using a sample to detect hot shards."""
    shard_starts = models.starts

    def count_shard_tokens(batch: pa.RecordBatch, _: int) -> Iterator[tuple]:
        contexts, _, doc_indices = shards.trigrams(batch["codes"])
        model_offsets = batch["model"].to_numpy()[doc_indices] * len(shard_starts)
        yield np.unique(
            model_offsets + np.searchsorted(shard_starts, contexts, "right") - 1,
            return_counts=True,
        )

    sample = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0)
    sizes = models.vocabulary.map_encoded(
        sample, count_shard_tokens, "place long, size long"
    )
    loads = np.ones((len(models.unigram_levels), len(shard_starts)))
    for flat_index, size in sizes.groupBy("place").agg(F.sum("size")).collect():
        loads.flat[flat_index] = size / _LOAD_SAMPLE_FRACTION
    return loads


def _replicate_counts(
    models: TrigramModels, model_id: int, salt_counts: np.ndarray
) -> DataFrame:
    """Replicate the counts each shard needs to all of its salted partitions (`lane`)."""
    shard_starts = models.starts
    salt_ends = np.cumsum(salt_counts)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_rows(batches):
            counts_by_shard = {row["shard"]: row["counts"]}
            if row["kind"] == _BIGRAMS:
                # Later shards that share this shard's last context token also need its bigrams.
                contexts, tokens, counts = shards.unpack_counts(row["counts"])
                is_last = contexts == contexts[-1]
                boundary_counts = shards.pack_counts(
                    contexts[is_last], tokens[is_last], counts[is_last]
                )
                overlapping_shards = np.flatnonzero(
                    shard_starts & ~ID_MASK == contexts[-1]
                ).tolist()
                counts_by_shard = (
                    dict.fromkeys(overlapping_shards, boundary_counts) | counts_by_shard
                )
            for shard, packed in counts_by_shard.items():
                for salted_key in range(
                    salt_ends[shard] - salt_counts[shard], salt_ends[shard]
                ):
                    yield [salted_key], [packed], [row["kind"]]

    tables = {_BIGRAMS: models.bigrams, _TRIGRAMS: models.trigrams}
    all_counts = union_all(
        *[table.withColumn("kind", lit(kind)) for kind, table in tables.items()]
    )
    model_counts = all_counts.where(col("model") == model_id)
    return map_batches(model_counts, replicate, "lane int, counts binary, kind int")


def _compute_log_losses(
    texts: DataFrame, models: TrigramModels, model_id: int, salt_counts: np.ndarray
) -> DataFrame:
    """Score each `doc_id` with one model.

    Returns the trigram count (`n`), end-of-text count (`ends`) and fixed-point log loss (`cost`).
    """
    class_sizes = models.vocabulary.spellings
    unigrams = models.unigram_levels[model_id]
    common_probs = models.unigram_probabilities[model_id]
    discounts_by_kind = {
        _BIGRAMS: models.bigram_discounts,
        _TRIGRAMS: models.trigram_discounts,
    }

    def score_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        levels = dict.fromkeys(
            discounts_by_kind, _NgramLevel(shards.merge_counts([]), np.zeros(4))
        )
        for kind, kind_rows in groupby(rows, itemgetter("kind")):
            if kind != _POSTINGS:
                ngram_counts = shards.merge_counts(row["counts"] for row in kind_rows)
                levels[kind] = _NgramLevel(
                    ngram_counts, discounts_by_kind[kind][model_id]
                )
                continue
            for row in kind_rows:
                contexts, codes, counts = shards.unpack_counts(row["counts"])
                ids = codes & ID_MASK
                backoff_probs = unigrams.probability(codes >> ID_BITS)
                is_common = ids < len(common_probs)
                backoff_probs = np.where(
                    is_common, common_probs.take(ids, mode="clip"), backoff_probs
                )
                backoff_probs = levels[_BIGRAMS].probability(
                    contexts & ~ID_MASK, ids, backoff_probs
                )
                probs = levels[_TRIGRAMS].probability(contexts, ids, backoff_probs)
                probs /= np.where(is_common, class_sizes.take(ids, mode="clip"), 1)
                losses = np.repeat(np.rint(-np.log(probs) * _COST_SCALE), counts)
                doc_indices = shards.unpack_arrays(row["places"])[0]
                yield (
                    np.cumsum(shards.unpack_arrays(row["doc_ids"])[0]),
                    np.bincount(doc_indices),
                    np.bincount(
                        doc_indices, np.repeat(ids == BOUNDARY_ID, counts)
                    ).astype(np.int64),
                    np.bincount(doc_indices, losses).astype(np.int64),
                )

    postings = _build_postings(texts, models, model_id, salt_counts).withColumn(
        "kind", lit(_POSTINGS)
    )
    scoring_input = union_all(
        _replicate_counts(models, model_id, salt_counts), postings
    )
    schema = "doc_id long, n long, ends long, cost long"
    partial_losses = map_groups(
        scoring_input,
        ["lane"],
        score_partition,
        schema,
        order=["kind"],
        n_groups=int(salt_counts.sum()),
    )
    return partial_losses.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in partial_losses.columns[1:]]
    )


def compute_perplexities(
    docs: DataFrame,
    models: TrigramModels,
    model: Column | None = None,
    task_tokens: int = 10_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `perplexity` for each document under its assigned `model`.

    The loss is averaged over the tokens and the end-of-text marker, so empty or null text also has
    a perplexity. An out-of-vocabulary token gets a uniform share of its class's probability. Rows
    with a null id are dropped, and rows with the same id are scored together. `task_tokens` does
    not affect the result.
    """
    texts = select_texts(docs, (lit(0) if model is None else model).alias("model"))
    texts = texts.where(col("doc_id").isNotNull())
    partial_losses = []
    for model_id, loads in enumerate(_estimate_shard_loads(texts, models)):
        n_passes = min(_NUM_PASSES, math.ceil(loads.sum() / task_tokens))
        salt_counts = np.ceil(loads / (n_passes * task_tokens)).astype(np.int64)
        model_texts = texts.where(col("model") == model_id)
        for pass_index in range(n_passes):
            pass_texts = model_texts.where(
                pmod(xxhash64("doc_id"), lit(n_passes)) == pass_index
            )
            partial_losses.append(
                materialize(
                    _compute_log_losses(pass_texts, models, model_id, salt_counts)
                ).rows
            )
    losses_by_doc = union_all(*partial_losses).groupBy("doc_id")
    return losses_by_doc.agg(
        F.sum(col("n") - col("ends")).alias("n_tokens"),
        exp(F.sum("cost") / (F.sum("n") * _COST_SCALE)).alias("perplexity"),
    )
