"""N-gram model vocabulary: an id for each recurring token and shape classes for all other tokens.

The vocabulary grows with the training corpus, so it is stored as a hash-bucketed table. Each block
of texts looks up the ids of its distinct tokens in those buckets. The most frequent tokens are
shipped with every task and need no lookup.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    crc32,
    desc,
    floor,
    log,
    row_number,
)

from loadwright.llm.ngram_shards import split_by_shard, pack_arrays, unpack_arrays
from loadwright.llm.tasks import Columns, map_batches, map_groups, map_texts
from loadwright.llm.words import WordCache, to_list_array
from loadwright.scratch import materialize

COMMON_TOKENS = 30_000
# The id of a word that is identical to the two preceding words.
REPEAT_TOKEN_ID = 1
_LONG_TOKEN_LENGTH = 14
_TOKEN_KINDS = ("lower", "title", "upper", "letters", "number", "symbols")
_SHAPE_IDS = {
    shape: 2 + index
    for index, shape in enumerate(
        product(_TOKEN_KINDS, range(_LONG_TOKEN_LENGTH // 2 + 1))
    )
}
_FIRST_TOKEN_ID = 2 + len(_SHAPE_IDS)
# Each shape class also covers unseen tokens, even if the class never occurs in the training corpus.
UNSEEN_SPELLINGS = 1000

# Scripts written without spaces are tokenized character by character.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_TOKEN_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|\p{{N}}+|[^\p{{L}}\p{{M}}\p{{N}}]+|."
)
# Words never contain spaces, so this marker cannot collide with a real word.
_REPEAT_MARKER = " "

_BUCKET_TOKENS = 50_000
_MESSAGE_SCHEMA = "bucket int, kind int, block long, data array<binary>"
# Message kinds, in the order they are delivered within a bucket or block.
_ENTRIES, _LOOKUP, _TEXTS = range(3)


def _get_shape_id(token: str) -> int:
    """Return the shape class id for an out-of-vocabulary token."""
    if token[0].isalpha():
        case_matches = (token.islower(), token.istitle(), token.isupper(), True)
        kind = _TOKEN_KINDS[case_matches.index(True)]
    else:
        kind = "number" if token[0].isnumeric() else "symbols"
    return _SHAPE_IDS[kind, min(len(token), _LONG_TOKEN_LENGTH) // 2]


def _tokens(words: list[str]) -> pa.ListArray:
    """Split each word into runs of letters, digits or symbols."""
    word_tokens = (
        [w] if w.isascii() and w.isalpha() else _TOKEN_PATTERN.findall(w) for w in words
    )
    return pa.array(word_tokens, pa.list_(pa.string()), size=len(words))


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, replacing any word equal to the previous two with a repeat marker."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = word_lists.value_parent_indices().to_numpy()
    equals_previous = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    equals_previous &= text_indices[1:] == text_indices[:-1]
    is_repeat = np.zeros(len(words), bool)
    is_repeat[2:] = equals_previous[1:] & equals_previous[:-1]
    return to_list_array(
        pc.if_else(is_repeat, _REPEAT_MARKER, words),
        word_lists.value_lengths().to_numpy(),
    )


def _to_utf8(tokens: pa.Array) -> np.ndarray:
    return tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _group_by_bucket(
    tokens: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Yield (bucket, token indices, compressed tokens) for each bucket."""
    order = np.argsort(buckets, kind="stable")
    for bucket, bucket_slice in split_by_shard(
        buckets[order], np.arange(buckets.max(initial=0) + 1)
    ):
        yield bucket, order[bucket_slice], zstandard.compress(
            b" ".join(tokens[order[bucket_slice]]), 1
        )


def _pack_vocabulary_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        codes = batch["code"].to_numpy()
        for bucket, indices, packed_tokens in _group_by_bucket(
            _to_utf8(batch["token"]), buckets
        ):
            yield [bucket], [_ENTRIES], [0], [
                [packed_tokens, pack_arrays(codes[indices])]
            ]


def _resolve_token_lookups(messages: Iterator[dict]) -> Iterator[tuple]:
    """Resolve a bucket's lookup requests to token codes. Text messages pass through unchanged."""
    token_to_code = {}
    for message in messages:
        kind, data = message["kind"], message["data"]
        if kind != _TEXTS:
            tokens = zstandard.decompress(data[0]).decode().split(" ")
            if kind == _ENTRIES:
                token_to_code.update(zip(tokens, unpack_arrays(data[1])[0].tolist()))
                continue
            data = [
                pack_arrays(
                    [
                        token_to_code.get(token) or _get_shape_id(token)
                        for token in tokens
                    ]
                )
            ]
        yield [message["bucket"]], [kind], [message["block"]], [data]


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of `size` ids. Shape classes and frequent tokens use their index in `common`.

    `rare` holds `bucket`, `token` and `code` for the remaining tokens. The low 32 bits of a code
    are the id, and the high 32 bits are free for a per-token value. `counts` holds the total
    occurrences of each id range, with the range starts in `firsts`. `spellings` holds the number
    of distinct tokens that each common id represents.
    """

    common: pa.Array
    rare: DataFrame
    n_buckets: int
    size: int
    firsts: np.ndarray
    counts: np.ndarray
    spellings: np.ndarray

    def map_encoded(
        self,
        df: DataFrame,
        func: Callable[[pa.RecordBatch, int], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each encoded block (`doc_id`, `model`, `codes`) and its block number."""
        common, n_buckets = self.common, self.n_buckets

        def emit_lookup_requests(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            word_cache = WordCache(_tokens)
            partition_id = TaskContext.get().partitionId()
            for index, block in enumerate(blocks):
                block_id = partition_id << 32 | index
                tokens = word_cache.of_texts(_words(block["text"]))
                encoded = pa.concat_arrays(
                    [common, tokens.flatten()]
                ).dictionary_encode()
                rare_tokens = _to_utf8(encoded.dictionary[len(common) :])
                buckets = (
                    np.fromiter(map(zlib.crc32, rare_tokens), np.int64) % n_buckets
                )
                for bucket, _, packed_tokens in _group_by_bucket(rare_tokens, buckets):
                    yield [bucket], [_LOOKUP], [block_id], [[packed_tokens]]
                metadata = (
                    block["doc_id"].fill_null(0),
                    block["model"],
                    tokens.value_lengths(),
                )
                indices = encoded.indices[len(common) :].to_numpy()
                data = [
                    pack_arrays(*[array.to_numpy() for array in metadata]),
                    pack_arrays(indices),
                    pack_arrays(buckets),
                ]
                yield [(partition_id + index) % n_buckets], [_TEXTS], [block_id], [data]

        def process_encoded_block(messages: Iterator[dict]) -> Iterable[Columns]:
            *responses, text_message = messages
            metadata, indices, buckets = text_message["data"]
            doc_ids, models, lengths = unpack_arrays(metadata, 3)
            order = np.argsort(unpack_arrays(buckets)[0], kind="stable")
            codes = np.arange(len(common) + len(order))
            if responses:
                codes[len(common) + order] = np.hstack(
                    [unpack_arrays(*response["data"])[0] for response in responses]
                )
            encoded = to_list_array(codes[unpack_arrays(indices)[0]], lengths)
            block = pa.record_batch(
                {"doc_id": doc_ids, "model": models, "codes": encoded}
            )
            return func(block, sum(divmod(text_message["block"], 1 << 32)))

        # Sort so that a retried task produces the same blocks regardless of input row order.
        requests_df = map_texts(
            df.sortWithinPartitions("doc_id", "model", "text"),
            emit_lookup_requests,
            _MESSAGE_SCHEMA,
        )
        messages_df = map_batches(
            self.rare, _pack_vocabulary_entries, _MESSAGE_SCHEMA
        ).union(requests_df)
        responses_df = map_groups(
            messages_df,
            ["bucket"],
            _resolve_token_lookups,
            _MESSAGE_SCHEMA,
            ["kind"],
            n_buckets,
        )
        return map_groups(
            responses_df,
            ["block"],
            process_encoded_block,
            schema,
            order=["kind", "bucket"],
        )


def _count_tokens(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    word_cache = WordCache(_tokens)
    for block in blocks:
        words, counts = (
            pc.ascii_split_whitespace(block["text"]).flatten().value_counts().flatten()
        )
        tokens = word_cache.of_words(words)
        yield tokens.flatten(), counts.take(tokens.value_parent_indices())


def learn_vocabulary(df: DataFrame, common_tokens: int = COMMON_TOKENS) -> Vocabulary:
    """Count the tokens in the `text` column and assign an id to each one seen more than once.

    `common_tokens` sets how many are shipped with every task. It does not affect which get an id.
    """
    shape_id_udf = arrow_udf(
        lambda tokens: pa.array(map(_get_shape_id, tokens.to_pylist()), pa.int32()),
        "int",
    )
    partial_counts_df = map_texts(
        df.select("text"), _count_tokens, "token string, n long"
    )
    is_recurring = col("n") > 1
    token_counts = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")),
        n=count_if(is_recurring),
    )
    recurring_df = token_counts.rows.where(is_recurring)
    singletons_df = token_counts.rows.where(~is_recurring)
    top_tokens = recurring_df.orderBy(desc("n"), "token").take(common_tokens)
    # Runs of spaces are never tokens, so use them as placeholders for boundary, repeat and shape ids.
    common = [_REPEAT_MARKER * index for index in range(_FIRST_TOKEN_ID)] + [
        row.token for row in top_tokens
    ]

    counts, spellings = np.zeros((2, len(common)), np.int64)
    counts[_FIRST_TOKEN_ID:] = [row.n for row in top_tokens]
    for shape_id, count in (
        singletons_df.groupBy(shape_id_udf("token")).count().collect()
    ):
        counts[shape_id] = spellings[shape_id] = count
    spellings[REPEAT_TOKEN_ID:_FIRST_TOKEN_ID] += UNSEEN_SPELLINGS

    if top_tokens:
        cutoff_token, cutoff_count = top_tokens[-1]
        recurring_df = recurring_df.where(
            (col("n") < cutoff_count)
            | (col("n") == cutoff_count) & (col("token") > cutoff_token)
        )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(token_counts.metrics["n"] / _BUCKET_TOKENS))
    bucketed_df = recurring_df.withColumn(
        "bucket", crc32(col("token").cast("binary")) % n_buckets
    )
    rank = row_number().over(Window.partitionBy("bucket").orderBy(desc("n"), "token"))
    code = len(common) + (rank.cast("long") - 1) * n_buckets + col("bucket")
    rare = materialize(bucketed_df.withColumn("code", code), last=F.max("code"))
    if (rare.metrics["last"] or 0) > np.iinfo(np.int32).max:
        raise OverflowError(
            "the ids of the recurring tokens do not fit 32-bit integers"
        )
    # Log-scale binning keeps the number of ranges small: each is 0.1% wider than the previous one.
    ranges_df = rare.rows.groupBy(floor(log("code") * 1000)).agg(
        F.min("code"), F.sum("n")
    )
    _, range_starts, range_counts = (
        np.array(sorted(ranges_df.collect()), np.int64).reshape(-1, 3).T
    )
    return Vocabulary(
        pa.array(common, pa.string()),
        rare.rows.drop("n"),
        n_buckets,
        _FIRST_TOKEN_ID + token_counts.metrics["n"],
        np.append(np.arange(len(common)), range_starts),
        np.append(counts, range_counts),
        np.maximum(spellings, 1),
    )
