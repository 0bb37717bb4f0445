"""Split documents into training sequences whose lengths are powers of two.

Each document is chunked by the binary decomposition of its length: 5,000 tokens become 2048, 2048,
512, 256, 128 and 8. Each chunk is a separate sequence, and batches are drawn from buckets of
equal-length sequences. This avoids both padding and cross-document attention.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from loadwright.functions.rows import columns
from loadwright.llm.token_ids import ID_BYTES
from loadwright.scratch import materialize

SHARD_TOKENS = 100_000
# Per-row overhead used when sizing shards, measured in tokens.
_ROW_TOKENS = 256


def chunk_documents(tokenized_docs: DataFrame, max_length: int = 2048) -> DataFrame:
    """Split each document's binary `ids` into chunks of at most `max_length` tokens, longest first.

    Returns `doc_id`, `start`, `length`, `ids` and `doc_tokens` for each chunk. `tokenized_docs` is
    materialized, so it is computed only once. Duplicate rows and rows with a null `doc_id` are
    chunked normally. Null or empty `ids` produce no chunks, and long documents are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    token_count = (octet_length("ids") / ID_BYTES).cast("long").alias("doc_tokens")
    materialized_docs = materialize(
        tokenized_docs.select("doc_id", "ids", token_count)
    ).rows

    doc_tokens = col("doc_tokens")
    start = col("start")
    length = col("size").cast("long")
    n_full = shiftright(doc_tokens, max_length.bit_length() - 1)
    full_chunks = transform(
        when(n_full > 0, sequence(lit(0), n_full - 1)).otherwise(array()),
        lambda i: struct(
            (i * max_length).alias("start"), lit(max_length).alias("size")
        ),
    )
    sizes = [max_length >> shift for shift in range(1, max_length.bit_length())]
    remainder_chunks = transform(
        F.filter(
            lit(sizes).cast("array<int>"), lambda size: doc_tokens.bitwiseAND(size) != 0
        ),
        lambda size: struct(
            (doc_tokens - doc_tokens % (2 * size)).alias("start"), size.alias("size")
        ),
    )
    ids = substring("ids", start * ID_BYTES + 1, length * ID_BYTES)
    chunks = materialized_docs.select(
        "*", inline(concat(full_chunks, remainder_chunks))
    )
    return chunks.select(
        "doc_id", start, length.alias("length"), ids.alias("ids"), doc_tokens
    )


def number(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `chunk_documents`. `ids` is not required.

    The offset is always 0 because each chunk fills its sequence. Sequence ids are consecutive from
    0, with buckets in descending order of length. Within a bucket, the order is randomized by
    `seed` and does not depend on how the input is partitioned.
    """
    # Safe to collect: there is only one bucket per power of two.
    bucket_counts = chunks.groupBy("length").count().collect()
    length = col("length")
    shuffle_key = xxhash64(lit(seed), "doc_id", "doc_tokens", "start")

    # Number each bucket in shards of roughly equal token count, regardless of sequence length.
    n_shards = [
        when(length == size, 1 + count * (size + _ROW_TOKENS) // SHARD_TOKENS)
        for size, count in bucket_counts
    ]
    shard_keys = ["length", "_shard"]
    sharded_chunks = chunks.withColumn(
        "_shard", pmod(shuffle_key, coalesce(*n_shards, lit(1)))
    )
    shard_counts = materialize(sharded_chunks.groupBy(*shard_keys).count()).rows
    longer_bucket_counts = [
        when(length < size, count).otherwise(0) for size, count in bucket_counts
    ]
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy(length).orderBy("_shard")
    ) - col("count")
    shard_offsets = shard_counts.select(
        *shard_keys, sum(longer_bucket_counts, offset_in_bucket).alias("_first")
    )
    input_columns = columns(chunks.columns)
    row_number = F.row_number().over(
        Window.partitionBy(*shard_keys).orderBy(shuffle_key, *input_columns)
    )
    return sharded_chunks.join(shard_offsets, shard_keys).select(
        *input_columns,
        (col("_first") + row_number - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
