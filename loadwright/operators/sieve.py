"""Map-side key pre-filtering with a single-hash Bloom filter, to reduce shuffle volume."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loadwright.functions.rows import columns

BITMAP_WORDS = 1 << 20


def _bit_position(key: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for `key`."""
    bit_index = pmod(xxhash64(key), lit(BITMAP_WORDS * 64))
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    return shiftright(bit_index, 6), mask


def mark(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, Column]:
    """Return `rows` with two helper columns, and a predicate for whether `key` may be in `lookup_keys`.

    `lookup_keys` has one column, of the key's type. The predicate probes a hashed bitmap, so it has
    no false negatives but allows false positives: 1% at 670,000 keys, and nearly 100% beyond 200
    million. It must be followed by an exact join.
    """
    index_column, bits_column = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("index", "bits")
    )
    word_index, mask = _bit_position(lookup_keys[0])
    bitmap_df = lookup_keys.groupBy(word_index.alias(index_column)).agg(
        bit_or(mask).alias(bits_column)
    )
    word_index, mask = _bit_position(key)
    # Safe to broadcast: at most BITMAP_WORDS rows of two numbers, regardless of the key count.
    joined_df = rows.join(broadcast(bitmap_df), word_index == col(index_column), "left")
    return joined_df, coalesce(col(bits_column), lit(0)).bitwiseAND(mask) != 0


def sift(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `lookup_keys`."""
    joined_df, might_match = mark(rows, key, lookup_keys)
    original_columns = columns(rows.columns)
    return joined_df.where(might_match).select(*original_columns), joined_df.where(
        ~might_match
    ).select(*original_columns)
