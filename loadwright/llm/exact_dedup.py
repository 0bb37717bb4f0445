"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are compared in order of increasing cost: by length, then by prefix hash, and only then by a
SHA-256 of the full text. The text itself is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from loadwright.llm.documents import select_texts
from loadwright.llm.sieve import sift
from loadwright.scratch import materialize

# Matches every run of ASCII whitespace except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_BLOCKING_KEY = ["length", "prefix_hash"]


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return duplicated values of `keys`, materialized so that later joins can split hot keys."""
    return materialize(
        df.groupBy(*keys).count().where(col("count") > 1).select(*keys)
    ).rows


def find_duplicate_groups(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id`, `group_size` and `kept` for each row.

    Texts are compared after `normalise_whitespace`, with null treated as an empty string. `keep_id`
    is the smallest id in a group and `group_size` is its row count. Duplicate input rows are each
    counted and returned. A row with a null id is kept only if every id in its group is null.
    `prefix_chars` affects how much work the prefix check saves, never the result: texts of any
    length are compared in full. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)

    def compute_fingerprints(df: DataFrame, *extra_cols: Column) -> DataFrame:
        return df.withColumn("text", normalise_whitespace(col("text"))).select(
            "doc_id",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_chars)).alias("prefix_hash"),
            *extra_cols,
        )

    fingerprints = materialize(compute_fingerprints(texts)).rows
    same_length = fingerprints.join(
        _find_duplicate_keys(fingerprints, ["length"]), "length", "left_semi"
    )
    candidate_keys = _find_duplicate_keys(same_length, _BLOCKING_KEY)
    singletons = fingerprints.join(candidate_keys, _BLOCKING_KEY, "left_anti").select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
    )

    candidate_ids = fingerprints.join(
        candidate_keys, _BLOCKING_KEY, "left_semi"
    ).select("doc_id")
    prefiltered, _ = sift(texts, col("doc_id"), candidate_ids)
    hashed = materialize(
        compute_fingerprints(prefiltered, unhex(sha2("text", 256)).alias("digest"))
    ).rows
    candidates = hashed.join(candidate_keys, _BLOCKING_KEY, "left_semi")
    groups = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = candidates.join(materialize(groups).rows, "digest").select(
        *singletons.columns
    )
    return singletons.union(grouped).withColumn(
        "kept", col("doc_id").eqNullSafe(col("keep_id"))
    )
