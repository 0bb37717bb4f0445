"""Helpers for selecting document text and filtering documents by an operator's results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from loadwright.functions.rows import columns
from loadwright.llm.sieve import sift
from loadwright.scratch import materialize

BROADCAST_IDS = 2_000_000


def doc_id() -> Column:
    return col("doc_id").cast("long")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing null text with an empty string."""
    return docs.select(
        doc_id().alias("doc_id"), text_or_empty().alias("text"), *extra_cols
    )


def among(docs: DataFrame, selected_ids: DataFrame, *extra_cols: Column) -> DataFrame:
    """Semi-join `docs` to `selected_ids`, returning `doc_id`, `text` and `extra_cols`.

    Up to BROADCAST_IDS ids are broadcast. Above that, a shuffle join is used and its output is
    materialized, so the result is cheap to re-read in either case.
    """
    ids = materialize(selected_ids.select(doc_id().alias("doc_id")))
    if ids.count <= BROADCAST_IDS:
        return select_texts(docs, *extra_cols).join(
            broadcast(ids.rows), "doc_id", "left_semi"
        )
    candidates, _ = sift(select_texts(docs, *extra_cols), col("doc_id"), ids.rows)
    return materialize(candidates.join(ids.rows, "doc_id", "left_semi")).rows


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, for each `doc_id` marked `kept` in `keep_flags`.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping one with the
    longest text. Only candidates for removal are shuffled.
    """
    flags_and_counts = keep_flags.select(
        "doc_id", "kept", lit(0).alias("n_rows")
    ).union(docs.select(doc_id(), lit(False), lit(1)))
    id_stats = flags_and_counts.groupBy("doc_id").agg(
        (bool_or("kept") & col("doc_id").isNotNull()).alias("kept"),
        F.sum("n_rows").alias("n_rows"),
    )
    affected_ids = materialize(id_stats.where(~col("kept") | (col("n_rows") > 1))).rows
    candidates, unaffected = sift(docs, doc_id(), affected_ids.select("doc_id"))
    longest_first = octet_length("row.text").desc(), xxhash64(to_json("row"))
    window = Window.partitionBy("doc_id").orderBy(*longest_first)
    deduplicated = (
        candidates.select(
            doc_id().alias("doc_id"), struct(*columns(docs.columns)).alias("row")
        )
        .where(col("doc_id").isNotNull())
        .withColumn("rank", row_number().over(window))
        .where(col("rank") == 1)
        .join(affected_ids.where(~col("kept")), "doc_id", "left_anti")
    )
    return unaffected.union(deduplicated.select("row.*"))
