"""Multiset operations for keyless tables, where identical rows count as separate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from loadwright.functions.rows import LOAD_TIMESTAMP, columns, payload
from loadwright.session import get_task_count

COPIES_PER_TASK = 10_000

_COPY_COUNT_COLUMN = "_copies"


def _repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    explode_expr = explode(array_repeat(lit(True), n_copies.cast("int")))
    return df.withColumn("_copy", explode_expr).drop("_copy")


def _expand_counts(counts_df: DataFrame, copies_per_task: int) -> DataFrame:
    """Repeat each row by its count, splitting large counts across tasks to avoid skew."""
    data_cols = columns(counts_df.drop(_COPY_COUNT_COLUMN).columns)
    n_copies = col(_COPY_COUNT_COLUMN)
    offsets = sequence(lit(0).cast("bigint"), n_copies - 1, lit(copies_per_task))
    chunks_df = (
        counts_df.where(n_copies > copies_per_task)
        .withColumn("_offset", explode(offsets))
        .repartition(get_task_count(counts_df.sparkSession), *data_cols, "_offset")
    )
    skewed_df = _repeat_rows(
        chunks_df, least(n_copies - col("_offset"), lit(copies_per_task))
    )
    non_skewed_df = _repeat_rows(counts_df.where(n_copies <= copies_per_task), n_copies)
    return non_skewed_df.select(*data_cols).union(skewed_df.select(*data_cols))


def multiset_difference(
    left_df: DataFrame, right_df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Subtract `right_df` from `left_df`, preserving duplicates. The comparison is null-safe.

    Equivalent to `exceptAll`, but heavily duplicated rows are expanded across tasks to avoid skew.
    """
    data_cols = columns(left_df.columns)
    signed_df = left_df.withColumn(_COPY_COUNT_COLUMN, lit(1)).union(
        right_df.select(*data_cols, lit(-1))
    )
    counts_df = signed_df.groupBy(*data_cols).agg(
        F.sum(_COPY_COUNT_COLUMN).alias(_COPY_COUNT_COLUMN)
    )
    return _expand_counts(counts_df.where(col(_COPY_COUNT_COLUMN) > 0), copies_per_task)


def find_cross_load_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in more than one load, without the load timestamp."""
    data_cols = columns(payload(df))
    flagged_df = df.groupBy(*data_cols).agg(
        (F.min(LOAD_TIMESTAMP) < F.max(LOAD_TIMESTAMP)).alias("_several")
    )
    return flagged_df.where("_several").select(*data_cols)


def keep_load_with_most_copies(df: DataFrame) -> DataFrame:
    """Keep each row's copies from the load that has the most, preferring the earliest on ties."""
    data_cols = columns(payload(df))
    load_counts_df = df.groupBy(*data_cols, LOAD_TIMESTAMP).agg(
        count("*").alias(_COPY_COUNT_COLUMN)
    )
    selected_timestamp = F.min(struct(-col(_COPY_COUNT_COLUMN), LOAD_TIMESTAMP))[
        LOAD_TIMESTAMP
    ]
    selected_df = load_counts_df.groupBy(*data_cols).agg(
        selected_timestamp.alias(LOAD_TIMESTAMP),
        F.max(_COPY_COUNT_COLUMN).alias(_COPY_COUNT_COLUMN),
    )
    return _expand_counts(selected_df, COPIES_PER_TASK)
