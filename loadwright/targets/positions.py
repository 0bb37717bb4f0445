"""Identify stored rows by file and row index, using one bit per row instead of a wide key."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    getbit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from loadwright.frames import create_small_df
from loadwright.operators.joins import lookup_join

# A block covers 4,096 rows of a file in at most about 1 KB, capping the broadcast at about 50 MB.
MAX_BROADCAST_BLOCKS = 50_000
POSITION_COLUMNS = ["_at_file", "_at_row"]
_BLOCK_COLUMNS = ["_at_file", "_at_block"]


def _build_position_columns() -> list[Column]:
    file_hash = xxhash64("_metadata.file_path")
    return [file_hash.alias("_at_file"), col("_metadata.row_index").alias("_at_row")]


def locate_rows(scan_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan that match `keys`, using null-safe equality.

    `keys` must be distinct. The added `POSITION_COLUMNS` hold each row's file path hash and index.
    """
    # Spark would push a semi join below this projection and shuffle each row's full file path.
    return lookup_join(
        scan_df.select("*", *_build_position_columns()), keys, keys.columns, "inner"
    )


def build_position_bitmaps(located_df: DataFrame) -> DataFrame:
    """Encode the row positions from `locate_rows` as one bitmap per non-empty block.

    `_at_words` maps each word index to a bitmask covering 64 rows. Empty words are omitted.
    """
    return (
        located_df.groupBy("_at_file", shiftright("_at_row", 6).alias("_word"))
        .agg(expr("bit_or(shiftleft(1L, int(_at_row % 64)))").alias("_bits"))
        .groupBy("_at_file", shiftright("_word", 6).alias("_at_block"))
        .agg(
            map_from_entries(collect_list(struct("_word", "_bits"))).alias("_at_words")
        )
    )


def get_files_by_hash(scan_df: DataFrame, hashes: Collection[int]) -> list[str]:
    """Return the input files with the given `_at_file` hashes, or all files if any is unknown."""
    # Unlike `inputFiles`, `_metadata.file_path` omits an empty URI authority.
    paths = [path.replace(":///", ":/", 1) for path in scan_df.inputFiles()]
    paths_df = create_small_df(scan_df.sparkSession, zip(paths), "path string")
    path_by_hash = dict(paths_df.select(xxhash64("path"), "path").collect())
    return (
        [path_by_hash[file_hash] for file_hash in hashes]
        if set(hashes) <= set(path_by_hash)
        else paths
    )


def mark_positions(
    scan_df: DataFrame, bitmaps_df: DataFrame, col_name: str, marker: str
) -> DataFrame:
    """Add `col_name` to a Parquet scan, set to `marker` for rows in `bitmaps_df`, otherwise null."""
    row_index = col("_at_row")
    indexed_df = scan_df.select("*", *_build_position_columns()).withColumn(
        "_at_block", shiftright(row_index, 12)
    )
    bitmask = try_element_at("_at_words", shiftright(row_index, 6))
    is_marked = getbit(bitmask, (row_index % 64).cast("int")) == 1
    marked_df = lookup_join(indexed_df, bitmaps_df, _BLOCK_COLUMNS).withColumn(
        col_name, when(is_marked, marker)
    )
    return marked_df.drop(*_BLOCK_COLUMNS, "_at_row", "_at_words")
