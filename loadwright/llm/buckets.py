"""Hash buckets of similar items, with tiled comparison for buckets too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadwright.llm.sieve import sift
from loadwright.scratch import materialize

TILE_KEY_COLUMNS = ["unit", "left", "right"]


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return entries (`id`, `bucket`) that share a bucket, adding its `size` and `lowest` id.

    `entries` is scanned twice. Bucket members are counted, never collected.
    """
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("id").alias("lowest")
    )
    shared_buckets = materialize(sizes.where(col("size") > 1)).rows
    candidates, _ = sift(entries, col("bucket"), shared_buckets.select("bucket"))
    return candidates.join(shared_buckets, "bucket")


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign the members of each `unit` to tiles so that every cross-group pair is compared once.

    Each member has an `id`, a `weight` and a `group`; members of the same group need no comparison.
    A member is assigned to a `block` weighing about `block_weight` and replicated to each tile of
    that block. A tile, keyed by TILE_KEY_COLUMNS, compares its `left` and `right` blocks, which may
    be the same block.

    Except in small units, the heaviest group gets dedicated (inner) blocks that are never compared
    with each other, so the cost of a skewed group is linear in its size. The fewer other members
    there are to replicate to those blocks, the smaller the blocks are.
    """
    group_weights = members.groupBy("unit", "group").agg(
        F.sum("weight").alias("weight")
    )
    unit_weights = group_weights.groupBy("unit").agg(
        F.max(struct("weight", "group")).alias("main"), F.sum("weight").alias("total")
    )
    total = col("total")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    min_weight = max(block_weight // 16, 1)
    inner_weight = when(total > min_weight, col("main.weight")).otherwise(0)
    inner_target = least(
        greatest(total - inner_weight, lit(min_weight)), lit(block_weight)
    )
    block_counts = unit_weights.where(total > col("main.weight")).select(
        "unit",
        col("main.group").alias("main"),
        ceil((total - inner_weight) / block_weight).alias("n_outer"),
        ceil(inner_weight / inner_target).alias("n_inner"),
    )
    is_inner = (n_inner > 0) & (col("group") == col("main"))
    id_hash = xxhash64("id")
    block = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    assignments = members.join(materialize(block_counts).rows, "unit").select(
        *members.columns, block.alias("block"), explode(paired_blocks).alias("partner")
    )
    tile_columns = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return assignments.withColumns(tile_columns).drop("partner")
