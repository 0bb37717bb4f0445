"""Near-duplicate detection using MinHash LSH and exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH banding of the signatures assigns similar sets to the same buckets.
3. Each bucket forms a star graph: its members are compared with one hub, not with each other.
4. Star graphs miss edges between members that are both dissimilar to the hub. In buckets that
   still span multiple components, each member outside the largest is therefore also used as a hub.

This finds the same connected components as comparing all pairs within each bucket, without
generating those pairs. Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, first, greatest, struct

from loadwright.llm.buckets import TILE_KEY_COLUMNS, find_shared_buckets, assign_tiles
from loadwright.llm.components import find_connected_components, map_ids_to_components
from loadwright.llm.documents import select_texts
from loadwright.llm.shingles import MinHasher, hash_shingles
from loadwright.llm.sieve import sift
from loadwright.llm.tasks import iter_rows, map_batches, map_groups, map_texts
from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize

# Per-document overhead, measured in shingles. Limits the number of short documents in a block.
_DOCUMENT_WEIGHT = 250


def _meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity is at least `threshold`, for scalars, arrays or columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def _unpack_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.int64)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: MinHasher
) -> DataFrame:
    """Compute the shingle count, shingle set fingerprint and LSH buckets for each `doc_id`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = hash_shingles(batch["text"], shingle_words)
            sketches = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    hasher.buckets(shingles),
                )
                for shingles in shingle_sets
            ]
            yield batch["doc_id"], *zip(*sketches)

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    largest_sketch = F.max(struct("n_shingles", "fingerprint", "buckets")).alias(
        "sketch"
    )
    doc_sketches = (
        map_texts(texts, sketch_batches, schema).groupBy("doc_id").agg(largest_sketch)
    )
    return doc_sketches.select("doc_id", "sketch.*")


def _build_star_edges(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and `hub` for each member of a shared bucket.

    The hub is the member whose shared buckets have the largest total size. Among independently
    edited copies, this is the one closest to the original, so it matches most of the others.
    """
    memberships = representatives.select("id", explode("buckets").alias("bucket"))
    total_bucket_size = F.sum("size").over(Window.partitionBy("id")).alias("company")
    shared_buckets = materialize(
        find_shared_buckets(memberships).select("bucket", "id", total_bucket_size)
    ).rows
    hubs = shared_buckets.groupBy("bucket").agg(
        F.max(struct("company", "id"))["id"].alias("hub")
    )
    return lookup_join(shared_buckets, hubs, ["bucket"], "inner").drop("company")


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return `id`, `n_shingles` and `shingles` for `candidates`, matched on id and fingerprint."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = hash_shingles(batch["text"], shingle_words)
            records = [
                (xxhash.xxh3_128_digest(shingles), len(shingles), shingles.tobytes())
                for shingles in shingle_sets
            ]
            yield batch["doc_id"], *zip(*records)

    prefiltered, _ = sift(texts, col("doc_id"), candidates.select("id"))
    shingle_sets = map_texts(
        prefiltered,
        shingle_batches,
        "id long, fingerprint binary, n_shingles long, shingles binary",
    )
    return (
        shingle_sets.join(candidates, ["id", "fingerprint"], "left_semi")
        .distinct()
        .drop("fingerprint")
    )


def _verify_star_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the member-to-hub edges whose exact Jaccard similarity is at least `threshold`."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            is_match = []
            for row in iter_rows([batch]):
                shingles = _unpack_shingles(row["shingles"])
                hub_shingles = _unpack_shingles(row["hub_shingles"])
                overlap = len(
                    np.intersect1d(shingles, hub_shingles, assume_unique=True)
                )
                is_match.append(
                    _meets_jaccard_threshold(
                        overlap, len(shingles), len(hub_shingles), threshold
                    )
                )
            yield batch["id"].filter(is_match), batch["hub"].filter(is_match)

    edges = star_edges.where(col("id") != col("hub")).select("id", "hub").distinct()
    shingles_by_id = shingle_sets.select("id", "shingles")
    pairs = edges.join(shingles_by_id, "id").join(
        shingles_by_id.toDF("hub", "hub_shingles"), "hub"
    )
    return map_batches(pairs, verify_pairs, "id long, hub long")


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return `unit`, `id` and component (`group`) for members of buckets that may be missing edges.

    Buckets with the same minimum component id are merged into one unit to avoid comparing their
    members more than once.
    """
    members = map_ids_to_components(
        star_edges.withColumn("group", col("id")), "group", components
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("group").alias("unit"),
        F.max("group").alias("last"),
        count("*").alias("size"),
    )
    unresolved_buckets = bucket_stats.where(
        (col("unit") < col("last")) & (col("size") > 2)
    )
    return (
        lookup_join(members, unresolved_buckets, ["bucket"], "inner")
        .select("unit", "id", "group")
        .distinct()
    )


def _find_prunable_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find members of oversized units that have too many unshared shingles to match any other.

    Such units are typically made up of documents that only share a long passage. An upper bound on
    similarity prunes them in linear time and never removes a member that has a match.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_rows(batches):
            yield np.full(row["n_shingles"], row["id"]), _unpack_shingles(
                row["shingles"]
            )

    unit_stats = members.groupBy("unit").agg(
        F.sum("weight").alias("total"), F.min("n_shingles").alias("smallest")
    )
    large_unit_members = lookup_join(
        members, unit_stats.where(col("total") > block_shingles), ["unit"], "inner"
    )
    shingles = map_batches(
        shingle_sets.join(large_unit_members, "id", "left_semi"),
        explode_shingles,
        "id long, shingle long",
    )
    id_ranges = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last")
    )
    unshared_counts = id_ranges.where(col("id") == col("last")).groupBy("id").count()
    max_overlap = col("n_shingles") - col("count")
    can_match = _meets_jaccard_threshold(
        max_overlap, col("n_shingles"), greatest("smallest", max_overlap), threshold
    )
    return (
        large_unit_members.join(unshared_counts, "id")
        .where(~can_match)
        .select("unit", "id")
    )


def _find_tile_edges(rows: list[dict], threshold: Fraction) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over the connected groups in a tile."""
    shingle_sets = [_unpack_shingles(row["shingles"]) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    distinct_shingles, shingle_indices = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    groups = np.array([row["group"] for row in rows])
    is_hub = np.array([row["block"] == row["left"] for row in rows])
    if is_hub.all():
        group_ids, counts = np.unique(groups, return_counts=True)
        is_hub = groups != group_ids[counts.argmax()]
    edges = []
    for hub in np.flatnonzero(is_hub):
        in_other_group = groups != groups[hub]
        if not in_other_group.any():
            break
        in_hub = np.zeros(len(distinct_shingles), bool)
        in_hub[shingle_indices[offsets[hub] : offsets[hub] + sizes[hub]]] = True
        overlap = np.add.reduceat(in_hub[shingle_indices], offsets, dtype=np.int64)
        matched_groups = np.unique(
            groups[
                in_other_group
                & _meets_jaccard_threshold(overlap, sizes, sizes[hub], threshold)
            ]
        )
        edges += [(groups[hub], group) for group in matched_groups]
        groups[np.isin(groups, matched_groups)] = groups[hub]
    return edges


def _find_cross_component_edges(
    unresolved_members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that the initial hub comparisons missed."""

    def compare_tile(rows: Iterator[dict]) -> Iterator[tuple]:
        if edges := _find_tile_edges(list(rows), threshold):
            yield tuple(zip(*edges))

    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members = materialize(
        unresolved_members.join(shingle_sets.select("id", "n_shingles", weight), "id")
    ).rows
    candidates = members.join(
        _find_prunable_members(members, shingle_sets, threshold, block_shingles),
        ["unit", "id"],
        "left_anti",
    )
    tiled_members = assign_tiles(materialize(candidates).rows, block_shingles).join(
        shingle_sets.select("id", "shingles"), "id"
    )
    return map_groups(
        tiled_members, TILE_KEY_COLUMNS, compare_tile, "group long, other long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 48,
    rows_per_band: int = 7,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Two documents are connected if their shingle sets (see `hash_shingles`) have a Jaccard
    similarity of at least `threshold`. `component_id` is the smallest id in the connected
    component, and only that document is marked as `kept`.

    LSH misses a pair with similarity s with probability (1 - s ** rows_per_band) ** bands. With the
    defaults, this is about 1 in 80,000 at 0.8 and 1 in 100 million at 0.85. `block_shingles` limits
    the comparison work per task and does not affect the result.

    Null texts and texts with no words never match. Rows with a null id are dropped. Rows with the
    same id are treated as one document, using their largest shingle set. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    sketches = materialize(
        _compute_sketches(texts, shingle_words, MinHasher(bands, rows_per_band))
    ).rows
    by_fingerprint = sketches.where(col("n_shingles") > 0).groupBy("fingerprint")
    representatives = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("id"), first("buckets").alias("buckets")
        )
    ).rows
    representative_ids = representatives.select("fingerprint", "id")

    star_edges = materialize(_build_star_edges(representatives)).rows
    shingle_sets = materialize(
        _compute_shingle_sets(
            texts, representative_ids.join(star_edges, "id", "left_semi"), shingle_words
        )
    ).rows
    initial_components = find_connected_components(
        _verify_star_edges(star_edges, shingle_sets, exact_threshold)
    )
    merged_components = find_connected_components(
        _find_cross_component_edges(
            _find_unresolved_members(star_edges, initial_components),
            shingle_sets,
            exact_threshold,
            block_shingles,
        )
    )

    members = sketches.join(representative_ids, "fingerprint", "left").select(
        "doc_id", "n_shingles", coalesce("id", "doc_id").alias("component_id")
    )
    clustered = map_ids_to_components(
        map_ids_to_components(members, "component_id", initial_components),
        "component_id",
        merged_components,
    )
    return clustered.withColumn("kept", col("doc_id") == col("component_id"))
