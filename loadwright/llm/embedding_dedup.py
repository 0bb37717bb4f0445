"""Near-duplicate embedding detection using p-stable LSH and exact cosine similarity.

1. Identical vectors are deduplicated to a single representative.
2. For each hash table, unit vectors are projected onto random Gaussian directions and quantized to
   a grid (Datar et al., 2004). Vectors in the same cell share a bucket.
3. Vectors within half the threshold angle of a common centroid form a core group. By the triangle
   inequality all its pairs match, so a large group of near-duplicates only needs to be counted.
4. All other vectors that share a bucket are compared in bounded blocks by matrix multiplication.
   Each block returns counts and a spanning forest, never the full list of pairs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from loadwright.llm.buckets import TILE_KEY_COLUMNS, find_shared_buckets, assign_tiles
from loadwright.llm.components import find_connected_components, map_ids_to_components
from loadwright.llm.tasks import map_batches, map_groups
from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize

# Grid cell width, as a multiple of the maximum distance between matching unit vectors.
_CELL_WIDTHS = 4
_VECTORS_PER_PRODUCT = 1024
_CENTROID_SAMPLE_SIZE = 64


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart collide under one projection."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction


@dataclass(frozen=True)
class Hashing:
    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def for_corpus(cls, n_vectors: int, threshold: float, recall: float) -> "Hashing":
        """Choose enough projections that one vector in ten has a false collision per table, and
        enough tables that a pair exactly at `threshold` collides with probability `recall`.
        """
        distance = math.sqrt(2 - 2 * threshold)
        width = _CELL_WIDTHS * distance
        p_near = _collision_probability(distance, width)
        p_far = _collision_probability(math.sqrt(2), width)
        projections = math.ceil(math.log(10 * max(n_vectors, 1)) / -math.log(p_far))
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(tables, projections, width)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash of each vector's grid cell in each table."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((vectors.shape[1], math.prod(shape)))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        positions = (unit_vectors @ directions).reshape(
            -1, *shape
        ) / self.width + rng.random(shape)
        factors = rng.integers(0, 1 << 63, shape)
        salts = rng.integers(0, 1 << 63, shape[0])
        return (np.floor(positions).astype(np.int64) * factors).sum(axis=2) + salts


def _pack_vector(values: pa.ListScalar) -> bytes | None:
    """Serialize a vector as doubles, or return None if it is null, empty, zero or non-finite.

    Values are scaled by a power of two, which preserves cosine similarity and prevents overflow
    when they are squared.
    """
    vector = (
        values.values.to_numpy(zero_copy_only=False) if values.is_valid else np.empty(0)
    )
    max_abs = np.abs(vector).max(initial=0)
    return (
        np.ldexp(vector, -math.frexp(max_abs)[1]).tobytes()
        if 0 < max_abs < math.inf
        else None
    )


def _unpack_vectors(vectors: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _cosine_similarities(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    left_matrix = _unpack_vectors(left)
    right_matrix = _unpack_vectors(right)
    norms = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    return left_matrix @ right_matrix.T / norms


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per `vec_id` with its packed `vector` and that vector's SHA-256 `digest`."""
    pack = arrow_udf(
        lambda values: pa.array(map(_pack_vector, values), pa.binary()), "binary"
    )
    packed = embeddings.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        pack(col("embedding").cast("array<double>")).alias("vector"),
    )
    deduplicated = packed.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("digest", unhex(sha2("vector", 256)))


def _assign_lsh_buckets(distinct: DataFrame, lsh: Hashing) -> DataFrame:
    """Return one (`id`, `bucket`) row per vector and hash table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), batch["vector"].to_pylist()
            sizes = np.fromiter(map(len, vectors), np.int64)
            for size in np.unique(sizes):
                indices = np.flatnonzero(sizes == size)
                for chunk in np.array_split(
                    indices, 1 + len(indices) // _VECTORS_PER_PRODUCT
                ):
                    buckets = lsh.buckets(
                        _unpack_vectors([vectors[index] for index in chunk])
                    )
                    yield np.repeat(ids[chunk], lsh.tables), buckets.ravel()

    return map_batches(
        distinct.select("id", "vector"), hash_batches, "id long, bucket long"
    )


def _build_neighbourhoods(distinct: DataFrame, lsh: Hashing) -> DataFrame:
    """Return the vectors that share a bucket, each with its `anchor` and comparison `units`.

    A vector's anchor is the smallest id that is frequently the minimum of its buckets. Buckets
    whose minimum ids have the same anchor are merged into a unit, so a dense cluster is compared
    roughly once instead of once per table.
    """
    collisions = (
        find_shared_buckets(_assign_lsh_buckets(distinct, lsh))
        .groupBy("id", "lowest")
        .count()
    )
    is_frequent = 4 * col("count") >= F.max("count").over(Window.partitionBy("id"))
    grouped = collisions.withColumn(
        "frequent", when(is_frequent, col("lowest"))
    ).groupBy("id")
    anchors = materialize(
        grouped.agg(
            collect_set("lowest").alias("lowest"), F.min("frequent").alias("anchor")
        )
    ).rows
    return (
        anchors.withColumn("lowest", explode("lowest"))
        .join(anchors.select("id", "anchor").toDF("lowest", "unit"), "lowest")
        .groupBy("id", "anchor")
        .agg(collect_set("unit").alias("units"))
        .join(distinct.drop("digest"), "id")
    )


def _assign_core_groups(candidates: DataFrame, threshold: float) -> DataFrame:
    """Add `group`: the representative id of a vector's core group, or its own id if it has none.

    The result is correct for any centroid. Averaging a sample of vectors that share an anchor
    produces a large core group.
    """
    # The margin prevents rounding errors from putting a below-threshold pair in one core group.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def compute_centroid(rows: Iterator[dict]) -> Iterator[tuple]:
        anchors, ids, vectors = zip(
            *[(row["anchor"], row["id"], row["vector"]) for row in rows]
        )
        matrix = _unpack_vectors(vectors)
        centroid = (
            (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
            .sum(axis=0)
            .tobytes()
        )
        cosines = _cosine_similarities(vectors, [centroid]).ravel()
        if cosines.max() >= min_cosine:
            yield anchors[:1], [ids[cosines.argmax()]], [centroid]

    @arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = zip(vectors.to_pylist(), centroids.to_pylist())
        mask = (
            centroid and _cosine_similarities([vec], [centroid]).item() >= min_cosine
            for vec, centroid in pairs
        )
        return pa.array(mask, pa.bool_())

    strides = candidates.groupBy("anchor").agg(
        ceil(count("*") / _CENTROID_SAMPLE_SIZE).alias("n")
    )
    joined = lookup_join(
        candidates.select("anchor", "id", "vector"), strides, ["anchor"], "inner"
    )
    sample = joined.where(pmod(xxhash64("id"), "n") == 0)
    schema = "anchor long, member long, centre binary"
    centroids = materialize(
        map_groups(sample, ["anchor"], compute_centroid, schema, order=["id"])
    ).rows
    group = when(is_near_centroid("vector", "centre"), col("member")).otherwise(
        col("id")
    )
    return candidates.join(centroids, "anchor", "left").select(
        "id", "vector", "copies", "units", group.alias("group")
    )


def _already_compared_mask(
    left: list[dict], right: list[dict], unit: int
) -> np.ndarray:
    """Return a mask of pairs that also share a lower-numbered unit and are counted there."""
    unit_sets = [
        {other for row in side for other in row["units"]} for side in (left, right)
    ]
    lower_units = [other for other in unit_sets[0] & unit_sets[1] if other < unit]
    unit_index = {other: index for index, other in enumerate(lower_units)}

    def build_membership_matrix(side: list[dict]) -> np.ndarray:
        matrix = np.zeros((len(side), len(unit_index)), np.float32)
        for index, row in enumerate(side):
            matrix[
                index,
                [unit_index[other] for other in row["units"] if other in unit_index],
            ] = 1
        return matrix

    return build_membership_matrix(left) @ build_membership_matrix(right).T > 0


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _compare(rows: list[dict], threshold: float) -> Iterator[tuple]:
    """Yield the ids, new link counts and component roots of the vectors that match in a tile."""
    side_indices = [
        np.flatnonzero([row["block"] == row[side] for row in rows])
        for side in ("left", "right")
    ]
    left, right = ([rows[index] for index in side] for side in side_indices)
    if not (left and right):
        return
    ids, groups, copies = np.array(
        [(row["id"], row["group"], row["copies"]) for row in rows]
    ).T
    matches = (
        _cosine_similarities(
            *([row["vector"] for row in side] for side in (left, right))
        )
        >= threshold
    )
    matches &= groups[side_indices[0], None] != groups[side_indices[1]]
    if rows[0]["left"] == rows[0]["right"]:
        matches = np.triu(matches)
    if not matches.any():
        return
    pairs = np.nonzero(matches & ~_already_compared_mask(left, right, rows[0]["unit"]))
    src = side_indices[0][pairs[0]]
    dst = side_indices[1][pairs[1]]
    counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    counts += np.bincount(dst, copies[src], len(ids)).astype(np.int64)
    yield ids[counts > 0], counts[counts > 0], ids[
        _find_component_roots(len(ids), src, dst)
    ][counts > 0]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `n_links`, `component_id` and `kept` per `vec_id`.

    Vectors are linked if the double-precision cosine similarity of their `embedding` values is at
    least `threshold`. There are no false positives. A pair exactly at the threshold is found with
    probability `recall` at any corpus size, and closer pairs with much higher probability.
    `component_id` is the smallest id in a vector's connected component, and that vector is kept.
    `block_vectors` does not affect the result.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Nor
    are vectors of different dimensions. Rows with a null id are dropped. Rows that share an id are
    deduplicated deterministically, preferring a valid vector. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vectors = materialize(_prepare_vectors(embeddings)).rows
    by_vector = vectors.where(col("vector").isNotNull()).groupBy("digest", "vector")
    distinct = materialize(
        by_vector.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    lsh = Hashing.for_corpus(distinct.count, threshold, recall)
    neighbours = materialize(_build_neighbourhoods(distinct.rows, lsh)).rows
    candidates = materialize(_assign_core_groups(neighbours, threshold)).rows

    members = candidates.select(
        explode("units").alias("unit"), "id", "group", lit(1).alias("weight")
    )
    tiled = assign_tiles(members, block_vectors).join(candidates.drop("group"), "id")
    schema = "id long, n_links long, root long"
    compared = map_groups(
        tiled, TILE_KEY_COLUMNS, lambda rows: _compare(list(rows), threshold), schema
    )
    matches = materialize(compared).rows

    core_sizes = candidates.groupBy("group").agg(F.sum("copies").alias("core"))
    core_degrees = lookup_join(candidates, core_sizes, ["group"]).select(
        "id", col("core") - col("copies")
    )
    degrees = (
        matches.drop("root")
        .union(core_degrees)
        .groupBy("id")
        .agg(F.sum("n_links").alias("others"))
    )
    link_counts = distinct.rows.join(degrees, "id", "left").select(
        "digest",
        (col("copies") - 1 + coalesce("others", lit(0))).alias("n_links"),
        col("id").alias("component_id"),
    )
    edges = matches.select("id", "root").union(candidates.select("id", "group"))
    clusters = materialize(
        map_ids_to_components(
            link_counts, "component_id", find_connected_components(edges)
        )
    ).rows
    component_id = coalesce("component_id", "vec_id")
    return vectors.join(clusters, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )
