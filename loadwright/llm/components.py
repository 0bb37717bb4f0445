"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root `id` with its `component`, the smallest id reachable from it.

    `pairs` is an edge list with two id columns. Iterations alternate the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond", until only stars
    remain. The iteration count is logarithmic in component size. Each iteration is materialized,
    and all steps are aggregations or joins that Spark can split, so node degree is not limited.
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    while True:
        edges = materialize(edges.where(high != low).distinct()).rows
        symmetric_edges = edges.union(edges.select(low, high)).toDF("node", "other")
        degrees = symmetric_edges.groupBy("node").agg(
            least("node", F.min("other")).alias("lowest"), count("*").alias("degree")
        )
        n_internal_nodes = count_if((lowest < col("node")) & (col("degree") > 1))
        nodes = materialize(degrees, inner=n_internal_nodes)
        if not nodes.metrics["inner"]:
            return edges.toDF("id", "component")
        large_star = edges.join(nodes.rows, low == col("node")).select(
            high, lowest.alias("low")
        )
        min_neighbours = large_star.groupBy(high).agg(F.min(low).alias("lowest"))
        small_star = lookup_join(large_star, min_neighbours, ["high"], "inner").select(
            low, lowest
        )
        edges = small_star.union(min_neighbours).toDF("high", "low")


def map_ids_to_components(
    df: DataFrame, id_col: str, components: DataFrame
) -> DataFrame:
    """Replace each id in `id_col` with its component id, leaving unmatched ids unchanged."""
    joined = df.join(
        components.toDF("_id", "_component"), col(id_col) == col("_id"), "left"
    )
    return joined.withColumn(id_col, coalesce("_component", id_col)).drop(
        "_id", "_component"
    )
