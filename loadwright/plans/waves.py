"""Topologically sort tables into load waves, so that each table loads after its sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    lower,
    struct,
    when,
)

from loadwright.frames import MaterializedFrame
from loadwright.plans.manifests import (
    APPEND_MODE,
    FULL,
    SOURCE_NAMES,
    TARGET_NAMES,
    entries,
    qualified_table_name,
)
from loadwright.scratch import materialize

# Cap distances, which double on each iteration around a cycle. Valid waves stay far below this.
_MAX_DISTANCE = 2**31 - 1


def get_table_dependencies(manifests_df: DataFrame, environment: str) -> DataFrame:
    """Return the distinct, lowercased (`source`, `table_name`) pairs of full and append entries."""
    return (
        entries(manifests_df, environment)
        .where(col("load_type").isin(FULL, APPEND_MODE))
        .select(
            lower(qualified_table_name(SOURCE_NAMES)).alias("source"),
            lower(qualified_table_name(TARGET_NAMES)).alias("table_name"),
        )
        .dropna()
        .distinct()
    )


def _aggregate_bounds_by_table(bounds_df: DataFrame) -> DataFrame:
    """Return each table's provisional wave, pending dependency count and one pending dependency."""
    is_pending = col("source").isNotNull()
    return bounds_df.groupBy("table_name").agg(
        F.max(when(~is_pending, col("distance"))).alias("wave"),
        count_if(is_pending).alias("n_waiting"),
        F.max("source").alias("next_source"),
        F.max(when(is_pending, col("distance"))).alias("next_distance"),
    )


def _make_bound(source: Column, distance: Column) -> Column:
    return struct(source.cast("string").alias("source"), distance.alias("to"))


def _compress_paths(bounds_df: DataFrame) -> MaterializedFrame:
    """Replace each dependency with its source's bounds if at most one of those is still pending."""
    compressible_df = (
        _aggregate_bounds_by_table(bounds_df)
        .where(col("n_waiting") <= 1)
        .withColumnRenamed("table_name", "source")
    )
    pending_df = bounds_df.where(col("source").isNotNull()).join(
        compressible_df, "source", "left"
    )
    distance = col("distance")
    n_pending = col("n_waiting")
    replacements = array(
        _make_bound(lit(None), distance + col("wave")),
        _make_bound(col("next_source"), distance + col("next_distance")),
        _make_bound(col("source"), when(n_pending.isNull(), distance)),
    )
    replaced_df = pending_df.select(
        "table_name", (n_pending == 0).alias("met"), inline(replacements)
    )
    resolved_df = bounds_df.where(col("source").isNull()).select(
        "table_name", lit(False), "source", "distance"
    )
    merged_df = (
        replaced_df.dropna(subset=["to"])
        .union(resolved_df)
        .groupBy("table_name", "source")
        .agg(
            least(F.max("to"), lit(_MAX_DISTANCE)).alias("distance"),
            F.max("met").alias("met"),
        )
    )
    return materialize(merged_df, met=count_if("met"), waiting=count("source"))


def compute_load_waves(edges_df: DataFrame) -> DataFrame:
    """Compute each table's load wave: 0 if it has no sources, else its highest source wave plus 1.

    The result has `table_name`, `n_sources`, `wave` and `blocked`. A table in a cycle, or
    downstream of one, is blocked and has a null wave.

    The state is a set of lower bounds, "this table loads at least `distance` waves after `source`",
    where a null source represents wave 0. Each iteration resolves dependencies on tables whose wave
    is final and applies pointer jumping to tables with one pending dependency, so a chain of n
    tables takes about log2(n) iterations. Once an iteration resolves nothing, any table that still
    has pending dependencies is blocked.
    """
    vertices = explode(array("source", "table_name")).alias("table_name")
    base_bounds_df = edges_df.select(
        vertices, lit(None).alias("source"), lit(0).alias("distance")
    )
    edge_bounds_df = edges_df.select(
        "table_name", "source", lit(1).cast("bigint").alias("distance")
    )
    initial_bounds_df = materialize(
        edge_bounds_df.union(base_bounds_df.distinct())
    ).rows

    state = _compress_paths(initial_bounds_df)
    while state.metrics["met"] and state.metrics["waiting"]:
        state = _compress_paths(state.rows)

    source_counts_df = initial_bounds_df.groupBy("table_name").agg(
        count("source").alias("n_sources")
    )
    is_blocked = col("n_waiting") > 0
    return source_counts_df.join(
        _aggregate_bounds_by_table(state.rows), "table_name"
    ).select(
        "table_name",
        "n_sources",
        when(~is_blocked, col("wave").cast("int")).alias("wave"),
        is_blocked.alias("blocked"),
    )
