"""Low-cost approximate statistics from mergeable sketches, whose size is independent of the table."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    mode,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, TimestampNTZType

from loadwright.audits.reconcile import union_source_and_target
from loadwright.frames import create_small_df
from loadwright.functions.rows import quoted_col, columns, is_non_null_key
from loadwright.functions.times import (
    seconds_between,
    time_literal,
    whole_seconds_between,
)
from loadwright.scratch import materialize
from loadwright.session import get_task_count

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
HLL_ERROR_MARGIN = 0.04
# Sketches that prune candidate keys have about 0.6% error, so the margin is seven standard errors.
UPPER_BOUND_REGISTERS = 2**15
# Additional sketches are computed in separate scans to bound memory per task.
SKETCHES_PER_SCAN = 200
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 5_000
# A frequent value's count error is at most 3.5 / MAX_TRACKED_VALUES of the row count.
MAX_TRACKED_VALUES = 10_000


def estimate_distinct_keys_by_period(
    source: DataFrame, target: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return row counts and estimated distinct key counts per day, per month and overall.

    If `union_keys` exceeds both sides' counts, each side has keys missing from the other. The
    tables are scanned once; monthly and overall estimates are merged from the daily sketches.
    """
    combined_df = union_source_and_target(source, target, [*keys, date_column]).where(
        is_non_null_key([*keys, date_column])
    )
    key_hash = xxhash64(*columns(keys))
    in_source = col("in_source")
    daily_df = combined_df.groupBy(quoted_col(date_column).alias("day")).agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("target_rows"),
        hll_sketch_agg(when(in_source, key_hash), HLL_LOG_REGISTERS).alias("source"),
        hll_sketch_agg(when(~in_source, key_hash), HLL_LOG_REGISTERS).alias("target"),
    )
    day = col("day").cast("string")
    month = left(day, length(day) - 3)
    periods_df = (
        daily_df.withColumn("period", explode(array(day, month, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            hll_union_agg("source").alias("source"),
            hll_union_agg("target").alias("target"),
        )
    )
    return periods_df.select(
        "period",
        "source_rows",
        "target_rows",
        hll_sketch_estimate("source").alias("source_keys"),
        hll_sketch_estimate("target").alias("target_keys"),
        hll_sketch_estimate(hll_union("source", "target")).alias("union_keys"),
    )


def estimate_delay_quantiles(
    rows: DataFrame, by: str, change_column: str, arrival_column: str
) -> DataFrame:
    """Estimate quantiles of the change-to-arrival delay, in whole seconds, per value of `by`."""
    delay = whole_seconds_between(
        quoted_col(change_column), quoted_col(arrival_column)
    ).alias("delay")
    summary_df = (
        rows.select(quoted_col(by), delay)
        .dropna(subset=["delay"])
        .groupBy(quoted_col(by))
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
    quantiles = col("quantiles")
    return summary_df.select(
        quoted_col(by),
        "n_rows",
        quantiles[0].alias("p50_delay"),
        quantiles[1].alias("p95_delay"),
        quantiles[2].alias("p99_delay"),
        "max_delay",
    )


def find_heavy_hitters(
    rows: DataFrame, column_names: Sequence[str], share: float
) -> DataFrame:
    """Find values, including null, with an estimated frequency of at least `share`, in one scan.

    The columns must have the same type. `est_rows` is a value's estimated count; `table_rows` is
    exact.
    """
    k = lit(int(1 / share) + 1)

    def build_top_k(name: str) -> Column:
        top_k = call_function(
            "approx_top_k", quoted_col(name), k, lit(MAX_TRACKED_VALUES)
        )
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    return (
        rows.agg(
            array(*map(build_top_k, column_names)).alias("all"),
            count("*").alias("table_rows"),
        )
        .select(inline("all"), "table_rows")
        .select(
            "column_name", inline("top").alias("key_value", "est_rows"), "table_rows"
        )
        .where(col("est_rows") >= col("table_rows") * share)
    )


def _estimate_cardinality_bounds(
    hashes: DataFrame, sets: Sequence[tuple[int, ...]]
) -> list[tuple[int, float]]:
    """Return the non-null row count and a cardinality upper bound for each set of hashed columns.

    These HyperLogLog sketches are vectorized per batch, whereas Spark's add one value at a time.
    """
    column_indexes = sorted(set().union(*sets))

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_hashes = np.full((len(sets), UPPER_BOUND_REGISTERS), 2**31, np.uint32)
        non_null_counts = np.zeros(len(sets), np.int64)
        for batch in batches:
            buckets, high_bits, valid_masks = {}, {}, {}
            for index, values in zip(column_indexes, batch.columns):
                bits = values.fill_null(0).to_numpy().view(np.uint64)
                buckets[index] = (bits % UPPER_BOUND_REGISTERS).astype(np.uint16)
                high_bits[index] = (bits >> 33).astype(np.uint32)
                valid_masks[index] = values.is_valid().to_numpy(zero_copy_only=False)
            for set_no, keys in enumerate(sets):
                is_non_null = reduce(np.logical_and, map(valid_masks.get, keys))
                bucket, key_hash = (
                    reduce(np.bitwise_xor, map(arrays.get, keys))
                    for arrays in (buckets, high_bits)
                )
                np.minimum.at(
                    min_hashes[set_no],
                    bucket,
                    np.where(is_non_null, key_hash, np.uint32(2**31)),
                )
                non_null_counts[set_no] += np.count_nonzero(is_non_null)
        ranks = [
            (32 - np.frexp(row)[1]).astype(np.uint8).tobytes() for row in min_hashes
        ]
        yield pa.record_batch(
            {"set_no": range(len(sets)), "complete": non_null_counts, "ranks": ranks}
        )

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        ranks = reduce(
            np.maximum,
            (np.frombuffer(sketch.as_py(), np.uint8) for sketch in sketches["ranks"]),
        )
        cardinality = 0.7213 * len(ranks) ** 2 / np.sum(0.5 ** ranks.astype(float))
        if cardinality <= 2.5 * len(ranks) and not ranks.all():
            cardinality = -len(ranks) * np.log(np.mean(ranks == 0))
        # Add a constant: at low cardinality, a few register collisions would exceed the margin.
        upper_bound = cardinality * (1 + HLL_ERROR_MARGIN) + 3
        non_null_count = sketches["complete"].to_numpy().sum()
        return pa.table(
            {
                "set_no": sketches["set_no"][:1],
                "complete": [non_null_count],
                "most": [upper_bound],
            }
        )

    bounds_df = (
        hashes.select(*[f"h{index}" for index in column_indexes])
        .mapInArrow(build_sketches, "set_no bigint, complete bigint, ranks binary")
        .groupBy("set_no")
        .applyInArrow(merge_sketches, "set_no bigint, complete bigint, most double")
    )
    return [
        (non_null_count, upper_bound)
        for _, non_null_count, upper_bound in sorted(bounds_df.collect())
    ]


def _key_counts(hashes: DataFrame, sets: Sequence[tuple[int, ...]]) -> Sequence[int]:
    """Estimate the number of distinct non-null keys for each set of hashed columns."""
    key_exprs = [" ^ ".join(f"h{index}" for index in keys) for keys in sets]
    count_exprs = [
        f"hll_sketch_estimate(hll_sketch_agg({key}, {HLL_LOG_REGISTERS}))"
        for key in key_exprs
    ]
    return hashes.selectExpr(*count_exprs).collect()[0]


def _measure_in_batches(
    estimator: Callable, hashes: DataFrame, sets: Sequence[tuple[int, ...]]
) -> dict:
    """Apply `estimator` to batches of column sets and return the results keyed by column set."""
    batches = [
        sets[start : start + SKETCHES_PER_SCAN]
        for start in range(0, len(sets), SKETCHES_PER_SCAN)
    ]
    return {
        keys: value
        for batch in batches
        for keys, value in zip(batch, estimator(hashes, batch))
    }


def find_candidate_keys(rows: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Find all minimal column sets that are approximately unique.

    A set qualifies if its ratio of distinct non-null keys to rows is at least `min_share` and no
    subset qualifies. Dirty tables have no exact key, so use `audits.keys.audit_key` to inspect the
    violations. The result has `primary_key` (in manifest format), `est_keys` and `table_rows`.

    The table is scanned once to hash each value. A level-wise search then adds one column at a
    time until no candidates remain. Sets that contain a key or have too many nulls are pruned, and
    sets whose subsets have too few distinct values are extended without being measured. The rest
    get a cheap upper bound over all rows, and are counted only if it reaches the threshold.
    """
    column_names = rows.columns
    hash_columns = [
        when(value.isNotNull(), xxhash64(lit(index), value)).alias(f"h{index}")
        for index, value in enumerate(columns(column_names))
    ]
    hashes = materialize(
        rows.select(*hash_columns).repartition(get_task_count(rows.sparkSession))
    )
    min_distinct = max(min_share * hashes.count, 1)

    # `non_key_bounds` holds a cardinality upper bound for each set below the threshold.
    candidate_keys, non_key_bounds, level = (
        [],
        {},
        [(index,) for index in range(len(column_names))],
    )

    def infer_bound(keys: tuple[int, ...]) -> float:
        splits = zip(combinations(keys, len(keys) - 1), reversed(keys))
        return min(
            (
                non_key_bounds[subset] * non_key_bounds[index,]
                for subset, index in splits
                if subset
            ),
            default=math.inf,
        )

    while level:
        non_key_bounds |= {
            keys: infer_bound(keys)
            for keys in level
            if infer_bound(keys) < min_distinct
        }
        sets_to_measure = [keys for keys in level if keys not in non_key_bounds]
        non_null_counts = {}
        for keys, (non_null_count, upper_bound) in _measure_in_batches(
            _estimate_cardinality_bounds, hashes.rows, sets_to_measure
        ).items():
            if min(non_null_count, upper_bound) >= min_distinct:
                non_null_counts[keys] = non_null_count
            elif non_null_count >= min_distinct:
                non_key_bounds[keys] = upper_bound
        for keys, distinct_count in _measure_in_batches(
            _key_counts, hashes.rows, list(non_null_counts)
        ).items():
            if (estimate := min(distinct_count, non_null_counts[keys])) >= min_distinct:
                candidate_keys.append(
                    (
                        ",".join(column_names[index] for index in keys),
                        estimate,
                        hashes.count,
                    )
                )
            else:
                non_key_bounds[keys] = estimate * (1 + HLL_ERROR_MARGIN)
        supersets = [
            (*keys, index)
            for keys in level
            for index in range(keys[-1] + 1, len(column_names))
        ]
        level = [
            keys
            for keys in supersets
            if non_key_bounds.keys() >= set(combinations(keys, len(keys) - 1))
        ]
    schema = "primary_key string, est_keys bigint, table_rows bigint"
    return create_small_df(rows.sparkSession, candidate_keys, schema)


def estimate_range_boundaries(rows: DataFrame, name: str, n_ranges: int) -> list:
    """Return boundaries that split a column into `n_ranges` partitions of roughly equal size.

    The list is empty if all values are null. Boundaries computed on a target can be passed to
    `Database.read_ranges` to avoid count queries on the source.
    """
    value = numeric_value = quoted_col(name)
    if isinstance(rows.select(value).schema[0].dataType, (DateType, TimestampNTZType)):
        numeric_value = seconds_between(
            time_literal(datetime(1970, 1, 1)), value.cast("timestamp_ntz")
        )
    numeric_value = numeric_value.cast("double")
    probabilities = lit([rank / n_ranges for rank in range(1, n_ranges)]).cast(
        "array<double>"
    )
    quantiles = (
        rows.agg(
            percentile_approx(numeric_value, probabilities, QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    # Look up the original values: the sketch stores doubles, which lose precision on values such
    # as the last microsecond of 2999.
    lookup_df = (
        rows.where(numeric_value.isin(quantiles))
        .groupBy(numeric_value)
        .agg(mode(value, deterministic=True))
    )
    original_values = dict(lookup_df.collect())
    return [original_values[quantile] for quantile in quantiles]


def count_rows_by_range(
    rows: DataFrame, time_column: str, boundaries: Sequence[datetime]
) -> DataFrame:
    """Return exact row counts between ascending `boundaries`. Nulls count in the first range."""
    value = quoted_col(time_column)
    boundary_flags = (
        coalesce(value >= time_literal(boundary), lit(False)).cast("int")
        for boundary in boundaries
    )
    counts_df = rows.groupBy(sum(boundary_flags, lit(1)).alias("range_no")).agg(
        count("*").alias("n_rows")
    )

    bounds = [None, *boundaries, None]
    ranges_df = create_small_df(
        rows.sparkSession,
        [
            (range_no, bounds[range_no - 1], bounds[range_no])
            for range_no in range(1, len(bounds))
        ],
        "range_no int, lower_bound timestamp_ntz, upper_bound timestamp_ntz",
    )
    # The counts are safe to broadcast: there is at most one row per range.
    return ranges_df.join(broadcast(counts_df), "range_no", "left").fillna(
        0, ["n_rows"]
    )
