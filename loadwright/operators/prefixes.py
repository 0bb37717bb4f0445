"""Prefix matching of expected keys against an object listing, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    endswith,
    explode,
    length,
    lit,
    when,
)

from loadwright.frames import union_all
from loadwright.operators.running import Ordered, sum_before

KEY_COLUMNS = ("bucket_name", "object_key")

# This byte never occurs in UTF-8, so a key followed by it sorts after every path with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def match_prefixes(keys: DataFrame, objects: DataFrame) -> DataFrame:
    """For each distinct key, count the objects in its bucket whose path starts with it.

    `keys` has `bucket_name` and `object_key`; rows with a null in either are dropped. `objects`
    has `bucket_name`, `path`, `length` and `modification_time`; duplicate objects count once.
    The result adds `n_matches`, `matched_bytes` and `exact_time`, the modification time of the
    object whose path equals the key, if there is one.

    Paths that share a prefix are contiguous in byte order. Each key gets a marker at the lower and
    upper bound of that range, and its result is the difference between the running totals at the
    two markers. The cost is one sort regardless of the number of matches, even for an empty key.
    """
    key = col("object_key")
    lower_bound = key.cast("binary")
    bounds = array(lower_bound, concat(lower_bound, lit(_UPPER_BOUND_SENTINEL)))
    markers_df = keys.dropna(subset=list(KEY_COLUMNS)).select(
        *KEY_COLUMNS, explode(bounds).alias("place")
    )
    listing_df = objects.select(
        "bucket_name",
        col("path").cast("binary").alias("place"),
        "length",
        "modification_time",
    )
    combined_df = (
        union_all(markers_df, listing_df)
        .groupBy("bucket_name", "place")
        .agg(
            (count(key) > 0).alias("is_marker"),
            F.max("length").alias("length"),
            F.max("modification_time").alias("modification_time"),
        )
    )
    running_totals = Ordered.of_large_groups(
        combined_df, ["bucket_name"], ["place"]
    ).running(
        objects_before=sum_before(col("length").isNotNull().cast("bigint")),
        bytes_before=sum_before(col("length")),
    )

    sort_key = col("place")
    is_upper_bound = endswith(sort_key, lit(_UPPER_BOUND_SENTINEL))
    key_bytes = when(
        is_upper_bound, sort_key.substr(lit(1), length(sort_key) - 1)
    ).otherwise(sort_key)
    sign = when(is_upper_bound, 1).otherwise(-1)
    return (
        running_totals.rows.where("is_marker")
        .groupBy("bucket_name", key_bytes.cast("string").alias("object_key"))
        .agg(
            F.sum(sign * col("objects_before")).alias("n_matches"),
            F.sum(sign * col("bytes_before")).alias("matched_bytes"),
            F.max("modification_time").alias("exact_time"),
        )
    )
