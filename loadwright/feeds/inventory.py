"""Report object store usage by folder, including objects that no feed references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    split,
    substring_index,
    transform,
    when,
)

from loadwright.frames import union_all


def compute_folder_usage(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute total and unclaimed object counts and bytes under each folder of each bucket.

    An object is claimed if a request references its exact path. The root folder is the empty
    string, other folders end in '/', and folder markers are excluded. Objects are aggregated by
    their parent folder first, and those totals are then rolled up to its ancestors.
    """
    path = col("path")
    listing = objects.select("bucket_name", path, "length", "modification_time")
    requested_paths = requests.select(
        "bucket_name",
        explode("object_keys").alias("path"),
        lit(True).alias("is_claimed"),
    )
    files = (
        union_all(listing, requested_paths)
        .where(~path.endswith("/"))
        .groupBy("bucket_name", "path")
        .agg(
            F.max("length").alias("length"),
            F.max("modification_time").alias("modification_time"),
            (count("is_claimed") == 0).alias("is_unclaimed"),
        )
        .dropna(subset=["length"])
    )
    parent_folder = left(path, length(path) - length(substring_index(path, "/", -1)))
    folder_totals = files.groupBy("bucket_name", parent_folder.alias("folder")).agg(
        count("*").alias("n_objects"),
        F.sum("length").alias("total_bytes"),
        count_if("is_unclaimed").alias("n_unclaimed"),
        F.sum(when(col("is_unclaimed"), col("length")).otherwise(0)).alias(
            "unclaimed_bytes"
        ),
        F.max("modification_time").alias("newest"),
    )

    segments = split("folder", "/")
    folder_prefixes = transform(
        segments,
        lambda _, depth: array_join(array_append(F.slice(segments, 1, depth), ""), "/"),
    )
    sum_columns = ("n_objects", "total_bytes", "n_unclaimed", "unclaimed_bytes")
    return (
        folder_totals.withColumn("folder", explode(folder_prefixes))
        .groupBy("bucket_name", "folder")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("newest").alias("newest")
        )
    )
