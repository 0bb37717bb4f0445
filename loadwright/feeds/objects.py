"""Fetch and deduplicate object content."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize

OBJECT_KEY_COLUMNS = ["bucket_name", "path"]


def with_binary_content(listing: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Return objects with binary `content` from the listing's text, or else the stored `payload`.

    Stored objects are excluded by key, so no payload is shuffled as long as few are excluded.
    """
    has_text = col("content").isNotNull()
    keys_to_fetch = listing.where(~has_text).select(*OBJECT_KEY_COLUMNS)
    excluded_keys = materialize(
        lookup_join(
            stored_objects.select(*OBJECT_KEY_COLUMNS),
            keys_to_fetch,
            OBJECT_KEY_COLUMNS,
            "left_anti",
        )
    ).rows
    binary_objects = lookup_join(
        stored_objects, excluded_keys, OBJECT_KEY_COLUMNS, "left_anti"
    )
    text_objects = listing.where(has_text).select(
        *OBJECT_KEY_COLUMNS, col("content").cast("binary")
    )
    return text_objects.union(binary_objects.select(*OBJECT_KEY_COLUMNS, "payload"))


def deduplicate_objects(
    objects: DataFrame, referenced_by: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the listing, returning each object's key columns and `content`.

    Listings contain few duplicates. These are detected by key, so only their content is shuffled.
    If `referenced_by` is given, only the objects it references are deduplicated. A downstream join
    is expected to drop the rest.
    """
    keys = objects.select(*OBJECT_KEY_COLUMNS)
    if referenced_by is not None:
        keys = lookup_join(
            keys,
            referenced_by.select(*OBJECT_KEY_COLUMNS).distinct(),
            OBJECT_KEY_COLUMNS,
            "left_semi",
        )
    key_counts = keys.groupBy(*OBJECT_KEY_COLUMNS).count()
    duplicate_keys = materialize(
        key_counts.where(col("count") > 1).select(*OBJECT_KEY_COLUMNS)
    ).rows
    unique_objects, duplicate_objects = (
        lookup_join(
            objects.select(*OBJECT_KEY_COLUMNS, "content"),
            duplicate_keys,
            OBJECT_KEY_COLUMNS,
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_objects.union(duplicate_objects.distinct())


def join_object_content(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the `content` of the object each row references, dropping unmatched rows."""
    return lookup_join(
        df, deduplicate_objects(objects, df), OBJECT_KEY_COLUMNS, "inner"
    )
