"""Check whether expected feed files have arrived."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from loadwright.functions.text import null_to_empty
from loadwright.functions.times import whole_seconds_between
from loadwright.operators.joins import lookup_join
from loadwright.operators.prefixes import KEY_COLUMNS, match_prefixes

# Shown to recipients when none of a feed's files are present.
NO_DATA_NOTE = (
    "Note: No data is available for todays feed, "
    "if you feel this is in error please contact us...... "
)


def prepend_no_data_note(no_data: Column, text: Column) -> Column:
    """Prepend the no-data note to `text` where `no_data` is true."""
    return when(no_data, concat(lit(NO_DATA_NOTE), null_to_empty(text))).otherwise(text)


def explode_expected_keys(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each distinct request into one row per object key, keeping `extra_columns`.

    A request without keys produces one row with null `key_no` and `object_key`.
    """
    request_columns = ("request_id", "bucket_name", *extra_columns)
    return (
        requests.select(*request_columns, "object_keys")
        .distinct()
        .select(
            *request_columns,
            posexplode_outer("object_keys").alias("key_no", "object_key"),
        )
        .withColumn("key_no", col("key_no") + 1)
    )


def lookup_objects(expected_keys: DataFrame, objects: DataFrame) -> DataFrame:
    """Look up each `object_key` in the listing and add its match statistics.

    `n_matches` and `matched_bytes` cover the objects whose path starts with the key.
    `exact_time` is the modification time of the exact match, if any.
    """
    matches = match_prefixes(expected_keys.select(*KEY_COLUMNS), objects)
    return lookup_join(expected_keys, matches, KEY_COLUMNS).fillna(
        0, ["n_matches", "matched_bytes"]
    )


def check_key_presence(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Report the prefix matches for each requested key and whether it has an exact match."""
    expected_keys = explode_expected_keys(requests, "feed").dropna(subset=["key_no"])
    return lookup_objects(expected_keys, objects).select(
        "request_id",
        "key_no",
        "feed",
        "object_key",
        "n_matches",
        "matched_bytes",
        col("exact_time").isNotNull().alias("exact_present"),
    )


def build_daily_summary(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the distinct expected and present files per feed and due date, and add a message.

    The message is the body text of the day's latest request, prefixed with the no-data note if no
    files arrived.
    """
    group_keys = ("feed", "due_date")
    dated_requests = requests.withColumn("due_date", col("due_at").cast("date"))
    request_summary = dated_requests.groupBy(*group_keys).agg(
        count_distinct("request_id").alias("n_requests"),
        F.max(struct("due_at", "request_id", "body_text"))["body_text"].alias("text"),
    )
    expected_keys = (
        dated_requests.select(
            *group_keys, "bucket_name", explode("object_keys").alias("object_key")
        )
        .dropna(subset=["object_key"])
        .distinct()
    )
    is_present = col("n_matches") > 0
    file_counts = (
        lookup_objects(expected_keys, objects)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_expected"), count_if(is_present).alias("n_present"))
    )
    no_data = col("n_present") == 0
    return (
        request_summary.join(file_counts, list(group_keys), "left")
        .fillna(0, ["n_expected", "n_present"])
        .select(
            *group_keys,
            "n_requests",
            "n_expected",
            "n_present",
            no_data.alias("no_data"),
            prepend_no_data_note(no_data, null_to_empty(col("text"))).alias("message"),
        )
    )


def summarize_timeliness(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Count each feed's expected files that were on time, late, prefix-only matches or absent."""
    requests_with_distinct_keys = requests.withColumn(
        "object_keys", array_distinct("object_keys")
    )
    expected_keys = lookup_objects(
        explode_expected_keys(requests_with_distinct_keys, "feed", "due_at"), objects
    )
    is_expected = col("object_key").isNotNull()
    has_match = col("n_matches") > 0
    arrived_at = col("exact_time")
    due_at = col("due_at")
    delay = when(arrived_at > due_at, whole_seconds_between(due_at, arrived_at))
    return expected_keys.groupBy("feed").agg(
        count_if(is_expected).alias("n_expected"),
        count_if(arrived_at <= due_at).alias("n_on_time"),
        count_if(arrived_at > due_at).alias("n_late"),
        count_if(arrived_at.isNull() & has_match).alias("n_prefix_only"),
        count_if(is_expected & ~has_match).alias("n_absent"),
        F.max(delay).alias("max_delay_seconds"),
    )
