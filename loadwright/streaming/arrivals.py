"""Match a stream of file arrivals against a stream of feed requests."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from loadwright.frames import union_with_label, union_all
from loadwright.operators.joins import lookup_join
from loadwright.operators.prefixes import KEY_COLUMNS
from loadwright.streaming.batches import Checkpoint
from loadwright.targets.layout import Layout
from loadwright.targets.table import Table
from loadwright.targets.versions import Step

TOLERANCE = timedelta(hours=24)


def _union_events(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Union both streams into one event per requested key and per object (null `request_id`)."""
    request_events = requests.select(
        "bucket_name",
        explode("object_keys").alias("object_key"),
        "request_id",
        "feed",
        "due_at",
    )
    object_events = objects.select(
        "bucket_name",
        col("path").alias("object_key"),
        col("modification_time").alias("arrived_at"),
        "length",
    )
    event_date = coalesce("due_at", "arrived_at").cast("date")
    return (
        union_all(request_events, object_events)
        .dropna(subset=list(KEY_COLUMNS))
        .withColumn("day", event_date)
    )


def _filter_state_by_window(
    batch: DataFrame, seen: Table, tolerance: timedelta
) -> DataFrame:
    """Read the daily partitions of `seen` that could hold matches or duplicates for `batch`."""
    tolerance_days = math.ceil(tolerance / timedelta(days=1))
    window_dates = sequence(
        date_sub("day", tolerance_days), date_add("day", tolerance_days)
    )
    candidates = seen.find(batch.select(explode(window_dates).alias("day")))
    return seen.read(candidates.base, candidates.parts)


def _merge_with_history(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate `batch` and past events for the same keys, flagging unseen ones as `is_new`."""
    past_events = lookup_join(
        seen, batch.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    )
    return (
        union_with_label("is_new", {False: past_events, True: batch})
        .groupBy(*batch.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )


def _find_new_matches(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Join requests to objects within `tolerance`, keeping pairs where either side is new."""
    is_request = col("request_id").isNotNull()
    arrived_at = col("arrived_at")
    due_at = col("due_at")
    requests = events.where(is_request).drop("arrived_at", "length")
    files = events.where(~is_request).select(
        *KEY_COLUMNS, arrived_at, "length", col("is_new").alias("is_new_file")
    )
    return (
        lookup_join(requests, files, KEY_COLUMNS, "inner")
        .where(col("is_new") | col("is_new_file"))
        .where(F.abs(arrived_at - due_at) <= lit(tolerance))
        .select("request_id", "object_key", "feed", due_at, arrived_at, "length")
        .withColumn("is_late", arrived_at > due_at)
    )


def start_arrivals(
    requests: DataFrame,
    objects: DataFrame,
    matches: Table,
    seen: Table,
    checkpoint: Checkpoint,
    tolerance: timedelta = TOLERANCE,
) -> StreamingQuery:
    """Start a query that appends to `matches` once a request and its object have both arrived.

    The object must have been modified within `tolerance` of the request's due time. Either side
    may arrive first or be duplicated; `seen` stores both, so each match is emitted exactly once.
    `seen` is partitioned by day, and a batch reads only the days within `tolerance` of its rows.
    """
    events = _union_events(requests, objects)
    seen.create(events.schema, Layout({"day": 1}))
    empty_events = seen.read(parts=[]).withColumn("is_new", lit(False))
    matches.create(_find_new_matches(empty_events, tolerance).schema)

    def process_batch(batch: DataFrame, step: Step) -> None:
        if seen.published(step):
            return
        # Commit `seen` last so that a replayed batch flags the same events as new.
        history = _filter_state_by_window(batch, seen, tolerance)
        with seen.staging.temporary(_merge_with_history(batch, history)) as staged:
            matches.append(_find_new_matches(staged.rows, tolerance), step)
            seen.append(staged.rows.where("is_new").drop("is_new"), step)

    return checkpoint.start(events, process_batch)
