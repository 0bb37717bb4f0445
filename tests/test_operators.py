"""Tests comparing operators with brute-force results, using groups that span many partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from loadwright.functions import times
from loadwright.operators.bags import multiset_difference
from loadwright.operators.increments import (
    filter_changed_since,
    lookback_start,
    start_point,
)
from loadwright.operators.intervals import max_over_covering_intervals
from loadwright.operators.prefixes import match_prefixes
from loadwright.operators.running import (
    Ordered,
    max_after,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from loadwright.plans.waves import compute_load_waves
from tests.support import to_multiset, configured

pytestmark = pytest.mark.usefixtures("spread_out")

ONE_MICROSECOND = timedelta(microseconds=1)


def test_running_aggregates_span_range_partitions(spark, frame):
    random_choice = random.Random(1).choice
    groups = ["hot"] * 6 + [None, "a", "b"]
    rows = [
        (random_choice(groups), n, random_choice([None] * 3 + [1, -2, n]))
        for n in range(150)
    ]
    rows += [("small", n, n) for n in range(3)]
    value_col = col("v")
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        ordered = Ordered.of(frame("g string, n int, v int", *rows), ["g"], ["n"])
        result = ordered.running(
            a=sum_before(value_col),
            b=sum_after(value_col),
            c=max_before(value_col),
            d=max_after(value_col),
            e=min_after(value_col),
        )
        max_range_rows = (
            ordered.ranged.groupBy("_range").count().agg(F.max("count")).first()[0]
        )
        actual = to_multiset(result.rows)

    expected = []
    for group, n, v in rows:
        preceding = [x for g, m, x in rows if g == group and m < n and x is not None]
        following = [x for g, m, x in rows if g == group and m > n and x is not None]
        extremes = (
            max(preceding, default=None),
            max(following, default=None),
            min(following, default=None),
        )
        expected.append((group, n, v, sum(preceding), sum(following), *extremes))
    assert actual == to_multiset(expected)
    assert ordered.n_ranges == 12 and max_range_rows < 25


def test_prefix_join_matches_brute_force(frame):
    rng = random.Random(2)

    def make_random_string(max_length):
        return "".join(rng.choices("a/%\x00é￿\U0010ffff", k=rng.randint(0, max_length)))

    modified_at = datetime(2024, 1, 1)
    object_sizes = {
        (rng.choice("xy"), make_random_string(4)): rng.randrange(100)
        for _ in range(150)
    }
    keys = [
        (rng.choice(["x", "y", "z", None]), make_random_string(3)) for _ in range(120)
    ] + [("x", None)]
    listing = [
        (*location, length, modified_at) for location, length in object_sizes.items()
    ] * 2
    schema = (
        "bucket_name string, path string, length long, modification_time timestamp_ntz"
    )
    result_df = match_prefixes(
        frame("bucket_name string, object_key string", *keys), frame(schema, *listing)
    )

    expected = []
    for bucket, key in {pair for pair in keys if None not in pair}:
        lengths = [
            n
            for (b, path), n in object_sizes.items()
            if b == bucket and path.startswith(key)
        ]
        exact_match_mtime = modified_at if (bucket, key) in object_sizes else None
        expected.append((bucket, key, len(lengths), sum(lengths), exact_match_mtime))
    assert to_multiset(result_df) == to_multiset(expected)


def test_max_over_covering_intervals_matches_brute_force(frame):
    rng = random.Random(3)
    timestamps = [datetime(2024, 1, 1) + n * ONE_MICROSECOND for n in range(40)] + [
        datetime.min,
        datetime.max,
    ]
    intervals = [(rng.choice(timestamps), rng.choice(timestamps), n) for n in range(30)]
    intervals += [(timestamps[30], None, -1), (timestamps[3], timestamps[3], 99)]
    result_df = max_over_covering_intervals(
        frame("at timestamp_ntz", *[(ts,) for ts in timestamps * 2]),
        "at",
        frame("start timestamp_ntz, end timestamp_ntz, n int", *intervals),
        "start",
        "end",
        col("n"),
    )
    values_by_timestamp = {
        ts: [n for start, end, n in intervals if start <= ts <= (end or ts)]
        for ts in timestamps
    }
    expected = {
        ts.isoformat(" "): max(values)
        for ts, values in values_by_timestamp.items()
        if values
    }
    actual_rows = result_df.select(col("at").cast("string"), "covering").collect()
    assert {
        datetime.fromisoformat(ts).isoformat(" "): n for ts, n in actual_rows
    } == expected


def test_multiset_difference_distributes_skewed_rows_across_tasks(frame):
    left_rows = [(None,)] * 205 + [(1,)] * 12 + [(2,)] * 3
    right_rows = [(None,)] * 2 + [(1,)] * 2 + [(2,)] * 4
    result_df = multiset_difference(
        frame("v int", *left_rows), frame("v int", *right_rows), copies_per_task=10
    )
    assert to_multiset(result_df) == Counter(left_rows) - Counter(right_rows)
    assert (
        result_df.where("v IS NULL").select(spark_partition_id()).distinct().count() > 1
    )


def test_load_waves_resolve_long_dependency_chain_in_few_spark_jobs(spark, frame):
    edges = [(f"t{n}", f"t{n + 1}") for n in range(500)] + [
        ("t10", "t400"),
        ("t500", "ring"),
    ]
    edges += [("ring", "back"), ("back", "ring"), ("back", "after"), ("self", "self")]
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    first_job_id = scheduler.nextJobId()
    waves_df = compute_load_waves(frame("source string, table_name string", *edges))
    rows_by_table = {row.table_name: row for row in waves_df.collect()}
    assert scheduler.nextJobId() - first_job_id < 120
    assert [rows_by_table[f"t{n}"].wave for n in range(501)] == list(range(501))
    blocked_tables = {name for name, row in rows_by_table.items() if row.blocked}
    assert blocked_tables == {"ring", "back", "after", "self"}
    assert (rows_by_table["t400"].n_sources, rows_by_table["self"].n_sources) == (2, 1)
    assert rows_by_table["after"].wave is None


def test_lookback_crosses_month_boundary_and_zero_disables_it():
    now = datetime(2024, 3, 2, 6)
    watermark = datetime(2024, 2, 27, 6)
    assert (
        lookback_start(now, 5)
        == start_point(now, 5, watermark)
        == datetime(2024, 2, 26)
    )
    assert (
        start_point(now, 0, watermark) == start_point(now, None, watermark) == watermark
    )
    assert start_point(now, -1, watermark) == datetime(2024, 3, 3)


@pytest.mark.parametrize(
    ("values", "selected"),
    [
        (
            "timestamp_ntz'2024-01-02 05:59:59.999999', timestamp_ntz'2024-01-02 06:00:00'",
            [1],
        ),
        ("timestamp'2024-01-02 05:59:59Z', timestamp'2024-01-02 06:00:00Z'", [1]),
        ("date'2024-01-02', date'2024-01-03'", [1]),
    ],
)
def test_incremental_filter_uses_inclusive_utc_start_and_skips_nulls(
    spark, values, selected
):
    df = spark.sql(f"SELECT posexplode(array({values}, NULL)) AS (n, at)")
    changed_df = filter_changed_since(df, "AT", datetime(2024, 1, 2, 6))
    assert [row.n for row in changed_df.collect()] == selected


def test_time_arithmetic_ignores_dst_gap_in_session_timezone(spark):
    in_gap = times.time_literal(datetime(2024, 3, 10, 2, 30, 5, 999999))
    before_gap = times.time_literal(datetime(2024, 3, 10, 1, 30, 6))
    result_df = spark.range(1).select(
        times.truncate_to_second(in_gap),
        times.truncate_to_hour(in_gap),
        times.format_timestamp(in_gap),
        times.whole_seconds_between(before_gap, in_gap),
        times.whole_seconds_between(in_gap, before_gap),
    )
    expected = (
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(2024, 3, 10, 2),
        "2024-03-10 02:30:05",
    )
    assert tuple(result_df.first()) == (*expected, 3599, -3600)
