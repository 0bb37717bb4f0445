"""Validate approximate and ML-based retail jobs against exact results and simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, expr, max_by, when

from loadwright.audits.estimates import estimate_range_boundaries
from loadwright.audits.volume import forecast_volume
from loadwright.functions.times import time_literal
from loadwright.retail import audits, runs, sql
from loadwright.retail.data import RetailDataset
from loadwright.runs.forecasts import predict_durations, predict_failures
from loadwright.runs.states import FAILURE_STATES
from tests.support import to_multiset, connect_duckdb

CUTOFF = runs.TRAINING_CUTOFF
NON_NULL_KEY_FILTER = (
    "store_id IS NOT NULL AND receipt_no IS NOT NULL AND line_no IS NOT NULL"
)


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir / request.param


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir):
    return data_dir / request.param


def assert_is_quantile(value, sorted_values, probability):
    n = len(sorted_values)
    assert sorted_values[bisect_left(sorted_values, value)] == value
    assert bisect_left(sorted_values, value) <= (probability + 0.002) * n + 1
    assert bisect_right(sorted_values, value) >= (probability - 0.002) * n - 1


def test_approx_key_counts_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        WITH sides AS (
            SELECT *, true AS s FROM till_lines
            UNION ALL BY NAME SELECT *, false AS s FROM stg_till_lines
        ),
        periods AS (
            SELECT unnest([business_date::TEXT, strftime(business_date, '%Y-%m'), 'all']) AS period,
                (store_id, receipt_no, line_no) AS k, s
            FROM sides WHERE {NON_NULL_KEY_FILTER} AND business_date IS NOT NULL
        )
        SELECT period, count(*) FILTER (s), count(*) FILTER (NOT s), count(DISTINCT k) FILTER (s),
            count(DISTINCT k) FILTER (NOT s), count(DISTINCT k)
        FROM periods GROUP BY period
    """)
    exact = {period: counts for period, *counts in exact.fetchall()}
    rows = audits.approx_key_counts(spark, str(folder)).collect()
    assert sorted(row.period for row in rows) == sorted(exact)
    for period, *counts in rows:
        assert counts[:2] == exact[period][:2]
        assert counts[2:] == pytest.approx(exact[period][2:], rel=0.04, abs=2)


def test_lateness_quantiles_are_within_rank_tolerance(spark, folder):
    delays = connect_duckdb(folder).sql("""
        SELECT store_id, list(delay ORDER BY delay)
        FROM (
            SELECT store_id, epoch_us(received_at) - epoch_us(modified_at) AS micros,
                micros // 1000000 - (micros % 1000000 < 0)::INT AS delay
            FROM till_lines
        )
        WHERE delay IS NOT NULL GROUP BY store_id
    """)
    delays = dict(delays.fetchall())
    rows = audits.approx_lateness_quantiles(spark, str(folder)).collect()
    assert Counter(row.store_id for row in rows) == Counter(list(delays))
    for store, n_rows, *quantiles, max_delay in rows:
        assert (n_rows, max_delay) == (len(delays[store]), delays[store][-1])
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_is_quantile(value, delays[store], probability)


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    rows = audits.approx_hot_keys(spark, str(folder)).collect()
    for column in ("store_id", "receipt_no", "product_id"):
        query = f"SELECT {column}, count(*) FROM till_lines GROUP BY 1"
        counts = dict(connect_duckdb(folder).sql(query).fetchall())
        n = sum(counts.values())
        hot_keys = {
            row.key_value: row.est_rows for row in rows if row.column_name == column
        }
        assert {value for value, count in counts.items() if count >= 0.01 * n} <= set(
            hot_keys
        )
        for value, estimate in hot_keys.items():
            assert counts[value] >= 0.005 * n
            assert abs(estimate - counts[value]) <= 0.002 * n + 1
        assert {row.table_rows for row in rows} == {n}


def test_suggested_keys_are_nearly_unique_and_minimal(spark, sample):
    connection = connect_duckdb(sample)

    def count_distinct_keys(columns) -> int:
        non_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        query = f"SELECT DISTINCT {', '.join(columns)} FROM till_lines WHERE {non_null_filter}"
        return connection.sql(f"SELECT count(*) FROM ({query})").fetchall()[0][0]

    rows = audits.key_suggestions(spark, str(sample)).collect()
    assert {"store_id,receipt_no,line_no", "line_no,received_at"} <= {
        key for key, *_ in rows
    }
    for key, estimate, n_rows in rows:
        columns = key.split(",")
        assert (
            estimate == pytest.approx(count_distinct_keys(columns), rel=0.03)
            and estimate >= 0.9 * n_rows
        )
        for subset in filter(None, combinations(columns, len(columns) - 1)):
            assert count_distinct_keys(subset) < 0.93 * n_rows


def test_read_ranges_are_balanced_and_cover_each_row_once(spark, folder):
    times = [
        t
        for (t,) in connect_duckdb(folder)
        .sql("SELECT modified_at FROM till_lines")
        .fetchall()
    ]
    sorted_times = sorted(filter(None, times))
    ranges = sorted(audits.parallel_read_ranges(spark, str(folder)).collect())
    assert [row.range_no for row in ranges] == list(range(1, 33))
    boundaries = [row.upper_bound for row in ranges[:-1]]
    assert [row.lower_bound for row in ranges] == [None, *boundaries]
    assert ranges[-1].upper_bound is None and boundaries == sorted(boundaries)
    for range_no, boundary in enumerate(boundaries, start=1):
        assert_is_quantile(boundary, sorted_times, range_no / 32)
    sizes = Counter(
        0 if time is None else bisect_right(boundaries, time) for time in times
    )
    assert [row.n_rows for row in ranges] == [sizes[index] for index in range(32)]


def test_range_boundaries_handle_max_and_null_timestamps(frame):
    df = frame("at timestamp_ntz", (CUTOFF,), *[(datetime.max,)] * 3)
    assert estimate_range_boundaries(df, "at", 4) == [
        CUTOFF,
        datetime.max,
        datetime.max,
    ]
    assert estimate_range_boundaries(frame("at timestamp_ntz", (None,)), "at", 4) == []


def test_range_boundaries_are_exact_beyond_double_precision(frame):
    sentinel = datetime(2999, 12, 31, 23, 59, 59, 999999)
    df = frame("at timestamp_ntz", *[(sentinel,)] * 9, (datetime(3500, 1, 1),))
    assert estimate_range_boundaries(df, "at", 3) == [sentinel] * 2


def test_sampled_reconciliation_is_within_tolerance(spark, folder):
    connection = connect_duckdb(folder)
    connection.sql(
        f"CREATE TABLE disagreeing AS {sql.load_statements()['reconcile_rows']}"
    )
    exact = connection.sql(f"""
        SELECT coalesce(verdict, 'equal'), count(*)
        FROM (
            SELECT store_id, receipt_no, line_no FROM till_lines
            UNION SELECT store_id, receipt_no, line_no FROM stg_till_lines
        )
        LEFT JOIN disagreeing USING (store_id, receipt_no, line_no)
        WHERE {NON_NULL_KEY_FILTER} GROUP BY 1
    """)
    exact = Counter(dict(exact.fetchall()))
    rows = audits.sampled_reconciliation(spark, str(folder)).collect()
    assert sorted(row.verdict for row in rows) == [
        "different",
        "equal",
        "extra",
        "missing",
    ]
    for verdict, sampled, estimate in rows:
        assert estimate == 10 * sampled and sampled <= exact[verdict]
        assert abs(estimate - exact[verdict]) <= 15 * math.sqrt(exact[verdict]) + 30


def test_duration_forecast_outperforms_per_job_median(spark, sample):
    training = connect_duckdb(sample).sql(f"""
        SELECT job_name, epoch(completed_on - started_on) FROM job_runs
        WHERE state = 'SUCCEEDED' AND completed_on > started_on AND completed_on < '{CUTOFF}'
    """)
    durations_by_job = defaultdict(list)
    for job, duration in training.fetchall():
        durations_by_job[job].append(duration)
    all_durations = [
        duration for durations in durations_by_job.values() for duration in durations
    ]
    medians = {job: median(durations) for job, durations in durations_by_job.items()}

    rows = runs.run_duration_forecast(spark, str(sample)).collect()
    error = mean(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in rows
    )
    global_median = median(all_durations)
    baseline_error = mean(
        abs(math.log(medians.get(row.job_name, global_median) / row.actual_seconds))
        for row in rows
    )
    assert len(rows) > 500 and error < 0.8 * baseline_error


def test_failure_risk_outperforms_base_rate(spark, sample):
    training = connect_duckdb(sample).sql(f"""
        SELECT avg((state <> 'SUCCEEDED')::INT) FROM job_runs
        WHERE state IN {("SUCCEEDED", *FAILURE_STATES)} AND completed_on < '{CUTOFF}'
    """)
    [(base_rate,)] = training.fetchall()
    rows = runs.run_failure_risk(spark, str(sample)).collect()
    error = mean((row.risk - row.failed) ** 2 for row in rows)
    assert len(rows) > 500 and error < 0.8 * mean(
        (base_rate - row.failed) ** 2 for row in rows
    )


def test_volume_forecast_outperforms_trailing_mean(spark, sample):
    query = "SELECT market, received_at::DATE, count(*) FROM till_lines GROUP BY ALL"
    volumes = connect_duckdb(sample).sql(query)
    volumes = {
        (market, day): n for market, day, n in volumes.fetchall() if market and day
    }
    trailing_means = Counter()
    for (market, day), n in volumes.items():
        trailing_means[market] += (
            n / 28 * (date(2024, 1, 20) <= day < date(2024, 2, 17))
        )

    rows = audits.load_volume_forecast(spark, str(sample)).collect()
    assert (
        len({(row.market, row.load_date) for row in rows})
        == len(rows)
        == 14 * len(trailing_means)
    )
    assert all(
        row.actual_rows == volumes.get((row.market, row.load_date), 0) for row in rows
    )
    error = sum(abs(row.predicted_rows - row.actual_rows) for row in rows)
    assert error < 0.8 * sum(
        abs(trailing_means[row.market] - row.actual_rows) for row in rows
    )


def test_predictions_are_in_range_for_edge_cases_and_empty_training_set(
    spark, awkward_dir
):
    runs_df = RetailDataset(spark, str(awkward_dir))["job_runs"]
    for cutoff in (CUTOFF, datetime(1900, 1, 1)):
        durations = [
            row.predicted_seconds
            for row in predict_durations(runs_df, cutoff).collect()
        ]
        risks = [row.risk for row in predict_failures(runs_df, cutoff).collect()]
        assert durations and all(0 < seconds < math.inf for seconds in durations)
        assert risks and all(0 <= risk <= 1 for risk in risks)


def test_predictions_have_no_target_leakage(spark, data_dir):
    data = RetailDataset(spark, str(data_dir / "sf0.01"))
    runs_df = data["job_runs"]

    def collect_predictions(df, column):
        return {row.run_id: row[column] for row in df.collect()}

    is_scored = col("started_on") >= time_literal(CUTOFF)
    delayed_completion = col("completed_on") + expr("INTERVAL 1 DAY") * is_scored.cast(
        "int"
    )
    perturbed_df = predict_durations(
        runs_df.withColumn("completed_on", delayed_completion), CUTOFF
    )
    original = collect_predictions(
        predict_durations(runs_df, CUTOFF), "predicted_seconds"
    )
    perturbed = collect_predictions(perturbed_df, "predicted_seconds")
    assert {run_id: perturbed[run_id] for run_id in original} == pytest.approx(original)

    last_success_id = (
        runs_df.where("state = 'SUCCEEDED'")
        .agg(max_by("run_id", "started_on"))
        .first()[0]
    )
    flipped_state = when(col("run_id") == last_success_id, "FAILED").otherwise(
        col("state")
    )
    perturbed_df = predict_failures(runs_df.withColumn("state", flipped_state), CUTOFF)
    original = collect_predictions(predict_failures(runs_df, CUTOFF), "risk")
    assert collect_predictions(perturbed_df, "risk")[last_success_id] == pytest.approx(
        original[last_success_id]
    )

    lines_df = data["till_lines"]
    first_day = date(2024, 2, 17)
    forecasts = [
        forecast_volume(df, "market", "received_at", first_day, 14).drop("actual_rows")
        for df in (lines_df, lines_df.where("received_at < date'2024-02-17'"))
    ]
    assert to_multiset(forecasts[0]) == to_multiset(forecasts[1])


def test_failure_groups_cover_every_failed_run(spark, folder):
    query = f"SELECT count(*) FROM job_runs WHERE state IN {FAILURE_STATES}"
    groups = runs.failure_message_groups(spark, str(folder)).collect()
    assert [(sum(group.n_runs for group in groups),)] == connect_duckdb(folder).sql(
        query
    ).fetchall()
    assert len({group.cause for group in groups}) == len(groups) < 20
