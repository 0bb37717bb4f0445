"""Tests for run and load reports, using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadwright.audits import estimates
from loadwright.audits.drift import compute_value_drift
from loadwright.audits.estimates import find_candidate_keys
from loadwright.audits.keys import audit_key
from loadwright.audits.timeliness import TablePair, find_missed_late_rows
from loadwright.audits.volume import forecast_volume
from loadwright.retail.data import CORE_JOB, RetailDataset
from loadwright.runs.schedules import compute_daily_worker_peaks, find_overdue_jobs
from tests.support import to_multiset

HOUR, DAY = 3600, 86_400


def january(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def test_detects_overdue_jobs_with_at_least_two_runs(frame):
    start_days_by_job = {
        "four": [1, 2, 3, 4],
        "two": [1, 2],
        "once": [1],
        "slow": [1, 20],
    }
    job_starts = [
        (job, january(day)) for job, days in start_days_by_job.items() for day in days
    ]
    runs_df = frame(
        "run_id int, job_name string, started_on timestamp_ntz, state string, attempt int",
        *[(n, *job_start, "SUCCEEDED", 0) for n, job_start in enumerate(job_starts)],
    )
    overdue_df = find_overdue_jobs(runs_df, january(31)).drop(
        "last_started_on", "last_state"
    )
    assert to_multiset(overdue_df) == to_multiset(
        [
            ("four", "overdue", 4, DAY, 27 * DAY),
            ("two", "overdue", 2, DAY, 29 * DAY),
            ("once", "rhythm_unknown", 1, None, 30 * DAY),
        ]
    )


def test_worker_peaks_include_every_day_a_run_spans(frame):
    runs_df = frame(
        "environment string, workers int, started_on timestamp_ntz, completed_on timestamp_ntz",
        ("PROD", 100, january(1, 23), january(3, 2)),
        ("PROD", 2, january(3, 12), january(4)),
        ("PROD", 5, january(6, 1), january(6, 2)),
        ("PROD", 5, january(6, 2), None),
    )
    assert to_multiset(
        compute_daily_worker_peaks(runs_df, january(6, 6)).drop("environment")
    ) == to_multiset(
        [
            (date(2024, 1, 1), 1, 100, january(1, 23)),
            (date(2024, 1, 2), 0, 100, january(2)),
            (date(2024, 1, 3), 1, 100, january(3)),
            (date(2024, 1, 6), 2, 5, january(6, 1)),
        ]
    )


def test_late_row_is_missed_only_if_no_later_read_covers_it(frame):
    def make_run(
        day: int, full_load_flag: str = "N", incremental_date: str = "N"
    ) -> tuple:
        return (
            day,
            "job",
            "SUCCEEDED",
            january(day, 6),
            january(day, 7),
            full_load_flag,
            incremental_date,
        )

    runs_df = frame(
        "run_id long, job_name string, state string, started_on timestamp_ntz, "
        "completed_on timestamp_ntz, full_load_flag string, incremental_date string",
        *[
            make_run(2),
            make_run(3),
            make_run(4, "Y"),
            make_run(5),
            make_run(6),
            make_run(7, "N", "2024-01-04 12:00:00"),
        ],
    )
    source_df = frame(
        "changed timestamp_ntz, arrived timestamp_ntz",
        (
            january(1, 12),
            january(2, 12),
        ),  # Missed on day 3, but covered by day 4's full load.
        (
            january(5, 5),
            january(5, 6, 2),
        ),  # Arrives after day 5's run starts, but before it reads.
        (
            january(5, 5),
            january(5, 6, 30),
        ),  # Missed on day 6, but day 7 rewinds the watermark.
        (
            january(4, 9),
            january(5, 6, 30),
        ),  # Predates that rewind; 21 hours before day 5's run.
        (january(7, 4), january(7, 9)),  # Two hours behind the next run's watermark.
    )
    target_df = frame("_load_timestamp timestamp_ntz", (january(5, 6, 4),))
    assert to_multiset(
        find_missed_late_rows(
            TablePair(source_df, target_df, "changed"), "arrived", runs_df
        )
    ) == to_multiset(
        [
            (january(1), 0, 0, 0),
            (january(2, 6), 1, 0, 0),
            (january(3, 6), 0, 0, 0),
            (january(4, 6), 1, 0, 0),
            (january(4, 12), 0, 0, 0),
            (january(5, 6), 2, 1, 21 * HOUR),
            (january(7, 6), 1, 1, 2 * HOUR),
        ]
    )


def test_loaded_stock_moves_are_not_reported_as_missed(spark, data_dir):
    dataset = RetailDataset(spark, str(data_dir / "sf0.1"))
    moves_df = dataset["stock_moves"]
    target_df = dataset["stg_stock_moves"]
    runs_df = dataset["job_runs"].where(col("job_name") == CORE_JOB)

    def count_missed_rows(source_df) -> int:
        report_df = find_missed_late_rows(
            TablePair(source_df, target_df, "moved_at"), "posted_at", runs_df
        )
        return report_df.agg(F.sum("rows_missed")).first()[0]

    assert (
        count_missed_rows(moves_df.intersect(target_df.select(moves_df.columns)))
        == 0
        < count_missed_rows(moves_df)
    )


def test_finds_four_column_composite_key(frame):
    rows = [(*key, "same", None) for key in product(range(3), repeat=4)]
    candidates_df = find_candidate_keys(
        frame("a int, b int, c int, d int, e string, f int", *rows)
    )
    assert to_multiset(candidates_df) == to_multiset([("a,b,c,d", 81, 81)])
    assert find_candidate_keys(frame("a int, b int", (1, 1), (1, 1))).isEmpty()
    assert find_candidate_keys(frame("a int, b int")).isEmpty()


def test_computes_exact_counts_only_for_plausible_keys(spark, monkeypatch):
    counted_sets = []
    original_key_counts = estimates._key_counts
    monkeypatch.setattr(
        estimates,
        "_key_counts",
        lambda hashes_df, column_sets: counted_sets.extend(column_sets)
        or original_key_counts(hashes_df, column_sets),
    )
    correlated_exprs = [f"id div 2 + {n} AS c{n}" for n in range(4)]
    df = spark.range(5_000).selectExpr(
        *correlated_exprs, "id % 2 AS half", "if(id < 4000, id, null) AS few"
    )
    candidate_keys = [row.primary_key for row in find_candidate_keys(df).collect()]
    assert candidate_keys == [f"c{n},half" for n in range(4)]
    assert counted_sets == [(n, 4) for n in range(4)]


def test_cardinality_bounds_hold_across_scales(spark):
    cardinalities = [1, 3, 40, 5_000, 80_000, 100_000, 300_000]
    hash_exprs = [
        f"xxhash64({n}, id % {cardinality}) AS h{n}"
        for n, cardinality in enumerate(cardinalities)
    ]
    hashes_df = spark.range(300_000).selectExpr(
        *hash_exprs, "if(id < 900, xxhash64(id), null) AS h7"
    )
    bounds = estimates._estimate_cardinality_bounds(
        hashes_df, [*[(n,) for n in range(7)], (1, 2), (1, 7)]
    )
    assert [n_non_null for n_non_null, _ in bounds] == [300_000] * 8 + [900]
    for (_, upper_bound), n_distinct in zip(bounds, [*cardinalities, 120, 900]):
        assert n_distinct <= upper_bound <= 1.09 * n_distinct + 3


def test_value_drift_detects_amounts_in_wrong_unit(frame):
    def make_df(scale_factor: int, level: int):
        numbers = range(10, 210)
        rows = [
            (Decimal(n * scale_factor), n % 7, "a", january(n % 9 + 1), level)
            for n in numbers
        ]
        return frame(
            "amount decimal(12,2), n int, text string, at timestamp_ntz, level int",
            *rows,
        )

    drift_df = compute_value_drift(make_df(100, level=1), make_df(1, level=5))
    distances = dict(drift_df.select("column_name", "distance").collect())
    assert distances == {"amount": 1, "n": 0, "text": 0, "at": 0, "level": 1}
    assert (
        drift_df.where("column_name = 'amount'").first().top_value
        == "1000.00 to 20900.00"
    )


def test_volume_forecast_uses_full_history(frame):
    monday = date(2024, 6, 3)

    def forecast(old_monday_volume: int) -> float:
        daily_counts = {
            days_ago: old_monday_volume if days_ago > 56 and days_ago % 7 == 0 else 1
            for days_ago in range(1, 141)
        }
        rows = [
            ("m", monday - timedelta(days_ago))
            for days_ago, n in daily_counts.items()
            for _ in range(n)
        ]
        forecast_df = forecast_volume(
            frame("m string, day date", *rows), "m", "day", monday, 1
        )
        return forecast_df.first().predicted_rows

    assert forecast(old_monday_volume=1) == 1 and forecast(old_monday_volume=5) > 2


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
def test_key_audit_distinguishes_exact_duplicates_from_conflicts(
    frame, spread_out, monkeypatch, bitmap_words
):
    monkeypatch.setattr("loadwright.operators.sieve.BITMAP_WORDS", bitmap_words)
    long_text, nan = "x" * 100, float("nan")
    duplicates = [
        ({}, {}),
        ({"x": 0.0}, {"x": -0.0}),
        ({"x": nan}, {"x": nan}),
        ({"v": long_text},) * 2,
    ]
    conflicts = [
        ({"n": 1}, {"m": 1}),
        ({"v": ""}, {}),
        ({"v": "a"}, {"v": "A"}),
        ({"v": f"{long_text}a"}, {"v": f"{long_text}b"}),
        ({"tags": ["a", None]}, {"tags": [None, "a"]}),
        # Use enough pairs to trigger some checksum collisions.
        *[({"n": n}, {"n": -n}) for n in range(1, 2_000)],
    ]
    rows = [
        (k, "", *map(values.get, ("n", "m", "x", "v", "tags")), january(day))
        for k, pair in enumerate([*duplicates, *conflicts, ({},)])
        for day, values in enumerate(pair, 1)
    ]
    null_key_rows = [
        (*key, n, *[None] * 5) for key in [(None, ""), (0, None)] for n in (1, 1, 2)
    ]
    schema = (
        "k int, key string, n int, m int, x double, v string, tags array<string>, "
        "_load_timestamp timestamp_ntz"
    )
    for input_rows, expected in [
        (rows + null_key_rows, (4_023, 6, 2_009, 2_008, 2_004, 2, False)),
        (null_key_rows, (6, 6, 0, 0, 0, 0, False)),
        (rows[-1:], (1, 0, 1, 0, 0, 1, True)),
        ([], (0, 0, 0, 0, 0, 0, True)),
    ]:
        assert to_multiset(
            audit_key(frame(schema, *input_rows), ["k", "key"])
        ) == to_multiset([expected])


def test_key_audit_on_all_columns_reports_duplicates_but_no_conflicts(frame):
    assert to_multiset(audit_key(frame("k int", (1,), (1,)), ["K"])) == to_multiset(
        [(2, 0, 1, 1, 0, 2, False)]
    )
