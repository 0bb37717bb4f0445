"""Reports, alerts and forecasts from the retail run log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.times import format_timestamp
from loadwright.retail.data import CLOCK, RetailDataset
from loadwright.runs import alerts, health
from loadwright.runs.begin_times import get_begin_times, get_historical_begin_times
from loadwright.runs.causes import group_failures_by_cause
from loadwright.runs.forecasts import predict_durations, predict_failures
from loadwright.runs.schedules import compute_daily_worker_peaks, find_overdue_jobs
from loadwright.scratch import new_scratch_path

# Forecast models are trained on runs before this time and evaluated on runs after it.
TRAINING_CUTOFF = datetime(2024, 2, 15)


def _read_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailDataset(spark, data_dir)["job_runs"]


def begin_time_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's manifest and the begin time of its next incremental load."""
    begin_times = get_begin_times(_read_job_runs(spark, data_dir))
    return begin_times.withColumn("begin_time", format_timestamp(col("begin_time")))


def begin_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the begin time that each past run used, to audit which changes it could read."""
    return get_historical_begin_times(_read_job_runs(spark, data_dir))


def job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's run outcomes, typical duration and latest state."""
    return health.summarize_job_health(_read_job_runs(spark, data_dir))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failures, during which a job's begin time did not advance."""
    return health.find_outages(_read_job_runs(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping runs of the same job, which contend for the same targets."""
    return health.find_overlapping_runs(_read_job_runs(spark, data_dir), CLOCK)


def overdue_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that are no longer triggered, so their targets go stale without any failure."""
    return find_overdue_jobs(_read_job_runs(spark, data_dir), CLOCK)


def worker_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent workers per environment and day, for sizing quotas."""
    return compute_daily_worker_peaks(_read_job_runs(spark, data_dir), CLOCK)


def lookback_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that were never read because a job outage exceeded the lookback window."""
    data = RetailDataset(spark, data_dir)
    return health.find_lookback_gaps(data["job_runs"], data["manifests"])


def run_alert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an alert card for each finished scheduled run and return the stored cards."""
    outbox = new_scratch_path(spark, "alert_outbox")
    alerts.queue_cards(
        alerts.build_alert_cards(_read_job_runs(spark, data_dir)), outbox
    )
    section = col("card.sections")[0]
    return alerts.read_cards(spark, outbox).select(
        "run_id",
        "card.summary",
        section["activityTitle"].alias("activity_title"),
        section["activitySubtitle"].alias("activity_subtitle"),
        section["facts"][0]["name"].alias("fact_name"),
        section["facts"][0]["value"].alias("fact_value"),
        col("card.themeColor").alias("theme_color"),
    )


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by cause, with the impact and an example of each."""
    return group_failures_by_cause(_read_job_runs(spark, data_dir))


def run_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations of successful runs since the training cutoff."""
    return predict_durations(_read_job_runs(spark, data_dir), TRAINING_CUTOFF)


def run_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and outcome of runs since the training cutoff."""
    return predict_failures(_read_job_runs(spark, data_dir), TRAINING_CUTOFF)
