"""Predict run durations and failure probabilities from run history."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    weekday,
    when,
)

from loadwright.functions.times import seconds_between, time_literal
from loadwright.operators.joins import lookup_join
from loadwright.operators.running import Ordered, max_before, sum_before
from loadwright.plans.manifests import FULL_LOAD_ENABLED
from loadwright.runs.begin_times import NO_OVERRIDE
from loadwright.runs.states import failed, is_succeeded
from loadwright.scratch import materialize

# Bounds for predicted durations in log-seconds: one microsecond to a thousand years.
_LOG_SECONDS_RANGE = (-13.9, 24.2)
# Prior for smoothing a job's failure rate: a pseudo-count of runs and their failure rate.
_PRIOR_RUNS, _PRIOR_RATE = 8, 0.1


def _to_indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def _build_argument_features() -> list[Column]:
    """Build indicator features from a run's arguments: full load, retry and date override."""
    return [
        _to_indicator(col("full_load_flag") == FULL_LOAD_ENABLED),
        _to_indicator(col("attempt") > 0),
        _to_indicator(col("incremental_date") != NO_OVERRIDE),
    ]


def _weighted_sum(features: list[Column], weights: list[float]) -> Column:
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        lit(0.0),
    )


def predict_durations(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the durations of successful runs started at or after `cutoff`.

    The model is trained on successful runs completed before `cutoff`. Log duration is modelled as
    a per-job baseline plus shared effects for arguments, worker count and weekday. The effects are
    fitted on values centred on each job's means, so the number of coefficients does not grow with
    the number of jobs. Unseen jobs fall back to the global means.

    The result has `run_id`, `job_name`, `actual_seconds` and `predicted_seconds`.
    """
    started = col("started_on")
    completed = col("completed_on")
    weekdays = [_to_indicator(weekday(started.cast("date")) == day) for day in range(6)]
    inputs = [*_build_argument_features(), log(col("workers")), *weekdays]
    features = {f"x{index}": feature for index, feature in enumerate(inputs)}
    seconds = seconds_between(started, completed).cast("double")
    featurized = runs.where(is_succeeded() & (completed > started)).withColumns(
        {"actual_seconds": seconds, "y": log(seconds), **features}
    )
    training = featurized.where(completed < time_literal(cutoff))

    column_names = ["y", *features]
    job_means = materialize(
        training.groupBy("job_name").agg(
            *[avg(name).alias(f"mean_{name}") for name in column_names]
        ),
        **{name: avg(f"mean_{name}") for name in column_names},
    )

    def get_mean(name: str) -> Column:
        return coalesce(col(f"mean_{name}"), lit(job_means.metrics[name] or 0.0))

    centered_features = [
        coalesce(col(name) - get_mean(name), lit(0.0)) for name in features
    ]
    weights = []
    if job_means.count:
        examples = lookup_join(training, job_means.rows, ["job_name"]).select(
            array_to_vector(array(*centered_features)).alias("features"),
            (col("y") - get_mean("y")).alias("label"),
        )
        regression = LinearRegression(
            solver="normal", regParam=1e-3, fitIntercept=False
        )
        weights = list(regression.fit(examples).coefficients)

    lower_bound, upper_bound = map(lit, _LOG_SECONDS_RANGE)
    log_prediction = least(
        greatest(
            get_mean("y") + _weighted_sum(centered_features, weights), lower_bound
        ),
        upper_bound,
    )
    runs_to_score = lookup_join(
        featurized.where(started >= time_literal(cutoff)), job_means.rows, ["job_name"]
    )
    return runs_to_score.select(
        "run_id",
        "job_name",
        "actual_seconds",
        exp(log_prediction).alias("predicted_seconds"),
    )


def _with_history_features(runs: DataFrame) -> DataFrame:
    """Return finished runs with their job's outcome history as of each run's start time."""
    started = col("started_on")
    completed = col("completed_on")
    finished = runs.where(is_succeeded() | failed()).select(
        "job_name",
        "run_id",
        started,
        completed,
        failed().alias("failed"),
        array(*_build_argument_features(), _to_indicator(col("dag_id").isNull())).alias(
            "arguments"
        ),
    )
    start_events = finished.withColumns({"at": started, "is_start": lit(True)})
    end_events = finished.where(completed > started).withColumns(
        {"at": completed, "is_start": lit(False)}
    )
    is_end = ~col("is_start")
    timeline = Ordered.of(
        start_events.union(end_events), ["job_name"], ["at", "is_start", "run_id"]
    ).running(
        n_completed=sum_before(is_end.cast("int")),
        n_failed=sum_before((is_end & col("failed")).cast("int")),
        previous=max_before(when(is_end, struct("at", "run_id", "failed"))),
    )
    return timeline.rows.where("is_start")


def predict_failures(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the failure probability of finished runs started at or after `cutoff`.

    A logistic regression is trained on runs completed before `cutoff`. Its features are the
    previous run's outcome, the job's failure rate so far and the run's arguments, all of which are
    known when the run starts.

    The result has `run_id`, `job_name`, `failed` and `risk` (the predicted failure probability).
    """
    failure_rate = (col("n_failed") + _PRIOR_RUNS * _PRIOR_RATE) / (
        col("n_completed") + _PRIOR_RUNS
    )
    log_odds = log(failure_rate / (1 - failure_rate))
    previous_failed = _to_indicator(col("previous.failed"))
    history_features = array(
        previous_failed,
        log_odds,
        previous_failed * log_odds,
        _to_indicator(col("previous").isNull()),
    )

    cutoff_time = time_literal(cutoff)
    is_training = (col("started_on") < cutoff_time) & (
        col("completed_on") < cutoff_time
    )
    featurized = materialize(
        _with_history_features(runs).select(
            "run_id",
            "job_name",
            "failed",
            "started_on",
            "completed_on",
            concat(history_features, "arguments").alias("x"),
        ),
        n_training=count_if(is_training),
        n_failed=count_if(is_training & col("failed")),
    )
    n_training = featurized.metrics["n_training"]
    n_failed = featurized.metrics["n_failed"]
    if 0 < n_failed < n_training:
        examples = featurized.rows.where(is_training).select(
            array_to_vector("x").alias("features"),
            _to_indicator(col("failed")).alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(examples)
        features = [col("x")[index] for index in range(model.numFeatures)]
        logit = _weighted_sum(features, list(model.coefficients)) + model.intercept
        risk = 1 / (1 + exp(-logit))
    else:
        risk = lit((n_failed + _PRIOR_RUNS * _PRIOR_RATE) / (n_training + _PRIOR_RUNS))
    runs_to_score = featurized.rows.where(col("started_on") >= cutoff_time)
    return runs_to_score.select("run_id", "job_name", "failed", risk.alias("risk"))
