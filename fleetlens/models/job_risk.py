"""Predict the failure probability of a scheduled run from its job's prior history."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators import jobs
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.session import materialize

FEATURES = ["last_failed", "is_first_run", "failure_log_odds"]
RUN_KEYS = [*jobs.JOB_KEYS, "started_at"]

# Smoothing pseudo-counts: a job with no history is assumed to have 0.5 failures in 5 runs.
PRIOR_FAILURES, PRIOR_SUCCESSES = 0.5, 4.5


def build_run_features(job_history: DataFrame) -> DataFrame:
    """Compute `FEATURES` for every failed or successful run from strictly earlier runs of the same job.

    Runs with the same start time are aggregated first to prevent label leakage between them.
    """
    is_failed_or_succeeded = F.col("run_status").isin(jobs.FAILED, jobs.SUCCEEDED)
    runs = jobs.get_job_outcomes(job_history, is_failed_or_succeeded).select(
        "row_id", *RUN_KEYS, (F.col("run_status") == jobs.FAILED).alias("failed")
    )
    runs = materialize(runs)
    outcomes_by_start = runs.groupBy(*RUN_KEYS).agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("successes"),
        F.max_by("failed", "row_id").alias("ends_failed"),
    )
    history_columns = WindowColumns(
        ["started_at"],
        sums={
            "failures_before": F.col("failures"),
            "successes_before": F.col("successes"),
        },
        latest={"previous_failed": F.col("ends_failed")},
    )
    failure_odds = (F.col("failures_before") + PRIOR_FAILURES) / (
        F.col("successes_before") + PRIOR_SUCCESSES
    )
    features = running(
        outcomes_by_start, detect_skewed_groups(runs, jobs.JOB_KEYS), history_columns
    ).select(
        *RUN_KEYS,
        F.coalesce(F.col("previous_failed").cast("double"), F.lit(0.0)).alias(
            "last_failed"
        ),
        F.col("previous_failed").isNull().cast("double").alias("is_first_run"),
        F.round(F.log(failure_odds), 2).alias("failure_log_odds"),
    )
    return runs.join(features, RUN_KEYS)


def train_risk_model(runs: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on `build_run_features` output and save it to `model_path`, which must not exist.

    The features are rounded, so any history aggregates to a few thousand weighted rows, and each optimizer
    iteration reads only those. One synthetic run per class is added so that the coefficients stay finite
    for a fleet with no failures or no history.
    """
    synthetic_runs = runs.sparkSession.range(2).select(
        *(F.lit(0.0) for _ in FEATURES), F.col("id") == 1
    )
    weighted_samples = (
        runs.select(*FEATURES, "failed")
        .union(synthetic_runs)
        .groupBy(*FEATURES, "failed")
        .count()
    )
    training_df = (
        weighted_samples.repartition(1)
        .sortWithinPartitions(*FEATURES, "failed")
        .select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("failed").cast("double").alias("label"),
            "count",
        )
    )
    LogisticRegression(weightCol="count", regParam=1e-3, maxIter=50).fit(
        materialize(training_df)
    ).save(model_path)


def score_runs(runs: DataFrame, model_path: str) -> DataFrame:
    """Predict the failure `risk` for each row of `build_run_features` output using the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        runs.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    return scored.select(
        "row_id",
        "server",
        jobs.hex_job_id(),
        "started_at",
        "failed",
        vector_to_array("probability")[1].alias("risk"),
    )


def job_failure_risk(
    job_history: DataFrame, model_path: str, train_until: datetime
) -> DataFrame:
    """Train on the runs that started before `train_until`, and score the remaining runs."""
    runs = build_run_features(job_history)
    is_training_run = F.col("started_at") < moment(train_until)
    train_risk_model(runs.filter(is_training_run), model_path)
    return score_runs(runs.filter(~is_training_run), model_path)
