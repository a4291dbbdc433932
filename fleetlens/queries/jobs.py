"""Queries for scheduled jobs and maintenance."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.models import job_risk
from fleetlens.operators import jobs
from fleetlens.plans.collectors import archive_job_runs
from fleetlens.queries.defaults import AS_OF, TRAIN_UNTIL
from fleetlens.session import new_work_dir
from fleetlens.sources.exports import Exports


def latest_job_runs(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the outcome of each job's latest run."""
    exports = Exports(spark, folder)
    return jobs.get_latest_job_runs(
        exports["job_history"], exports["agent_jobs"], as_of
    )


def job_run_archive(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the job outcome archive after the previous day's run, the `as_of` run and its retry."""
    exports = Exports(spark, folder)
    output_dir = new_work_dir(spark, "job-runs")
    archive_job_runs(exports, output_dir, as_of - timedelta(days=1))
    archive_job_runs(exports, output_dir, as_of)
    return archive_job_runs(exports, output_dir, as_of)


def job_step_log(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the job steps started in the last hour, with their names and status."""
    exports = Exports(spark, folder)
    return jobs.job_step_log(exports["job_history"], exports["agent_jobs"], as_of)


def job_failures(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the jobs that failed on each server in the last day."""
    exports = Exports(spark, folder)
    return jobs.job_failures(exports["job_history"], exports["agent_jobs"], as_of)


def maintenance_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether index and statistics maintenance ran on each server in the last day."""
    exports = Exports(spark, folder)
    return jobs.maintenance_status(
        exports["admin_log"], exports["fleet_servers"], as_of
    )


def archival_blackout_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times when the archival job ran during the morning blackout window."""
    exports = Exports(spark, folder)
    return jobs.find_jobs_in_blackout(exports["agent_jobs"], exports["fleet_servers"])


def job_duration_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that took more than twice as long as recent runs of the same job."""
    exports = Exports(spark, folder)
    return jobs.job_duration_regressions(exports["job_history"], exports["agent_jobs"])


def job_failure_risk(
    spark: SparkSession, folder: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the failure probability of each run since `train_until`."""
    return job_risk.job_failure_risk(
        Exports(spark, folder)["job_history"],
        new_work_dir(spark, "job-risk-model"),
        train_until,
    )
