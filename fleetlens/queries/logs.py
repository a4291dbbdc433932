"""Queries for error logs, event logs and their digests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.models import log_templates
from fleetlens.operators import logs
from fleetlens.operators.documents import concat_parts
from fleetlens.plans import log_digests
from fleetlens.plans.ingest import load_event_log
from fleetlens.queries.defaults import AS_OF
from fleetlens.session import new_work_dir
from fleetlens.sources.exports import Exports


def _join_digest_parts(parts: DataFrame, count: str) -> DataFrame:
    return concat_parts(parts, ["server", "subject"], F.sum("line_count").alias(count))


def error_log_digest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's XML digest of the last hour's error log."""
    parts = log_digests.run_error_digest(
        Exports(spark, folder), new_work_dir(spark, "error-digest"), as_of
    )
    return _join_digest_parts(parts, "entry_count")


def event_log_digest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's text digest of the last hour's database-related events."""
    parts = log_digests.run_event_digest(
        Exports(spark, folder), new_work_dir(spark, "event-digest"), as_of
    )
    return _join_digest_parts(parts, "event_count")


def job_log_digest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's JSON digest of the last hour's job steps."""
    parts = log_digests.run_job_digest(
        Exports(spark, folder), new_work_dir(spark, "job-digest"), as_of
    )
    return _join_digest_parts(parts, "step_count")


def recent_error_log(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per distinct error log entry from the last hour."""
    return logs.recent_error_log(Exports(spark, folder)["log_lines"], as_of)


def error_log_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's error log messages from the last day, most frequent first."""
    return logs.error_log_summary(Exports(spark, folder)["log_lines"], as_of)


def approx_frequent_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent error log messages across the fleet."""
    return logs.find_frequent_errors(Exports(spark, folder)["log_lines"])


def error_log_templates(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify the fleet's message templates as new, surging, steady or gone in the last day."""
    return log_templates.template_trends(Exports(spark, folder)["log_lines"], as_of)


def event_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported event line with its parsed fields or quarantine reason."""
    return load_event_log(Exports(spark, folder), new_work_dir(spark, "event-log"))


def job_failure_log_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed job step with the error log entries written while it ran."""
    exports = Exports(spark, folder)
    return logs.job_failure_log_context(exports["job_history"], exports["log_lines"])
