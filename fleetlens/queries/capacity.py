"""Queries for disk space, file usage and growth."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.models import forecasts
from fleetlens.operators import capacity, growth
from fleetlens.plans.alerts import run_low_disk_alert
from fleetlens.plans.collectors import audit_file_shrinks
from fleetlens.plans.size_report import date_labels, run_size_report, size_labels
from fleetlens.queries.defaults import AS_OF
from fleetlens.session import new_work_dir
from fleetlens.sources.exports import Exports


def drive_usage(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the capacity and utilization of each drive in the latest listings."""
    return capacity.drive_usage(
        Exports(spark, folder).latest("log_lines", as_of), as_of
    )


def low_disk_alert(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the volumes that contain database files and have less than 10% free space."""
    return run_low_disk_alert(
        Exports(spark, folder), new_work_dir(spark, "low-disk"), as_of
    )


def temp_file_usage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the space usage of each temporary database file."""
    return capacity.temp_file_usage(
        Exports(spark, folder).latest("storage_snapshots", as_of), as_of
    )


def user_file_usage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the space usage of each file in the online user databases."""
    exports = Exports(spark, folder)
    return capacity.user_file_usage(
        exports.latest("storage_snapshots", as_of), exports["server_databases"], as_of
    )


def shrink_candidates(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    free_pct: float = capacity.SHRINK_FREE_PCT,
) -> DataFrame:
    """Return the files whose free space exceeds the target, with the space shrinking would reclaim."""
    return capacity.shrink_candidates(
        Exports(spark, folder).latest("storage_snapshots", as_of), as_of, free_pct
    )


def file_shrink_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log of all observed file size decreases."""
    return audit_file_shrinks(Exports(spark, folder), new_work_dir(spark, "shrinks"))


def size_trend_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows of each server's daily size report, with dates and sizes formatted for display."""
    trends = run_size_report(
        Exports(spark, folder), new_work_dir(spark, "size-report"), as_of
    )
    report_df = reduce(
        DataFrame.union,
        (df.withColumn("section_name", F.lit(name)) for name, df in trends.items()),
    )
    return report_df.select(
        "server",
        "section_name",
        "size_rank",
        *growth.TABLE_NAME_COLUMNS,
        "row_count",
        F.array_join(date_labels(), "|").alias("dates"),
        F.array_join(size_labels(), "|").alias("sizes"),
    )


def volume_full_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each volume's free space trend and the estimated days until it is full."""
    return forecasts.volume_full_forecast(
        Exports(spark, folder)["storage_snapshots"], as_of
    )
