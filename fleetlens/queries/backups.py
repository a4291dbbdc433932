"""Queries for completed and running backups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import backups
from fleetlens.plans.backup_report import refresh_backup_tasks, run_backup_report
from fleetlens.queries.defaults import AS_OF
from fleetlens.session import new_work_dir
from fleetlens.sources.exports import Exports


def backup_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user database's latest backups, flagging stale ones."""
    exports = Exports(spark, folder)
    return backups.backup_freshness(
        exports["server_databases"], exports.latest("backups", as_of), as_of
    )


def backup_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user database's longest backup gap in the last day."""
    exports = Exports(spark, folder)
    return backups.backup_exposure(
        exports["server_databases"], exports["admin_log"], as_of
    )


def restore_chains(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the backups needed to restore each database, in restore order."""
    return backups.restore_chains(Exports(spark, folder)["admin_log"], as_of)


def backup_status_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the running backups, as shown in each server's backup report."""
    return run_backup_report(
        Exports(spark, folder), new_work_dir(spark, "backup-report"), as_of
    )


def backup_task_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the last two refreshes, six hours apart, and return the stored backup task lists."""
    exports = Exports(spark, folder)
    output_dir = new_work_dir(spark, "backup-tasks")
    refresh_backup_tasks(exports, output_dir, as_of - timedelta(hours=6))
    return refresh_backup_tasks(exports, output_dir, as_of)
