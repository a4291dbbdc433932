"""Refresh the stored backup task lists and report them alongside running backups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import concat
from fleetlens.operators import backups
from fleetlens.operators.documents import (
    Section,
    render_html_documents,
    render_section_parts,
)
from fleetlens.plans.report_store import ReportStore
from fleetlens.plans.upkeep import MOST_WRITES, compact
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table


def refresh_backup_tasks(exports: Exports, output: str, as_of: datetime) -> DataFrame:
    """Replace each server's stored backup task list with its latest export.

    The `tasks` table is updated atomically, so readers never see a partially updated list. Returns the table.
    """
    exports.require("admin_log")
    tasks_table = Table(exports.spark, f"{output}/tasks")
    tasks_table.upsert(
        backups.backup_tasks(exports.latest("admin_log", as_of), as_of), ["server"]
    )
    compact(tasks_table, most_writes=MOST_WRITES)
    return tasks_table.read()


def run_backup_report(exports: Exports, output: str, as_of: datetime) -> DataFrame:
    """Report each server's running backups and backup tasks.

    Refreshes `tasks`, then writes `documents` and `running_backups`, and returns the latter.
    """
    exports.require("session_captures", "plan_cache", "server_databases")
    tasks = refresh_backup_tasks(exports, output, as_of)
    store = ReportStore(exports.spark, output, as_of)
    captures = exports.latest("session_captures", as_of)
    databases = exports["server_databases"]
    running_backups = backups.backup_progress(
        captures, exports["plan_cache"], databases, as_of
    )
    progress = store.publish("running_backups", running_backups)
    sections = {
        Section(
            "running_backups",
            "Running backups",
            ["session_id"],
            when_empty="No backup is running.",
        ): progress,
        Section(
            "tasks",
            "Backup tasks",
            ["task_id", "row_id"],
            columns=tasks.drop("row_id", "server").columns,
        ): tasks,
    }
    servers = (
        databases.select("server")
        .union(progress.select("server"))
        .union(tasks.select("server"))
        .distinct()
    )
    subject = concat(F.col("server"), " : Internal Backup Status Report")
    store.publish(
        "documents",
        render_html_documents(
            render_section_parts(servers.withColumn("subject", subject), sections)
        ),
    )
    return progress
