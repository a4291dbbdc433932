"""CLI subcommands. Most map directly to a job; the rest are thin wrappers that build a job's arguments."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import capacity, jobs
from fleetlens.operators.logs import EVENT_TIME_FORMAT
from fleetlens.operators.snapshot import (
    DEFAULT_ORDER,
    SessionThresholds,
    SleepingSessionMode,
    SnapshotOptions,
)
from fleetlens.plans import (
    alerts,
    archival,
    backup_report,
    collectors,
    cpu_rollup,
    database,
    findings,
    health_report,
    ingest,
    layout,
    log_digests,
    raw_files,
    session_history,
    size_report,
    upkeep,
)
from fleetlens.plans.report_store import ReportStore
from fleetlens.queries.index import QUERIES
from fleetlens.sources.catalog import run_statements, format_sql_script
from fleetlens.sources.exports import BATCH_BYTES, Exports
from fleetlens.sources.latest import INDEXED_SERIES
from fleetlens.sources.table import Table
from fleetlens.streaming.alerts import stream_alerts, stream_blocking_episodes
from fleetlens.streaming.batches import await_all
from fleetlens.streaming.logs import stream_job_status, stream_log_digest
from fleetlens.streaming.polls import stream_counter, stream_metric_summary
from fleetlens.streaming.waits import (
    stream_closed_wait_hours,
    stream_wait_health,
    stream_wait_intervals,
)

# Job name -> (start function, streaming input exports, static input exports).
STREAMS = {
    "wait-intervals": (stream_wait_intervals, ["wait_stats"], []),
    "wait-health": (stream_wait_health, ["wait_stats"], []),
    "closed-wait-hours": (stream_closed_wait_hours, ["wait_stats"], []),
    "ple": (stream_counter, ["host_polls"], []),
    "metric-summary": (stream_metric_summary, ["host_polls"], []),
    "alerts": (stream_alerts, ["storage_snapshots", "host_polls"], []),
    "blocking-episodes": (stream_blocking_episodes, ["slow_queries"], []),
    "log-digest": (stream_log_digest, ["log_lines", "job_history"], ["agent_jobs"]),
    "job-status": (stream_job_status, ["job_history"], []),
}


def run_query(
    exports: Exports, query: str, as_of: datetime, output: str | None = None
) -> None:
    """Run a predefined query; write its result to a new Parquet directory, or show its first rows."""
    if exports != Exports(exports.spark, exports.folder):
        raise ValueError(
            "Ready-made queries read Parquet exports; --format does not apply."
        )
    time_args = {"as_of": as_of, "day": as_of.date()}
    query_params = inspect.signature(QUERIES[query]).parameters
    df = QUERIES[query](
        exports.spark,
        exports.folder,
        **{key: time_args[key] for key in time_args if key in query_params},
    )
    _write_or_show(df, output)


def review_session_history(
    spark: SparkSession, table: str, output: str | None = None
) -> None:
    """List the latest state of each request in a history of expert-mode snapshots."""
    _write_or_show(session_history.review_sessions(spark, table), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def run_stream(
    exports: Exports,
    job: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int = BATCH_BYTES,
    delay: timedelta | None = None,
    most_ahead: timedelta | None = None,
) -> None:
    """Run a streaming job until stopped or, without --every, until all available data is processed."""
    start_stream, stream_names, static_names = STREAMS[job]
    watermark_args = {
        name: value
        for name, value in {"delay": delay, "most_ahead": most_ahead}.items()
        if value is not None
    }
    if not watermark_args.keys() <= inspect.signature(start_stream).parameters.keys():
        raise ValueError(
            f"Job {job} has no watermark; --delay and --most-ahead do not apply."
        )
    inputs = [
        *(exports.stream(name, batch_bytes) for name in stream_names),
        *(exports[name] for name in static_names),
    ]
    start_stream(*inputs, output, every, **watermark_args).awaitTermination()


def partition_exports(
    exports: Exports,
    output: str,
    every: timedelta | None = None,
    time_format: str = EVENT_TIME_FORMAT,
    batch_bytes: int = BATCH_BYTES,
    buckets: int | None = None,
    only: Sequence[str] = layout.DATED_EXPORTS,
) -> None:
    """Incrementally copy time-series exports into date partitions, and index their captures."""
    copy_queries = [
        layout.partition_export(
            exports, name, output, every, time_format, batch_bytes, buckets
        )
        for name in only
    ]
    if every is None:
        await_all(copy_queries)
    partitioned = Exports(exports.spark, output)
    series_names = (
        name for name in INDEXED_SERIES if INDEXED_SERIES[name].export in only
    )
    await_all(
        [
            *copy_queries,
            *(
                layout.index_captures(partitioned, name, every, batch_bytes)
                for name in series_names
            ),
        ]
    )


def take_session_snapshot(
    exports: Exports,
    output: str,
    as_of: datetime,
    days: int = session_history.RETENTION_DAYS,
    sleeping: SleepingSessionMode = SleepingSessionMode.NONE,
    show: Sequence[str] = (),
    minimums: Sequence[tuple[str, int]] = (),
    order: str = DEFAULT_ORDER,
) -> None:
    """Write a snapshot of each server's sessions to a history table, with retention set by --days."""
    options = SnapshotOptions(
        sleeping,
        minimums=SessionThresholds(**dict(minimums)),
        order=order,
        **dict.fromkeys(show, True),
    )
    session_history.run_session_snapshot(exports, output, as_of, options, days)


def list_shrink_candidates(
    exports: Exports,
    output: str,
    as_of: datetime,
    free_pct: float = capacity.SHRINK_FREE_PCT,
) -> None:
    """List database files whose free space exceeds the target in the `candidates` table."""
    exports.require("storage_snapshots")
    candidates = capacity.shrink_candidates(
        exports.latest("storage_snapshots", as_of), as_of, free_pct
    )
    ReportStore(exports.spark, output, as_of).publish("candidates", candidates)


def watch_blackout(
    exports: Exports,
    output: str,
    names: Sequence[str] = jobs.ARCHIVAL_JOBS,
    window: tuple[time, time] = jobs.BLACKOUT_WINDOW,
) -> None:
    """Append polls that found a job running during its blackout window to the `violations` table."""
    exports.require("agent_jobs", "fleet_servers")
    violations = jobs.find_jobs_in_blackout(
        exports["agent_jobs"], exports["fleet_servers"], names, window
    )
    Table(exports.spark, f"{output}/violations", "captured_at").append_new(
        violations, [*jobs.JOB_KEYS, "captured_at"]
    )


def import_table(
    spark: SparkSession, files: str, table: str, time_column: str, grain: str = "month"
) -> None:
    """Append plain Parquet files to a table, so that its rows can be archived or expired."""
    Table(spark, table, time_column, grain).append(spark.read.parquet(files))


def archive_table(
    spark: SparkSession,
    table: str,
    archive: str,
    audit: str,
    time_column: str,
    as_of: datetime,
    months: int = 3,
) -> None:
    """Move rows past the retention period to the archive table, or resume an interrupted run."""
    source = Table(spark, table)
    target = Table(spark, archive, time_column, source.grain)
    row_count = archival.archive_rows(
        source, target, archival.AuditTrail(spark, audit), time_column, as_of, months
    )
    print(f"Archived {row_count} rows.")


def expire_table(
    spark: SparkSession,
    table: str,
    as_of: datetime,
    days: int = session_history.RETENTION_DAYS,
    servers: Sequence[str] | None = None,
) -> None:
    """Delete history rows past the retention period, for all servers or the given ones."""
    session_history.expire_history(Table(spark, table), as_of, days, servers)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact a table's small data directories, and print the obsolete ones."""
    target = Table(spark, table)
    upkeep.compact(target)
    print(*upkeep.list_obsolete_folders(target), sep="\n")


def register_table(spark: SparkSession, table: str, name: str) -> None:
    """Register a table's current snapshot as a view, and print the DDL to recreate it in another session."""
    statements = upkeep.build_view_ddl(Table(spark, table), name)
    run_statements(spark, statements)
    print(format_sql_script(statements), end="")


def update_database(
    exports: Exports,
    location: str,
    as_of: datetime,
    days: int = session_history.RETENTION_DAYS,
    name: str = database.DATABASE_NAME,
) -> None:
    """Load new data into the monitoring database, and print the directories of expired sessions."""
    database.update_database(exports, location, as_of, days, name, reclaim=print)


def query_database(
    spark: SparkSession,
    location: str,
    sql: str,
    output: str | None = None,
    name: str = database.DATABASE_NAME,
) -> None:
    """Run SQL on the monitoring database; write the result to a new Parquet directory, or show its first rows."""
    database.MonitoringDatabase(spark, location, name).register()
    _write_or_show(spark.sql(sql), output)


COMMANDS: dict[str, Callable[..., object]] = {
    "health-report": health_report.run_health_report,
    "daily-cycle": health_report.run_daily_cycle,
    "update-findings": findings.update_findings,
    "size-report": size_report.run_size_report,
    "backup-report": backup_report.run_backup_report,
    "archival-report": archival.run_archival_report,
    "audit-report": archival.run_audit_report,
    "error-digest": log_digests.run_error_digest,
    "event-digest": log_digests.run_event_digest,
    "job-digest": log_digests.run_job_digest,
    "low-disk-alert": alerts.run_low_disk_alert,
    "availability-alerts": alerts.run_availability_alerts,
    "blackout-watch": watch_blackout,
    "shrink-candidates": list_shrink_candidates,
    "session-snapshot": take_session_snapshot,
    "review-sessions": review_session_history,
    "collect-waits": collectors.collect_waits,
    "collect-counter": collectors.collect_counter,
    "collect-job-runs": collectors.archive_job_runs,
    "collect-shrinks": collectors.audit_file_shrinks,
    "collect-callers": collectors.collect_caller_sketches,
    "refresh-backup-tasks": backup_report.refresh_backup_tasks,
    "merge-cpu-rollup": cpu_rollup.merge_cpu_rollup,
    "load-events": ingest.load_event_log,
    "load-event-files": raw_files.load_event_files,
    "load-drive-files": raw_files.load_drive_files,
    "load-polls": ingest.ingest_polls,
    "partition-exports": partition_exports,
    "import-table": import_table,
    "archive": archive_table,
    "expire": expire_table,
    "compact": compact_table,
    "register": register_table,
    "update-database": update_database,
    "query-database": query_database,
    "stream": run_stream,
    "query": run_query,
}
