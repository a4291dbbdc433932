"""Hourly digests of the error log, the event log and job steps: one document per server in `fleet_servers`.

Each job stores one run per clock hour in the `documents` table, so a rerun overwrites that hour's output.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import in_lookback_window
from fleetlens.operators import digests, jobs, logs
from fleetlens.operators.windows import filter_lookback_window
from fleetlens.plans.report_store import ReportStore
from fleetlens.session import materialize
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table


def run_error_digest(exports: Exports, output: str, as_of: datetime) -> DataFrame:
    """Publish an XML digest of the last hour's error log entries."""
    exports.require("fleet_servers", "log_lines", between=_one_hour_window(as_of))
    recent_df = filter_lookback_window(
        exports["log_lines"], "logged_at", as_of, hours=1
    )
    lines_df = digests.format_errors_as_xml(logs.get_distinct_error_entries(recent_df))
    parts_df = digests.build_digest_parts(
        lines_df, exports["fleet_servers"], digests.ERROR_DIGEST, sized_like=recent_df
    )
    return ReportStore(exports.spark, output, as_of, grain="hour").publish(
        "documents", parts_df
    )


def run_event_digest(
    exports: Exports,
    output: str,
    as_of: datetime,
    time_format: str = logs.EVENT_TIME_FORMAT,
    events: str | None = None,
) -> DataFrame:
    """Publish a text digest of the last hour's database-related system events.

    If `events` (the output folder of `load_event_files`) is set, events are read from it instead of the exports.
    The `unparsed_lines` table counts, per server, the lines exported in that hour that failed to parse.
    """
    exports.require(
        "fleet_servers",
        *([] if events else ["log_lines"]),
        between=_one_hour_window(as_of),
    )
    is_unparsed = F.col("verdict").isin("malformed", "bad_time") & in_lookback_window(
        "captured_at", as_of, hours=1
    )
    if events:
        tables = (
            Table(exports.spark, f"{events}/{name}")
            for name in ("events", "quarantine")
        )
        parsed_df, rejected_df = (
            table.read(table.periods_between(*_one_hour_window(as_of)))
            for table in tables
        )
        rejected_df = rejected_df.withColumn(
            "line_no", F.struct("file_name", "file_line")
        )
    else:
        recent_df = logs.filter_event_lines_in_window(
            exports["log_lines"], as_of, 1, time_format
        )
        validated_df = logs.parse_event_log(recent_df, time_format).filter(
            in_lookback_window("event_at", as_of, hours=1) | is_unparsed
        )
        parsed_df = rejected_df = materialize(validated_df.drop("line_text"))
    lines_df = digests.format_events_as_text(logs.recent_events(parsed_df, as_of))
    unparsed_counts_df = (
        rejected_df.filter(is_unparsed)
        .groupBy("server", "verdict")
        .agg(F.count_distinct("captured_at", "line_no").alias("line_count"))
    )
    return ReportStore(exports.spark, output, as_of, grain="hour").publish_all(
        {
            "documents": digests.build_digest_parts(
                lines_df, exports["fleet_servers"], digests.EVENT_DIGEST
            ),
            "unparsed_lines": unparsed_counts_df,
        }
    )["documents"]


def run_job_digest(exports: Exports, output: str, as_of: datetime) -> DataFrame:
    """Publish a JSON digest of the last hour's job steps."""
    exports.require("fleet_servers", "agent_jobs", "job_history")
    history_df = exports["job_history"]
    recent_df = jobs.decode_history(history_df).filter(
        jobs.started_within(as_of, hours=1)
    )
    lines_df = digests.format_job_steps_as_json(
        jobs.job_step_log(history_df, exports["agent_jobs"], as_of)
    )
    parts_df = digests.build_digest_parts(
        lines_df, exports["fleet_servers"], digests.JOB_DIGEST, sized_like=recent_df
    )
    return ReportStore(exports.spark, output, as_of, grain="hour").publish(
        "documents", parts_df
    )


def _one_hour_window(as_of: datetime) -> tuple[datetime, datetime]:
    return as_of - timedelta(hours=1), as_of
