"""Session snapshot history with a short retention period."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators.retention import expiry_cutoff
from fleetlens.operators.sessions import SESSION_KEYS
from fleetlens.operators.snapshot import (
    SnapshotOptions,
    get_latest_logged_states,
    session_snapshot,
)
from fleetlens.operators.windows import prune_date_partitions
from fleetlens.plans.upkeep import count_writes_per_period
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import UNDATED_PERIOD, Table

RETENTION_DAYS = 3
SNAPSHOT_INPUTS = (
    "session_captures",
    "server_databases",
    "fleet_servers",
    "plan_cache",
    "agent_jobs",
)


def open_history(exports: Exports, output_dir: str) -> Table:
    return Table(exports.spark, f"{output_dir}/sessions", "captured_at")


def expire_history(
    history: Table,
    as_of: datetime,
    days: int = RETENTION_DAYS,
    servers: DataFrame | Collection[str] | None = None,
) -> None:
    """Delete rows older than midnight `days` days before `as_of`, optionally only for the given `servers`.

    Without `servers`, expired partitions are dropped without reading any rows. Otherwise, only those partitions
    are rewritten. Their old folders are then reported by `list_obsolete_folders`.
    """
    if history.time_column is None or history.grain in ("year", "month"):
        raise ValueError(
            f"{history.path} must be split by day or finer to expire by days"
        )
    cutoff_period = history.period_of(expiry_cutoff(as_of, days))
    if not (
        expired_periods := {
            period
            for period in count_writes_per_period(history)
            if UNDATED_PERIOD < period < cutoff_period
        }
    ):
        return
    if servers is None:
        retained_df = history.read(set())
    elif isinstance(servers, DataFrame):
        retained_df = history.read(expired_periods).join(servers, "server", "left_anti")
    else:
        retained_df = history.read(expired_periods).filter(
            ~F.col("server").isin(list(servers))
        )
    history.replace(retained_df, expired_periods)


def filter_retained_sessions(
    sessions: DataFrame, as_of: datetime, days: int | None
) -> DataFrame:
    """Return the rows captured within the retention window ending at `as_of`."""
    window = retention_window(as_of, days)
    return prune_date_partitions(sessions, *window).filter(
        F.col("captured_at").between(*map(moment, window))
    )


def retention_window(as_of: datetime, days: int | None) -> tuple[datetime, datetime]:
    return datetime.min if days is None else expiry_cutoff(as_of, days), as_of


def log_sessions(
    sessions: DataFrame,
    history: Table,
    as_of: datetime,
    days: int | None = RETENTION_DAYS,
) -> None:
    """Append new sessions with a `logged_at` timestamp, then delete expired rows.

    `sessions` may add columns to the schema; these are null for rows from earlier runs. If
    `days` is None, rows never expire.
    """
    periods = history.periods_between(*retention_window(as_of, days))
    history.append_new(
        filter_retained_sessions(sessions, as_of, days).withColumn(
            "logged_at", moment(as_of)
        ),
        SESSION_KEYS,
        periods,
    )
    if days is not None:
        expire_history(history, as_of, days)


def run_session_snapshot(
    exports: Exports,
    output_dir: str,
    as_of: datetime,
    options: SnapshotOptions = SnapshotOptions(),
    days: int | None = RETENTION_DAYS,
) -> DataFrame:
    """Log a snapshot of the captures in the retention window to the `sessions` table and return that table."""
    exports.require(*SNAPSHOT_INPUTS, between=retention_window(as_of, days))
    captures, *lookups = (exports[name] for name in SNAPSHOT_INPUTS)
    history = open_history(exports, output_dir)
    log_sessions(
        session_snapshot(
            filter_retained_sessions(captures, as_of, days), *lookups, options
        ),
        history,
        as_of,
        days,
    )
    return history.read()


def review_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest logged state of each request in the session history at `table_path`, with all columns."""
    return get_latest_logged_states(Table(spark, table_path).read())
