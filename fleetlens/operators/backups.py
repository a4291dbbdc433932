"""Backup freshness, restore chains and the progress of running backups."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.functions.numbers import BYTES_PER_GB, BYTES_PER_MB, rounded_ratio
from fleetlens.functions.text import contains_ignore_case
from fleetlens.functions.times import (
    midnight,
    moment,
    try_add_interval,
    seconds_between,
)
from fleetlens.operators.keyed import (
    join_summary,
    broadcast_if_small,
    first_per_key,
    get_latest_capture,
)
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.operators.sessions import deduplicate_sessions, with_database
from fleetlens.operators.statements import BATCH_KEYS, with_statement
from fleetlens.session import store

FULL, DIFFERENTIAL, LOG = "D", "I", "L"
DATABASE_KEYS = ["server", "database_key"]

# The DBA utility database, which is not expected to be backed up.
ADMIN_DATABASES = ("DBADB",)

_PROGRESS_COLUMNS = [
    *BATCH_KEYS,
    "session_id",
    "captured_at",
    "database_id",
    "start_time",
    "request_status",
    "command",
    "percent_complete",
    "elapsed_ms",
    "remaining_ms",
    "start_offset",
    "end_offset",
]


def get_usable_backups(admin_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return backups completed by `as_of` whose media still exists, keyed by lowercase database name."""
    database_key = F.lower("database_name").alias("database_key")
    return (
        admin_log.filter(
            (F.col("kind") == "backup") & F.col("op_type").isin(FULL, DIFFERENTIAL, LOG)
        )
        .filter(F.col("media_set_id").isNotNull() & F.col("database_name").isNotNull())
        .filter(F.col("ended_at") <= moment(as_of))
        .select(
            "server", database_key, "row_id", "op_type", "ended_at", "compressed_bytes"
        )
    )


def _get_user_databases(databases: DataFrame, exclude: Collection[str]) -> DataFrame:
    database_key = F.lower("database_name")
    is_user_database = (F.col("database_id") > 4) & ~database_key.isin(
        [name.lower() for name in exclude]
    )
    return databases.filter(is_user_database).select(
        "server", "database_id", "database_name", database_key.alias("database_key")
    )


def get_latest_backups(
    databases: DataFrame,
    admin_log: DataFrame,
    as_of: datetime,
    exclude: Collection[str] = ADMIN_DATABASES,
) -> DataFrame:
    """Return the time and size of each user database's latest full, differential and log backup (null if missing)."""
    latest = (
        first_per_key(
            get_usable_backups(admin_log, as_of),
            [*DATABASE_KEYS, "op_type"],
            [F.desc("ended_at"), F.desc("row_id")],
        )
        .groupBy(*DATABASE_KEYS)
        .pivot("op_type", [FULL, DIFFERENTIAL, LOG])
        .agg(F.max("ended_at").alias("at"), F.max("compressed_bytes").alias("bytes"))
    )
    return (
        _get_user_databases(databases, exclude)
        .join(latest, DATABASE_KEYS, "left")
        .select(
            "server",
            "database_id",
            "database_name",
            F.col(f"{FULL}_at").alias("full_at"),
            rounded_ratio(F.col(f"{FULL}_bytes"), BYTES_PER_GB).alias("full_gb"),
            F.col(f"{DIFFERENTIAL}_at").alias("diff_at"),
            rounded_ratio(F.col(f"{DIFFERENTIAL}_bytes"), BYTES_PER_GB).alias(
                "diff_gb"
            ),
            F.col(f"{LOG}_at").alias("log_at"),
            rounded_ratio(F.col(f"{LOG}_bytes"), BYTES_PER_MB).alias("log_mb"),
        )
    )


def backup_freshness(
    databases: DataFrame,
    admin_log: DataFrame,
    as_of: datetime,
    full_days: int = 7,
    diff_days: int = 2,
    log_hours: int = 2,
    exclude: Collection[str] = ADMIN_DATABASES,
) -> DataFrame:
    """Flag missing or stale backups in the output of `get_latest_backups`.

    Age is the number of day or hour boundaries crossed, not the elapsed time.
    """
    cutoffs = {
        "full": midnight(as_of) - timedelta(days=full_days),
        "diff": midnight(as_of) - timedelta(days=diff_days),
        "log": midnight(as_of) + timedelta(hours=as_of.hour - log_hours),
    }
    stale_flags = {
        f"{kind}_stale": ~is_true(F.col(f"{kind}_at") >= moment(cutoff))
        for kind, cutoff in cutoffs.items()
    }
    return get_latest_backups(databases, admin_log, as_of, exclude).withColumns(
        stale_flags
    )


def backup_exposure(
    databases: DataFrame,
    admin_log: DataFrame,
    as_of: datetime,
    lookback_hours: float = 24,
    gap_threshold: timedelta = timedelta(hours=2),
    exclude: Collection[str] = ADMIN_DATABASES,
) -> DataFrame:
    """Find each user database's longest backup gap ending in the lookback window, a measure of potential data loss."""
    backups = get_usable_backups(admin_log, as_of)
    ended_at = F.col("ended_at")
    # Backups before the window share one group, since only the latest of them starts a relevant gap.
    recent_at = F.when(
        ended_at > moment(as_of - timedelta(hours=lookback_hours)), ended_at
    ).alias("recent_at")
    end_times = backups.groupBy(*DATABASE_KEYS, recent_at).agg(
        F.max(ended_at).alias("ended_at")
    )
    gap_end = F.coalesce("next_at", moment(as_of))
    gap_stats = (
        running(
            end_times,
            detect_skewed_groups(backups, DATABASE_KEYS),
            WindowColumns([ended_at.desc()], latest={"next_at": ended_at}),
        )
        .groupBy(*DATABASE_KEYS)
        .agg(
            F.max(ended_at).alias("last_backup_at"),
            F.min_by(ended_at, F.struct(ended_at - gap_end, ended_at)).alias(
                "worst_gap_start"
            ),
            F.max(seconds_between(ended_at, gap_end)).alias("worst_gap_s"),
            F.count_if(gap_end - ended_at > F.lit(gap_threshold)).alias("long_gaps"),
        )
    )
    return (
        _get_user_databases(databases, exclude)
        .join(gap_stats, DATABASE_KEYS, "left")
        .drop("database_key")
    )


def restore_chains(admin_log: DataFrame, as_of: datetime) -> DataFrame:
    """Build each database's restore sequence: latest full backup, latest differential after it, then all later logs."""
    backups = get_usable_backups(admin_log, as_of)
    op_type = F.col("op_type")
    ended_at = F.col("ended_at")
    base_backup_times = (
        backups.filter(op_type != LOG)
        .groupBy(*DATABASE_KEYS)
        .agg(
            F.max(F.when(op_type == FULL, ended_at)).alias("full_at"),
            F.max(ended_at).alias("base_at"),
        )
        .dropna(subset="full_at")
    )
    full_at = F.col("full_at")
    base_at = F.col("base_at")
    is_required = (
        F.when(op_type == FULL, ended_at == full_at)
        .when(op_type == DIFFERENTIAL, (ended_at == base_at) & (ended_at > full_at))
        .otherwise(ended_at > base_at)
    )
    required_backups = join_summary(
        backups, base_backup_times, DATABASE_KEYS, "inner"
    ).filter(is_required)
    restore_steps = first_per_key(
        required_backups, [*DATABASE_KEYS, "ended_at"], [F.desc("row_id")]
    )
    size_bytes = F.coalesce("compressed_bytes", F.lit(0))
    window_columns = WindowColumns(
        [ended_at], position="step_no", sums={"bytes_before": size_bytes}
    )
    return running(
        restore_steps, detect_skewed_groups(backups, DATABASE_KEYS), window_columns
    ).select(
        "server",
        F.col("database_key").alias("database_name"),
        F.col("step_no").cast("int"),
        "row_id",
        op_type,
        ended_at,
        (F.col("bytes_before") + size_bytes).alias("chain_bytes"),
    )


def backup_progress(
    captures: DataFrame, plan_cache: DataFrame, databases: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the backups running in each server's latest session capture, with progress and estimated finish time."""
    running_backups = deduplicate_sessions(
        get_latest_capture(captures, as_of).filter(
            contains_ignore_case(F.col("command"), "BACKUP")
        )
    )
    running_backups = store(running_backups.select(*_PROGRESS_COLUMNS), "backups")
    remaining_ms = F.col("remaining_ms")
    # Few batches belong to a backup, so filter out the rest before their SQL text is shuffled.
    batches = plan_cache.join(
        broadcast_if_small(running_backups.select(*BATCH_KEYS)), BATCH_KEYS, "left_semi"
    )
    return with_statement(with_database(running_backups, databases), batches).select(
        "server",
        "session_id",
        "start_time",
        "request_status",
        "command",
        "database_name",
        F.col("percent_complete").try_cast("decimal(18,2)"),
        try_add_interval(
            F.col("captured_at"), remaining_ms, timedelta(milliseconds=1)
        ).alias("finish_at"),
        rounded_ratio(F.col("elapsed_ms"), 60_000).alias("elapsed_min"),
        rounded_ratio(remaining_ms, 60_000).alias("remaining_min"),
        rounded_ratio(remaining_ms, 3_600_000).alias("remaining_hours"),
        F.coalesce("statement_text", F.lit("")).alias("statement_text"),
    )


def backup_tasks(admin_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each server's latest backup task list exported at or before `as_of`."""
    return (
        get_latest_capture(admin_log.filter(F.col("kind") == "task"), as_of)
        .select(
            "row_id",
            "server",
            "captured_at",
            "task_id",
            F.col("op_type").alias("task_type"),
            "database_name",
            "percent_complete",
            "duration_mins",
            "lifecycle",
            "last_updated",
        )
        .fillna("", ["task_type", "database_name", "lifecycle"])
    )
