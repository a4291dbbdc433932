"""Queries for server sessions, their statements and execution plans, and blocking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import (
    blocking,
    sessions,
    sketches,
    snapshot,
    statements,
    workload,
)
from fleetlens.operators.sessions import SESSION_KEYS, deduplicate_sessions
from fleetlens.plans.collectors import collect_caller_sketches
from fleetlens.plans.session_history import (
    log_sessions,
    open_history,
    review_sessions,
    run_session_snapshot,
)
from fleetlens.queries.defaults import AS_OF, HEAVY_USAGE_THRESHOLDS
from fleetlens.session import materialize, new_work_dir
from fleetlens.sources.exports import Exports
from fleetlens.sources.schemas import PLAN_STATISTICS


def _read_session_captures(spark: SparkSession, folder: str) -> DataFrame:
    return Exports(spark, folder)["session_captures"]


def _get_active_sessions(exports: Exports) -> DataFrame:
    return snapshot.get_active_sessions(
        exports["session_captures"],
        exports["server_databases"],
        exports["fleet_servers"],
        exports["plan_cache"],
    )


def session_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the core snapshot columns for each capture: session, database, statement, elapsed time and blocker."""
    return _get_active_sessions(Exports(spark, folder)).select(
        *SESSION_KEYS,
        "elapsed",
        "blocker_id",
        "database_name",
        "query_text",
        "open_transactions",
        "status",
        "wait_resource",
        "host_name",
        "login_name",
    )


def session_snapshot_expert(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return all snapshot columns for each capture's high-usage or heavily blocked sessions, ordered by CPU."""
    exports = Exports(spark, folder)
    last_captured_at = (
        exports["session_captures"].agg(F.max("captured_at")).first()[0] or AS_OF
    )
    options = snapshot.SnapshotOptions(
        sleeping=snapshot.SleepingSessionMode.IN_TRANSACTION,
        outer_command=True,
        live_plan=True,
        actual_parameters=True,
        expert=True,
        minimums=HEAVY_USAGE_THRESHOLDS,
        order="request cpu time",
    )
    return run_session_snapshot(
        exports,
        new_work_dir(spark, "expert-snapshot"),
        last_captured_at,
        options,
        days=None,
    )


def session_history_logging(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the session history after three daily runs and a retry, with `outer_command` added in the second run."""
    exports = Exports(spark, folder)
    history = open_history(exports, new_work_dir(spark, "session-history"))
    detail_columns = ["database_name", "status", "login_name", "start_time", "cpu_ms"]
    sessions_df = (
        snapshot.get_monitored_sessions(
            exports["session_captures"],
            exports["server_databases"],
            exports["fleet_servers"],
        )
        .select(*SESSION_KEYS, *detail_columns, statements.outer_command())
        .fillna(sessions.NOT_APPLICABLE, ["database_name"])
    )
    log_sessions(sessions_df.drop("outer_command"), history, as_of - timedelta(days=2))
    for run_time in (as_of - timedelta(days=1), as_of, as_of):
        log_sessions(sessions_df, history, run_time)
    return history.read().select(
        *SESSION_KEYS, "logged_at", *detail_columns, "outer_command"
    )


def session_history_review(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each request's latest state after logging two days before `as_of`, at `as_of`, and twice 12 hours later."""
    exports = Exports(spark, folder)
    evening = as_of + timedelta(hours=12)
    history = open_history(exports, new_work_dir(spark, "session-review"))
    request_states = materialize(
        snapshot.select_request_states(_get_active_sessions(exports))
    )
    for run_time in (as_of - timedelta(days=2), as_of, evening, evening):
        log_sessions(request_states, history, run_time)
    return review_sessions(spark, history.path).select(
        *SESSION_KEYS,
        "logged_at",
        "captures",
        "database_name",
        "start_time",
        "status",
        "elapsed",
        "blocker_id",
        "cpu_ms",
        "query_snippet",
        *sessions.page_megabytes(),
    )


def session_wait_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's current waits and top cumulative waits."""
    captures = _read_session_captures(spark, folder)
    sessions_df = blocking.with_blocking_pair(
        deduplicate_sessions(captures), blocking.get_blocking_pairs(captures)
    )
    return sessions.with_waits(sessions_df).select(
        *SESSION_KEYS, "current_waits", "top_session_waits", "wait_info"
    )


def session_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's isolation level and whether it is in an implicit transaction."""
    exports = Exports(spark, folder)
    captures = _read_session_captures(spark, folder)
    sessions_df = sessions.with_database(
        deduplicate_sessions(captures), exports["server_databases"], captures
    )
    return sessions.with_transactions(sessions_df).select(
        *SESSION_KEYS, "is_implicit", "isolation"
    )


def job_program_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's program name, with job IDs resolved to job names."""
    exports = Exports(spark, folder)
    captures = _read_session_captures(spark, folder)
    sessions_df = sessions.with_job_program(
        deduplicate_sessions(captures), exports["agent_jobs"], captures
    )
    return sessions_df.select(*SESSION_KEYS, "job_name", "resolved_program")


def session_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's CPU, I/O and temp space usage, plan statistics, workload group and resource pool."""
    exports = Exports(spark, folder)
    captures = _read_session_captures(spark, folder)
    lookups = exports["plan_cache"], exports["fleet_servers"]
    usage_df = sessions.with_resources(
        deduplicate_sessions(captures), *lookups, captures
    )
    return usage_df.select(
        *SESSION_KEYS,
        "cpu_ms",
        *sessions.PAGE_COUNTERS,
        "temp_mb",
        "group_name",
        "pool_name",
        *PLAN_STATISTICS,
    )


def session_memory_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each memory grant with the state of its resource semaphore."""
    captures = _read_session_captures(spark, folder)
    return sessions.with_memory_grant(
        deduplicate_sessions(captures.filter(F.col("memory_grant").isNotNull())),
        captures,
    ).select(
        *SESSION_KEYS,
        *(
            f"memory_grant.{name}"
            for name in ("query_cost", "dop", "requested_kb", "granted_kb", "used_kb")
        ),
        *(
            f"grant_labels.{name}"
            for name in (
                "grant_state",
                "grant_time",
                "wait_order",
                "wait_ms",
                "next_candidate",
            )
        ),
        "semaphore.available_kb",
        "semaphore.waiters",
        "grant_labels.max_target_kb",
        "grant_labels.forced_grants",
    )


def session_threshold_filter(
    spark: SparkSession,
    folder: str,
    minimums: snapshot.SessionThresholds = HEAVY_USAGE_THRESHOLDS,
) -> DataFrame:
    """Return user sessions that meet a resource threshold or belong to a heavily blocked capture."""
    captures = _read_session_captures(spark, folder)
    user_sessions = sessions.get_user_sessions(captures)
    filtered_df = snapshot.filter_sessions(
        user_sessions, blocking.get_blocking_pairs(captures), minimums, captures
    )
    return filtered_df.select(*SESSION_KEYS, "by_own_use", "by_blocking", "blocked_s")


def session_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each capture's user sessions by elapsed time, CPU, memory grant and login."""
    rank_orders = {
        "default_rank": "elapsed time",
        "cpu_rank": "Request CPU Time",
        "grant_rank": "grant",
        "login_rank": "login_name",
    }
    captures = _read_session_captures(spark, folder)
    sort_columns = [
        "elapsed_ms",
        "last_request_start",
        "cpu_ms",
        "session_cpu_ms",
        "memory_grant",
        "login_name",
    ]
    user_sessions = sessions.get_user_sessions(captures).select(
        *SESSION_KEYS, *sort_columns
    )
    return snapshot.rank_sessions(user_sessions, captures, **rank_orders).select(
        *SESSION_KEYS, *rank_orders
    )


def final_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last captured state of each request."""
    exports = Exports(spark, folder)
    return sessions.final_request_state(
        exports["session_captures"], exports["plan_cache"]
    )


def request_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running statement and outer command of each captured request."""
    exports = Exports(spark, folder)
    requests = deduplicate_sessions(
        exports["session_captures"].filter(F.col("sql_handle").isNotNull())
    )
    return statements.with_statement(requests, exports["plan_cache"]).select(
        *SESSION_KEYS, "statement_text", statements.outer_command()
    )


def plan_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compiled parameter values of each cached plan."""
    handles = (F.hex(name).alias(name) for name in ("sql_handle", "plan_handle"))
    return statements.cached_plans(Exports(spark, folder)["plan_cache"]).select(
        "server", *handles, "parameter_count", "parameter_info"
    )


def live_plan_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Compare compiled and actual parameter values in live plans."""
    live_plans = deduplicate_sessions(
        _read_session_captures(spark, folder).filter(F.col("live_plan_xml").isNotNull())
    )
    return statements.with_live_parameters(live_plans).select(
        *SESSION_KEYS,
        *(
            F.col(f"live_{name}").alias(name)
            for name in ("parameter_count", "changed_count", "parameter_info")
        ),
    )


def top_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each server's top ten statements by CPU usage."""
    return statements.top_statements(_read_session_captures(spark, folder))


def workload_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each server's hourly CPU and I/O by database, login and application."""
    exports = Exports(spark, folder)
    return workload.aggregate_hourly_usage(
        exports["session_captures"], exports["server_databases"], exports["agent_jobs"]
    )


def plan_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find statements whose current plan uses more than twice the CPU of another of their plans."""
    exports = Exports(spark, folder)
    return workload.find_plan_regressions(
        exports["session_captures"], exports["plan_cache"]
    )


def blocking_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return blocked sessions paired with their direct blockers."""
    return blocking.get_blocking_pairs(
        _read_session_captures(spark, folder)
    ).withColumn("sql_handle", F.hex("sql_handle"))


def blocking_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each blocked session with the head blocker of its chain."""
    return blocking.resolve_blocking_chains(_read_session_captures(spark, folder))


def deadlock_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find cycles of sessions that block each other."""
    return blocking.find_deadlock_cycles(_read_session_captures(spark, folder))


def approx_elapsed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail request durations per server and across the fleet."""
    return sketches.elapsed_percentiles(_read_session_captures(spark, folder))


def approx_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct workstation and statement counts per client from stored daily sketches."""
    daily_sketches = collect_caller_sketches(
        Exports(spark, folder), new_work_dir(spark, "caller-sketches")
    )
    return sketches.estimate_distinct_callers(daily_sketches)
