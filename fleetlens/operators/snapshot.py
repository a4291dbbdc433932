"""Build the session snapshot: activity per server and capture, with configurable filtering and sorting."""

from __future__ import annotations

from dataclasses import astuple, dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.functions.numbers import PAGES_PER_MB, integer_divide
from fleetlens.functions.times import duration_label
from fleetlens.operators import sessions as facts
from fleetlens.operators.blocking import (
    NOT_BLOCKED,
    get_blocking_pairs,
    with_blocking_pair,
)
from fleetlens.operators.keyed import CAPTURE_KEYS, join_summary, join_lookup
from fleetlens.operators.ordered import detect_skewed_groups, with_row_numbers
from fleetlens.operators.replication import read_intent_databases
from fleetlens.operators.sessions import SESSION_KEYS, request_or_session_counter
from fleetlens.operators.statements import (
    PLAN_KEYS,
    cached_plans,
    eviction_command,
    outer_command,
    with_live_parameters,
    with_statement,
)
from fleetlens.sources.schemas import PLAN_STATISTICS

DEFAULT_ORDER = "elapsed time"


class SleepingSessionMode(Enum):
    """Controls which sleeping sessions (no running request and not involved in blocking) are included."""

    NONE = "none"
    IN_TRANSACTION = "in-transaction"
    ALL = "all"


@dataclass(frozen=True)
class SessionThresholds:
    """Session filter thresholds. A session is kept if it meets any of them.

    A value of 0 disables a threshold; if all are disabled, every session is kept.
    `blocking_s` applies per capture: if total blocked time meets it, all sessions in that capture are kept.
    """

    elapsed_s: int = 0
    cpu_s: int = 0
    logical_reads: int = 0
    physical_reads: int = 0
    page_writes: int = 0
    temp_mb: int = 0
    requested_kb: int = 0
    blocking_s: int = 0


@dataclass(frozen=True)
class SnapshotOptions:
    """Snapshot output options. `expert` adds resource, memory grant and plan statistics."""

    sleeping: SleepingSessionMode = SleepingSessionMode.NONE
    outer_command: bool = False
    live_plan: bool = False
    actual_parameters: bool = False
    expert: bool = False
    minimums: SessionThresholds = field(default_factory=SessionThresholds)
    order: str = DEFAULT_ORDER


def get_monitored_sessions(
    captures: DataFrame, databases: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return deduplicated user sessions with database details, excluding requests on readable secondaries."""
    return _filter_to_monitored_databases(
        facts.get_user_sessions(captures), captures, databases, servers
    )


def _filter_to_monitored_databases(
    sessions: DataFrame, captures: DataFrame, databases: DataFrame, servers: DataFrame
) -> DataFrame:
    excluded_databases = read_intent_databases(databases, servers)
    return facts.with_database(
        sessions.join(excluded_databases, ["server", "database_id"], "left_anti"),
        databases,
        captures,
    )


def get_active_sessions(
    captures: DataFrame,
    databases: DataFrame,
    servers: DataFrame,
    plan_cache: DataFrame,
    sleeping_mode: SleepingSessionMode = SleepingSessionMode.NONE,
) -> DataFrame:
    """Return active sessions, plus any sleeping sessions selected by `sleeping_mode`.

    Adds `elapsed`, `blocker_id`, `database_name` and `query_text`.

    A blocker is often idle inside an open transaction. It has no running request, so its
    database, transaction count and statement come from its blocking pair.
    """
    # Join blocking pairs first, while the sessions are still partitioned by the deduplication key.
    blocking_pairs = facts.with_database(get_blocking_pairs(captures), databases)
    paired_sessions = with_blocking_pair(
        facts.get_user_sessions(captures), blocking_pairs, "database_name"
    )
    pair = F.col("pair")
    reported_blocker_id = F.col("blocking_session_id")
    pair_blocker_id = F.when(
        reported_blocker_id.isNotNull() & pair["is_waiter"], pair["blocker_id"]
    )
    enriched_sessions = _filter_to_monitored_databases(
        paired_sessions, captures, databases, servers
    ).withColumns(
        {
            "elapsed": duration_label(facts.elapsed_millis()),
            "blocker_id": F.coalesce(
                pair_blocker_id, F.nullif(reported_blocker_id, F.lit(NOT_BLOCKED))
            ),
            "database_name": F.coalesce("database_name", pair["database_name"]),
            "open_transactions": F.coalesce(
                "open_transactions", pair["open_transactions"]
            ),
            "_handle": F.coalesce("sql_handle", pair["sql_handle"]),
        }
    )
    is_active = F.col("database_name").isNotNull()
    filters_by_mode = {
        SleepingSessionMode.NONE: is_active,
        SleepingSessionMode.IN_TRANSACTION: is_active
        | (F.col("open_transactions") >= 1),
        SleepingSessionMode.ALL: F.lit(True),
    }
    return (
        with_statement(
            enriched_sessions.filter(filters_by_mode[sleeping_mode]),
            plan_cache,
            "_handle",
        )
        .withColumnRenamed("statement_text", "query_text")
        .fillna(facts.NOT_APPLICABLE, ["database_name"])
        .drop("_handle")
    )


def filter_sessions(
    sessions: DataFrame,
    blocking_pairs: DataFrame,
    thresholds: SessionThresholds,
    captures: DataFrame | None = None,
) -> DataFrame:
    """Keep sessions that meet any threshold, recording the reason in `by_own_use`, `by_blocking` and `blocked_s`.

    Pass the sessions' raw `captures` to make skew detection cheaper.
    """
    metric_thresholds = [
        (F.abs("elapsed_ms"), thresholds.elapsed_s * 1000),
        (request_or_session_counter("cpu_ms"), thresholds.cpu_s * 1000),
        (request_or_session_counter("logical_reads"), thresholds.logical_reads),
        (F.col("session_physical_reads"), thresholds.physical_reads),
        (request_or_session_counter("page_writes"), thresholds.page_writes),
        (F.col("memory_grant.requested_kb"), thresholds.requested_kb),
        (facts.temp_pages(), thresholds.temp_mb * PAGES_PER_MB),
    ]
    meets_usage_threshold = F.lit(False)
    for metric, threshold in metric_thresholds:
        if threshold > 0:
            meets_usage_threshold |= metric >= threshold

    blocking_totals = blocking_pairs.groupBy(*CAPTURE_KEYS).agg(
        F.sum(integer_divide(F.col("wait_ms"), 1000)).alias("blocked_s")
    )
    skewed_groups = detect_skewed_groups(
        sessions if captures is None else captures, CAPTURE_KEYS
    )
    flagged_sessions = (
        join_lookup(
            sessions.withColumn("by_own_use", is_true(meets_usage_threshold)),
            blocking_totals,
            CAPTURE_KEYS,
            ["session_id"],
            groups=skewed_groups,
        )
        .fillna(0, ["blocked_s"])
        .withColumn(
            "by_blocking",
            (F.col("blocked_s") >= thresholds.blocking_s) & (thresholds.blocking_s > 0),
        )
    )
    return (
        flagged_sessions.filter(F.col("by_own_use") | F.col("by_blocking"))
        if max(astuple(thresholds)) > 0
        else flagged_sessions
    )


def sort_key(name: str) -> Column:
    """Convert a user-supplied sort key to a sort expression.

    Name columns sort ascending and all others descending. Unknown keys fall back to elapsed time.
    """
    name_columns = {
        "database_name": "database_name",
        "login_name": "login_name",
        "program_name": "program_name",
        "client_interface_name": "client_interface_name",
        "workload_group_name": "group_name",
        "resource_pool_name": "pool_name",
    }
    counter_columns = {
        "request_cpu_time": "cpu_ms",
        "request_logical_reads": "logical_reads",
        "request_physical_reads": "physical_reads",
        "request_writes": "page_writes",
    }
    metric_columns = {
        "session_id": "session_id",
        "session_cpu": "session_cpu_ms",
        "session_logical_reads": "session_logical_reads",
        "session_physical_reads": "session_physical_reads",
        "session_writes": "session_page_writes",
        "open_transaction_count": "open_transactions",
        "is_implicit_transaction": "is_implicit",
        "transaction_isolation_level": "isolation_level",
        "deadlock_priority": "deadlock_priority",
        "tempdb_allocations_mb": "temp_mb",
        "memory_usage": "memory_usage",
        "query_cost": "memory_grant.query_cost",
        "requested_memory_kb": "memory_grant.requested_kb",
        "grant": "memory_grant.granted_kb",
        "grant_memory_kb": "memory_grant.granted_kb",
        "query_memory_grant_used_memory_kb": "memory_grant.used_kb",
        "ideal_memory_kb": "memory_grant.ideal_kb",
    }
    key = name.lower().replace(" ", "_")
    if key in name_columns:
        return F.lower(name_columns[key]).asc()
    if key in counter_columns:
        return request_or_session_counter(counter_columns[key]).desc()
    return (
        F.desc(metric_columns[key])
        if key in metric_columns
        else facts.elapsed_millis().desc()
    )


def rank_sessions(
    sessions: DataFrame, captures: DataFrame, **sort_keys: str
) -> DataFrame:
    """Rank `sessions` within each capture, adding a 1-based row number column for each entry in `sort_keys`."""
    sort_orders = {
        column: [sort_key(key), "session_id"] for column, key in sort_keys.items()
    }
    return with_row_numbers(
        sessions, detect_skewed_groups(captures, CAPTURE_KEYS), **sort_orders
    )


def session_snapshot(
    captures: DataFrame,
    databases: DataFrame,
    servers: DataFrame,
    plan_cache: DataFrame,
    agent_jobs: DataFrame,
    options: SnapshotOptions = SnapshotOptions(),
) -> DataFrame:
    """Build the full snapshot, with each session's rank within its capture in `line_no`.

    Thresholds and sort keys may reference expert columns that are not in the output. Query plans are
    the largest column, so they are joined last, after filtering and ranking.
    """
    sessions = get_active_sessions(
        captures, databases, servers, plan_cache, options.sleeping
    )
    if options.minimums != SessionThresholds():
        sessions = filter_sessions(
            sessions, get_blocking_pairs(captures), options.minimums, captures
        )
    sessions = facts.with_job_program(
        facts.with_transactions(facts.with_waits(sessions)), agent_jobs, captures
    )
    sessions = sessions.withColumn("program_name", F.col("resolved_program"))
    sessions = facts.with_resources(sessions, plan_cache, servers, captures)
    if options.expert:
        sessions = facts.with_memory_grant(sessions, captures)
    sessions = join_summary(
        rank_sessions(sessions, captures, line_no=options.order),
        cached_plans(plan_cache),
        PLAN_KEYS,
    )

    columns = _basic_columns()
    if options.outer_command:
        columns.append(outer_command())
    if options.live_plan:
        columns.append("live_plan_xml")
    if options.actual_parameters:
        sessions = with_live_parameters(sessions)
        columns.append("live_parameter_info")
    return sessions.select(*columns, *(_expert_columns() if options.expert else []))


def select_request_states(active_sessions: DataFrame) -> DataFrame:
    """Select the columns that `get_latest_logged_states` needs from the output of `get_active_sessions`.

    This is a lightweight alternative to the expert snapshot.
    """
    counter_columns = ["cpu_ms", *facts.PAGE_COUNTERS]
    return active_sessions.select(
        *SESSION_KEYS,
        "database_name",
        "start_time",
        "status",
        "elapsed",
        "blocker_id",
        "query_text",
        "open_transactions",
        "wait_resource",
        "host_name",
        "login_name",
        "memory_grant.request_time",
        F.hex("sql_handle").alias("sql_handle"),
        *counter_columns,
        *(f"session_{name}" for name in counter_columns),
    )


def get_latest_logged_states(
    history: DataFrame, snippet_length: int = 1000
) -> DataFrame:
    """Return the latest row per request from a history of expert snapshots or `select_request_states` output.

    Adds the request's capture count as `captures`, a `query_snippet`, and the page counters in MB.
    """
    request_keys = [
        "server",
        "session_id",
        "database_name",
        "request_time",
        "start_time",
        "sql_handle",
    ]
    latest_row = F.max_by(F.struct(*history.columns), "captured_at").alias("last")
    requests = history.groupBy(*request_keys).agg(
        latest_row, F.count("*").alias("captures")
    )
    return requests.select("last.*", "captures").withColumns(
        {
            "cpu_ms": request_or_session_counter("cpu_ms"),
            "query_snippet": F.substring("query_text", 1, snippet_length),
            **facts.page_megabytes(),
        }
    )


def _basic_columns() -> list[Column | str]:
    return [
        *SESSION_KEYS,
        "line_no",
        "elapsed",
        "blocker_id",
        "database_name",
        "query_text",
        "plan_xml",
        "parameter_info",
        "memory_grant.query_cost",
        "status",
        "wait_info",
        "wait_resource",
        "top_session_waits",
        "open_transactions",
        "is_implicit",
        "nt_domain",
        "host_name",
        "login_name",
        "nt_user_name",
        "program_name",
        "job_name",
    ]


def _expert_columns() -> list[Column | str]:
    grant_fields = [
        "dop",
        "request_time",
        "requested_kb",
        "granted_kb",
        "required_kb",
        "used_kb",
        "ideal_kb",
        "is_small",
        "timeout_sec",
    ]
    semaphore_fields = [
        "target_kb",
        "total_kb",
        "available_kb",
        "granted_kb",
        "used_kb",
        "grantees",
        "waiters",
        "timeouts",
    ]
    return [
        "client_interface_name",
        "login_time",
        "start_time",
        "cpu_ms",
        *facts.PAGE_COUNTERS,
        "session_cpu_ms",
        *(f"session_{name}" for name in facts.PAGE_COUNTERS),
        "temp_mb",
        "memory_usage",
        "remaining_ms",
        "percent_complete",
        "deadlock_priority",
        "isolation",
        "group_name",
        "pool_name",
        *PLAN_STATISTICS,
        *(f"memory_grant.{name}" for name in grant_fields),
        *(
            f"grant_labels.{name}"
            for name in ("grant_state", "grant_time", "next_candidate")
        ),
        *(
            F.col(f"grant_labels.{name}").alias(f"grant_{name}")
            for name in ("wait_order", "wait_ms")
        ),
        "semaphore_id",
        *(
            F.col(f"semaphore.{name}").alias(f"semaphore_{name}")
            for name in semaphore_fields
        ),
        *(
            F.col(f"grant_labels.{name}").alias(f"semaphore_{name}")
            for name in ("max_target_kb", "forced_grants")
        ),
        *(
            F.hex(name).alias(name)
            for name in ("query_hash", "sql_handle", "plan_handle")
        ),
        "start_offset",
        "end_offset",
        eviction_command("plan_handle").alias("evict_plan_command"),
    ]
