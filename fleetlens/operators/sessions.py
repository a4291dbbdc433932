"""Enrich captured sessions. Every `with_*` function adds columns without adding or dropping rows.

If the sessions' raw `captures` are provided, lookup joins detect skewed keys from those instead, which is cheaper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true, code_to_label
from fleetlens.functions.numbers import PAGES_PER_MB, array_sum, rounded_ratio
from fleetlens.functions.text import concat, array_join_or_null
from fleetlens.functions.times import seconds_between, twelve_hour_label
from fleetlens.operators.jobs import get_existing_jobs
from fleetlens.operators.keyed import CAPTURE_KEYS, join_lookup
from fleetlens.operators.ordered import detect_skewed_groups
from fleetlens.operators.statements import BATCH_KEYS, with_statement
from fleetlens.session import fits_broadcast

SESSION_KEYS = [*CAPTURE_KEYS, "session_id"]
PAGE_COUNTERS = ["logical_reads", "physical_reads", "page_writes"]

# Display labels for the engine's isolation levels and for missing memory grant values.
ISOLATION_LEVELS = {
    0: "Unspecified",
    1: "Read Uncommitted",
    2: "Read Committed",
    3: "Repeatable Read",
    4: "Serializable",
    5: "Snapshot",
}
COMMITTED_SNAPSHOT = "Read Committed Snapshot Isolation"
UNKNOWN_ISOLATION = "WHAT HAVE YOU DONE?"
NOT_APPLICABLE = "N/A"
NOT_GRANTED = "Memory Not Granted"
SMALL_QUERY_SEMAPHORE = "Small Query Resource Semaphore"

# Position and length of the `0x`-prefixed hex job ID in a job step's program name.
_JOB_MARK_AT, _JOB_MARK_LENGTH = 30, 34


def deduplicate_sessions(captures: DataFrame) -> DataFrame:
    return captures.dropDuplicates(SESSION_KEYS)


def get_user_sessions(captures: DataFrame) -> DataFrame:
    """Return deduplicated sessions, excluding the collector's session and system sessions (which have no host)."""
    return deduplicate_sessions(
        captures.filter(~F.col("is_collector") & F.col("host_name").isNotNull())
    )


def elapsed_millis() -> Column:
    """Return the request's elapsed time in milliseconds, or null if the session has never run a request.

    For idle sessions, use the time since the last request started, at whole-second precision.
    """
    idle_seconds = F.greatest(
        seconds_between(F.col("last_request_start"), F.col("captured_at")), F.lit(0)
    )
    return F.when(
        F.year("last_request_start") != 1900,
        F.coalesce(F.abs("elapsed_ms"), idle_seconds * 1000),
    )


def request_or_session_counter(counter: str) -> Column:
    """Return the running request's counter, falling back to the session total when idle."""
    return F.coalesce(counter, f"session_{counter}")


def page_megabytes() -> dict[str, Column]:
    """Return the request and session page counters converted to MB, keyed by output column name."""
    return {
        **{
            f"{name}_mb": request_or_session_counter(name) / PAGES_PER_MB
            for name in PAGE_COUNTERS
        },
        **{
            f"session_{name}_mb": F.col(f"session_{name}") / PAGES_PER_MB
            for name in PAGE_COUNTERS
        },
    }


def temp_pages() -> Column:
    """Sum net tempdb pages across the request's tasks; null if no task reported all four counters."""

    def add_net_pages(acc: Column, task: Column) -> Column:
        net_pages = (
            task["user_alloc"]
            - task["user_dealloc"]
            + task["internal_alloc"]
            - task["internal_dealloc"]
        )
        return F.coalesce(acc + net_pages, acc, net_pages)

    return F.aggregate("task_space", F.lit(None).cast("long"), add_net_pages)


def _format_wait_items(waits_column: str, threshold_ms: int | None = None) -> Column:
    """Return one `TYPE (<max wait> ms)` string per wait type, sorted by total wait time descending."""
    valid_waits = F.filter(
        waits_column,
        lambda wait: wait["wait_type"].isNotNull() & wait["wait_ms"].isNotNull(),
    )

    def summarize_wait_type(wait_type: Column) -> Column:
        wait_times = F.filter(
            waits_column,
            lambda wait: (wait["wait_type"] == wait_type) & wait["wait_ms"].isNotNull(),
        )["wait_ms"]
        return F.struct(
            (-array_sum(wait_times)).alias("minus_ms"),
            wait_type.alias("name"),
            F.array_max(wait_times).alias("longest"),
        )

    summaries = F.sort_array(
        F.transform(F.array_distinct(valid_waits["wait_type"]), summarize_wait_type)
    )
    if threshold_ms is not None:
        summaries = F.filter(
            summaries, lambda summary: -summary["minus_ms"] > threshold_ms
        )
    return F.transform(
        summaries,
        lambda summary: concat(summary["name"], " (", summary["longest"], " ms)"),
    )


def current_waits() -> Column:
    """Format the current waits of the session's tasks, with a trailing space after each item."""
    return concat(array_join_or_null(_format_wait_items("waiting_tasks"), " "), " ")


def top_session_waits(top_n: int = 5, threshold_ms: int = 5) -> Column:
    """Format the session's top wait types by total wait time since it connected."""
    return array_join_or_null(
        F.slice(_format_wait_items("session_waits", threshold_ms), 1, top_n), ", "
    )


def with_waits(paired_sessions: DataFrame) -> DataFrame:
    """Add `current_waits`, `top_session_waits` and `wait_info`. Requires the blocking `pair` column."""
    blocking_wait = concat(F.col("pair.wait_type"), " (", F.col("pair.wait_ms"), ")")
    return paired_sessions.withColumns(
        {"current_waits": current_waits(), "top_session_waits": top_session_waits()}
    ).withColumn(
        "wait_info",
        F.when(
            F.col("status") != "sleeping", F.coalesce("current_waits", blocking_wait)
        ),
    )


def with_database(
    sessions: DataFrame, databases: DataFrame, captures: DataFrame | None = None
) -> DataFrame:
    """Add `database_name` and `is_read_committed_snapshot` from the request's database."""
    database_lookup = databases.select(
        "server", "database_id", "database_name", "is_read_committed_snapshot"
    )
    return _join_session_lookup(
        sessions, database_lookup, ["server", "database_id"], captures
    )


def _join_session_lookup(
    sessions: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    captures: DataFrame | None,
) -> DataFrame:
    skewed_groups = (
        None
        if captures is None or fits_broadcast(lookup)
        else detect_skewed_groups(captures, join_keys)
    )
    return join_lookup(
        sessions,
        lookup,
        join_keys,
        [name for name in SESSION_KEYS if name in sessions.columns],
        groups=skewed_groups,
    )


def with_transactions(sessions: DataFrame) -> DataFrame:
    """Add `is_implicit` and the `isolation` level name to the output of `with_database`."""
    isolation_level = F.col("isolation_level")
    return sessions.withColumns(
        {
            "is_implicit": is_true(
                F.exists(
                    "transaction_names",
                    lambda name: F.lower(name) == "implicit_transaction",
                )
            ),
            "isolation": F.coalesce(
                F.when(
                    (isolation_level == 2) & F.col("is_read_committed_snapshot"),
                    COMMITTED_SNAPSHOT,
                ),
                code_to_label(isolation_level, ISOLATION_LEVELS),
                F.lit(UNKNOWN_ISOLATION),
            ),
        }
    )


def with_job_program(
    sessions: DataFrame, agent_jobs: DataFrame, captures: DataFrame | None = None
) -> DataFrame:
    """Add `job_name` for sessions running a job step, and `resolved_program` with the job ID replaced by that name."""
    job_names = get_existing_jobs(agent_jobs).select(
        "server", F.lower(F.hex("job_id")).alias("_job"), "job_name"
    )
    quoted_job_name = concat('"', F.col("job_name"), '"')
    resolved_program = F.overlay(
        "program_name", quoted_job_name, _JOB_MARK_AT, _JOB_MARK_LENGTH
    )
    job_id_hex = F.lower(
        F.substring("program_name", _JOB_MARK_AT + 2, _JOB_MARK_LENGTH - 2)
    )
    job_key = {"_job": F.when(job_id_hex.rlike("^[0-9a-f]+$"), job_id_hex)}
    keyed_captures = None if captures is None else captures.withColumns(job_key)
    return (
        _join_session_lookup(
            sessions.withColumns(job_key), job_names, ["server", "_job"], keyed_captures
        )
        .withColumn("resolved_program", F.coalesce(resolved_program, "program_name"))
        .drop("_job")
    )


def with_resources(
    sessions: DataFrame,
    plan_cache: DataFrame,
    servers: DataFrame,
    captures: DataFrame | None = None,
) -> DataFrame:
    """Add `temp_mb`, the statement's plan statistics, and the workload's `group_name` and `pool_name`.

    CPU and page counters fall back to session totals for idle sessions.
    """
    statement_keys = [*BATCH_KEYS, "plan_handle", "start_offset", "end_offset"]
    query_stats = plan_cache.select(
        *BATCH_KEYS, F.inline("query_stats")
    ).dropDuplicates(statement_keys)
    workloads = servers.select("server", "pools", F.inline("workload_groups")).select(
        "server",
        F.col("group_id").alias("workload_group"),
        F.col("name").alias("group_name"),
        F.try_element_at(F.map_from_entries("pools"), F.col("pool_id")).alias(
            "pool_name"
        ),
    )
    session_usage = sessions.withColumns(
        {
            **{
                name: request_or_session_counter(name)
                for name in ["cpu_ms", *PAGE_COUNTERS]
            },
            "temp_mb": rounded_ratio(temp_pages(), PAGES_PER_MB),
        }
    )
    return _join_session_lookup(
        _join_session_lookup(
            session_usage, workloads, ["server", "workload_group"], captures
        ),
        query_stats,
        statement_keys,
        captures,
    )


def with_memory_grant(sessions: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each memory grant's resource `semaphore`, and display labels for both in `grant_labels`.

    Semaphores are server-wide and usually exported with the collector's session, so they are
    looked up in the unfiltered `captures`.
    """
    join_keys = [*CAPTURE_KEYS, "semaphore_id", "pool_id"]
    semaphores = (
        captures.select(*SESSION_KEYS, F.explode("semaphores").alias("semaphore"))
        .groupBy(
            *CAPTURE_KEYS,
            *(F.col(f"semaphore.{key}").alias(key) for key in join_keys[2:]),
        )
        .agg(F.min_by("semaphore", "session_id").alias("semaphore"))
    )
    grant = F.col("memory_grant")
    semaphore = F.col("semaphore")

    def to_label(value: Column, default: str) -> Column:
        return F.coalesce(value.cast("string"), F.lit(default))

    labels = F.struct(
        F.when(grant["grant_time"].isNull(), NOT_APPLICABLE)
        .when(
            grant["granted_kb"] < grant["requested_kb"],
            "Query Granted Less Than Query Requested",
        )
        .otherwise("Memory Request Granted")
        .alias("grant_state"),
        to_label(twelve_hour_label(grant["grant_time"]), NOT_GRANTED).alias(
            "grant_time"
        ),
        *(
            to_label(grant[name], NOT_APPLICABLE).alias(name)
            for name in ("wait_order", "wait_ms")
        ),
        to_label(
            code_to_label(grant["is_next_candidate"], {True: "Yes", False: "No"}),
            NOT_APPLICABLE,
        ).alias("next_candidate"),
        *(
            to_label(semaphore[name], SMALL_QUERY_SEMAPHORE).alias(name)
            for name in ("max_target_kb", "forced_grants")
        ),
    )
    keyed_sessions = sessions.withColumns({key: grant[key] for key in join_keys[2:]})
    sessions_with_semaphore = join_lookup(
        keyed_sessions,
        semaphores,
        join_keys,
        ["session_id"],
        groups=detect_skewed_groups(captures, CAPTURE_KEYS),
    )
    return sessions_with_semaphore.withColumn("grant_labels", labels)


def final_request_state(
    history: DataFrame, plan_cache: DataFrame, snippet_length: int = 1000
) -> DataFrame:
    """Return each request's latest capture, with page counters in MB. A session's idle rows count as one request."""
    request_keys = [
        "server",
        "session_id",
        "database_id",
        F.col("memory_grant.request_time"),
        "start_time",
        "sql_handle",
    ]
    mb_columns = [value.alias(name) for name, value in page_megabytes().items()]
    state = F.struct(
        "captured_at",
        "status",
        "elapsed_ms",
        "cpu_ms",
        "start_offset",
        "end_offset",
        *mb_columns,
    )
    latest_states = (
        deduplicate_sessions(history)
        .groupBy(*request_keys)
        .agg(
            F.count("*").alias("captures"),
            F.max_by(state, "captured_at").alias("state"),
        )
        .select(
            "server",
            "session_id",
            "captures",
            "database_id",
            "start_time",
            "sql_handle",
            "state.*",
        )
    )
    return with_statement(latest_states, plan_cache).select(
        *SESSION_KEYS,
        "captures",
        "database_id",
        "start_time",
        "status",
        "elapsed_ms",
        "cpu_ms",
        F.substring("statement_text", 1, snippet_length).alias("query_snippet"),
        *page_megabytes(),
    )
