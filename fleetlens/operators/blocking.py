"""Session blocking analysis within a capture: blocking pairs, blocking chains and deadlocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import concat_ordered
from fleetlens.operators.graphs import find_cycles, find_roots
from fleetlens.operators.keyed import CAPTURE_KEYS, join_summary
from fleetlens.operators.sessions import SESSION_KEYS
from fleetlens.session import materialize

NOT_BLOCKED = 0


def get_blocking_pairs(captures: DataFrame) -> DataFrame:
    """Return one row per waiter whose blocker is in the same capture, with blocker details and waiter metrics."""
    waiters = captures.filter(F.col("blocked_by") != NOT_BLOCKED).select(
        *SESSION_KEYS,
        F.col("blocked_by").alias("blocker_id"),
        F.rtrim("last_wait_type").alias("wait_type"),
        "wait_ms",
        F.col("session_cpu_ms").alias("cpu_ms"),
        "physical_io",
        "memory_usage",
    )
    blockers = captures.select(
        *CAPTURE_KEYS,
        F.col("session_id").alias("blocker_id"),
        F.col("process_database_id").alias("database_id"),
        "last_batch",
        F.col("process_open_transactions").alias("open_transactions"),
        F.col("process_sql_handle").alias("sql_handle"),
    )
    pairs = waiters.distinct().join(
        blockers.distinct().hint("merge"), [*CAPTURE_KEYS, "blocker_id"]
    )
    return pairs.select(*SESSION_KEYS, *blockers.columns[2:], *waiters.columns[4:])


def with_blocking_pair(
    sessions: DataFrame, pairs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add a `pair` struct to each session from the output of `get_blocking_pairs`.

    Uses the pair in which the session is the waiter, falling back to that of the longest-waiting session it blocks.
    `extra_columns` names additional columns of `pairs` to include in the struct.
    """
    detail_columns = [
        "blocker_id",
        "database_id",
        "open_transactions",
        "sql_handle",
        "wait_type",
        "wait_ms",
        *extra_columns,
    ]
    pair_members = pairs.select(
        *CAPTURE_KEYS,
        *detail_columns,
        F.col("session_id").alias("waiter_id"),
        F.posexplode(F.array("session_id", "blocker_id")).alias("side", "member_id"),
    )
    sort_key = F.struct("side", -F.col("wait_ms"), "waiter_id")
    session_pairs = pair_members.groupBy(
        *CAPTURE_KEYS, F.col("member_id").alias("session_id")
    ).agg(
        F.min_by(
            F.struct((F.col("side") == 0).alias("is_waiter"), *detail_columns), sort_key
        ).alias("pair")
    )
    return sessions.join(session_pairs, SESSION_KEYS, "left")


def _build_wait_edges(captures: DataFrame) -> DataFrame:
    """Build the wait-for graph, with an edge from each waiter to its blocker. Self-blocking sessions get no edge."""
    return (
        get_blocking_pairs(captures)
        .filter(F.col("session_id") != F.col("blocker_id"))
        .select(
            *CAPTURE_KEYS,
            F.col("session_id").alias("node"),
            F.col("blocker_id").alias("target"),
            "wait_ms",
        )
    )


def resolve_blocking_chains(captures: DataFrame) -> DataFrame:
    """Resolve each waiter's head blocker, which is null for sessions in or blocked by a deadlock."""
    chains = find_roots(_build_wait_edges(captures).drop("wait_ms"), CAPTURE_KEYS)
    head_blockers = (
        chains.dropna(subset="root")
        .groupBy(*CAPTURE_KEYS, "root")
        .agg(F.count("*").alias("head_waiters"))
    )
    return join_summary(
        chains.hint("merge"), head_blockers, [*CAPTURE_KEYS, "root"]
    ).select(
        *CAPTURE_KEYS,
        F.col("node").alias("session_id"),
        F.col("target").alias("blocker_id"),
        F.col("root").alias("head_session_id"),
        F.col("hops").cast("int").alias("depth"),
        "head_waiters",
        F.col("root").isNull().alias("is_deadlocked"),
    )


def find_deadlock_cycles(captures: DataFrame) -> DataFrame:
    """Return each deadlock cycle with its path from the lowest session ID and the number of other sessions it blocks."""
    edges = materialize(_build_wait_edges(captures))
    deadlocked = find_cycles(edges, CAPTURE_KEYS).join(
        edges.hint("merge"), [*CAPTURE_KEYS, "node"]
    )
    hops = F.col("hops_to_lowest")
    cycles = (
        deadlocked.filter(hops.isNotNull())
        .groupBy(*CAPTURE_KEYS, "cycle")
        .agg(
            concat_ordered(
                F.col("node").cast("string"), F.struct(hops > 0, -hops), " > "
            ).alias("cycle_path"),
            F.count("*").cast("int").alias("cycle_length"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
    blocked_counts = deadlocked.groupBy(*CAPTURE_KEYS, "cycle").agg(
        F.count_if(hops.isNull()).alias("stuck_behind")
    )
    return cycles.join(blocked_counts, [*CAPTURE_KEYS, "cycle"]).select(
        *CAPTURE_KEYS,
        F.col("cycle").alias("first_session_id"),
        "cycle_path",
        "cycle_length",
        "stuck_behind",
        "max_wait_ms",
    )
