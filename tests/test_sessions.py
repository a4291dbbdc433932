from datetime import datetime
from decimal import Decimal

import pytest

from fleetlens.operators import blocking, sessions, snapshot
from fleetlens.operators.snapshot import (
    SessionThresholds,
    SleepingSessionMode,
    SnapshotOptions,
)
from fleetlens.queries import sessions as queries
from fleetlens.queries.plain_sql import load_sql_statement
from fleetlens.scratch import ScratchStorage
from tests.comparison import assert_matches_sql
from tests.fleet import JOB_A, ago, values


def test_blocking_pairs_contain_only_direct_blockers_in_same_capture(fleet):
    captures_df = fleet(
        "session_captures",
        {},
        {"blocked_by": 51},
        {"blocked_by": 52},
        {"blocked_by": 54},
        {"blocked_by": 99},
        {"blocked_by": 51, "captured_at": ago(minutes=1)},
    )
    assert values(
        blocking.get_blocking_pairs(captures_df), "session_id", "blocker_id"
    ) == [(52, 51), (53, 52), (54, 54)]
    assert values(
        blocking.resolve_blocking_chains(captures_df),
        "session_id",
        "head_session_id",
        "depth",
        "head_waiters",
    ) == [
        (52, 51, 1, 2),
        (53, 51, 2, 2),
    ]


def test_deadlock_cycle_starts_at_lowest_session_id(fleet):
    blocker_by_session = {51: 60, 60: 55, 55: 51, 7: 60, 8: 7}
    captures_df = fleet(
        "session_captures",
        *(
            {
                "session_id": session_id,
                "blocked_by": blocker_id,
                "wait_ms": 100 - session_id,
            }
            for session_id, blocker_id in blocker_by_session.items()
        ),
    )
    cycles_df = blocking.find_deadlock_cycles(captures_df)
    assert values(cycles_df, "cycle_path", "stuck_behind", "max_wait_ms") == [
        ("51 > 60 > 55", 2, 49)
    ]


def test_waits_sort_by_total_duration_and_show_max_duration(fleet):
    waits = [
        {"wait_type": wait_type, "wait_ms": wait_ms}
        for wait_type, wait_ms in [("A", 5), ("B", 3), ("B", 3), (None, 9), ("C", None)]
    ]
    captures_df = fleet(
        "session_captures",
        {"waiting_tasks": waits, "session_waits": waits},
        {"session_waits": []},
    )
    wait_summary_df = captures_df.select(
        sessions.current_waits().alias("now"),
        sessions.top_session_waits().alias("ever"),
    )
    assert values(wait_summary_df, "now", "ever") == [
        (None, None),
        ("B (3 ms) A (5 ms) ", "B (3 ms)"),
    ]


@pytest.fixture
def inputs(fleet):
    """Return the input DataFrames for a session snapshot.

    The captures contain an idle blocker, the session it blocks, an agent job, two idle sessions,
    a system session and the collector session.
    """
    task_space = {
        "user_alloc": 0,
        "user_dealloc": 16,
        "internal_alloc": 0,
        "internal_dealloc": 0,
    }
    captures_df = fleet(
        "session_captures",
        {
            "status": "sleeping",
            "process_sql_handle": b"1",
            "process_open_transactions": 2,
            "last_request_start": ago(seconds=61.9),
        },
        {
            "database_id": 5,
            "blocked_by": 51,
            "blocking_session_id": 0,
            "elapsed_ms": -1500,
            "task_space": [task_space, {}],
        },
        {
            "database_id": 5,
            "program_name": f"SQLAgent - TSQL JobStep (Job 0x{JOB_A.hex()} : Step 1)",
            "cpu_ms": 9000,
        },
        {"open_transactions": 1, "last_request_start": datetime(1900, 1, 1)},
        {},
        {"database_id": 5, "host_name": None},
        {"database_id": 5, "is_collector": True},
    )
    plan_cache_df = fleet("plan_cache", {"sql_handle": b"1", "batch_text": "UPDATE t"})
    return (
        captures_df,
        fleet("server_databases", {}),
        fleet("fleet_servers", {}),
        plan_cache_df,
        fleet("agent_jobs", {}),
    )


def test_idle_blocker_is_enriched_from_blocking_pair(inputs):
    snapshot_df = snapshot.session_snapshot(*inputs)
    columns = [
        "line_no",
        "session_id",
        "elapsed",
        "blocker_id",
        "query_text",
        "open_transactions",
        "wait_info",
    ]
    assert values(snapshot_df, *columns) == [
        (1, 51, "00:00:01:01:000", None, "UPDATE t", 2, None),
        (2, 52, "00:00:00:01:500", 51, "UPDATE t", 2, "LCK_M_X (0)"),
        (3, 53, "00:00:00:00:000", None, None, None, None),
    ]
    assert not {"outer_command", "live_plan_xml", "temp_mb"} & set(snapshot_df.columns)


@pytest.mark.parametrize(
    "sleeping, shown",
    [(SleepingSessionMode.IN_TRANSACTION, [54]), (SleepingSessionMode.ALL, [54, 55])],
)
def test_includes_sleeping_sessions_according_to_mode(inputs, sleeping, shown):
    sessions_df = snapshot.get_active_sessions(*inputs[:4], sleeping)
    assert values(sessions_df.filter("database_name = 'N/A'"), "session_id") == shown


def test_expert_snapshot_applies_thresholds_and_sort_order(inputs):
    options = SnapshotOptions(
        expert=True,
        minimums=SessionThresholds(elapsed_s=1, cpu_s=9),
        order="Request CPU Time",
    )
    assert values(
        snapshot.session_snapshot(*inputs, options),
        "line_no",
        "program_name",
        "temp_mb",
        "grant_time",
    ) == [
        (
            1,
            'SQLAgent - TSQL JobStep (Job "Nightly" : Step 1)',
            None,
            "Memory Not Granted",
        ),
        (2, None, Decimal("-0.13"), "Memory Not Granted"),
    ]


@pytest.mark.parametrize(
    "wait_ms, minimums, kept",
    [(999, {"blocking_s": 1}, 0), (1000, {"blocking_s": 2}, 4), (0, {}, 4)],
)
def test_blocked_seconds_are_truncated_per_waiter(fleet, wait_ms, minimums, kept):
    captures_df = fleet(
        "session_captures", {}, {}, *[{"blocked_by": 51, "wait_ms": wait_ms}] * 2
    )
    assert (
        snapshot.filter_sessions(
            captures_df,
            blocking.get_blocking_pairs(captures_df),
            SessionThresholds(**minimums),
        ).count()
        == kept
    )


def test_final_request_state_uses_latest_capture_in_raw_and_logged_history(
    fleet, inputs
):
    samples = [(9, 10, 1), (8, 10, 2), (8, 10, 2), (1, 2, 7)]
    captures_df = fleet(
        "session_captures",
        *(
            {
                "session_id": 51,
                "captured_at": ago(minutes=capture_age),
                "start_time": ago(minutes=request_age),
                "cpu_ms": cpu_ms,
            }
            for capture_age, request_age, cpu_ms in samples
        ),
    )
    snapshot_df = snapshot.session_snapshot(
        captures_df, *inputs[1:], SnapshotOptions(SleepingSessionMode.ALL, expert=True)
    )
    assert values(
        sessions.final_request_state(captures_df, fleet("plan_cache")),
        "cpu_ms",
        "captures",
    ) == [(2, 2), (7, 1)]
    assert values(snapshot.get_latest_logged_states(snapshot_df), "cpu_ms") == [2, 7]


def test_each_sort_key_ranks_expected_session_first(fleet):
    grant = {
        "query_cost": 1.0,
        "requested_kb": 1,
        "granted_kb": 1,
        "used_kb": 1,
        "ideal_kb": 1,
    }
    task_space = {
        "user_alloc": 999,
        "user_dealloc": 0,
        "internal_alloc": 0,
        "internal_dealloc": 0,
    }
    defaults = {
        "login_name": "M",
        "program_name": "M",
        "client_interface_name": "M",
        "database_id": 5,
        "workload_group": 1,
    }
    overrides_by_sort_key = {
        "no such key": {"elapsed_ms": 9},
        "database_name": {"database_id": 6},
        "login_name": {"login_name": "a"},
        "program_name": {"program_name": None},
        "client_interface_name": {"client_interface_name": "a"},
        "workload_group_name": {"workload_group": 2},
        "resource_pool_name": {"workload_group": 3},
        "request_cpu_time": {"cpu_ms": 9},
        "request_logical_reads": {"logical_reads": 9},
        "request_physical_reads": {"physical_reads": 9},
        "request_writes": {"page_writes": 9},
        "session_cpu": {"session_cpu_ms": 5},
        "session_logical_reads": {"session_logical_reads": 5},
        "session_physical_reads": {"session_physical_reads": 5},
        "session_writes": {"session_page_writes": 5},
        "open_transaction_count": {"open_transactions": 9},
        "is_implicit_transaction": {
            "transaction_names": [None, "Implicit_Transaction"]
        },
        "transaction_isolation_level": {"isolation_level": 4},
        "deadlock_priority": {"deadlock_priority": 9},
        "tempdb_allocations_mb": {"task_space": [task_space]},
        "memory_usage": {"memory_usage": 9},
        "query_cost": {"memory_grant": {**grant, "query_cost": 9.0}},
        "requested_memory_kb": {"memory_grant": {**grant, "requested_kb": 9}},
        "grant_memory_kb": {"memory_grant": {**grant, "granted_kb": 9}},
        "query_memory_grant_used_memory_kb": {"memory_grant": {**grant, "used_kb": 9}},
        "ideal_memory_kb": {"memory_grant": {**grant, "ideal_kb": 9}},
        "session_id": {},
    }
    captures_df = fleet(
        "session_captures",
        {**defaults, "session_id": 1},
        *({**defaults, **overrides} for overrides in overrides_by_sort_key.values()),
    )
    workload_groups = [
        {"group_id": group_id, "pool_id": pool_id, "name": name}
        for group_id, pool_id, name in [(1, 1, "M"), (2, 1, "a"), (3, 2, "M")]
    ]
    servers_df = fleet(
        "fleet_servers",
        {"workload_groups": workload_groups, "pools": [{"pool_id": 1, "name": "M"}]},
    )
    databases_df = fleet(
        "server_databases", {}, {"database_id": 6, "database_name": "accounts"}
    )
    enriched_df = sessions.with_transactions(
        sessions.with_database(captures_df, databases_df)
    )
    enriched_df = sessions.with_resources(enriched_df, fleet("plan_cache"), servers_df)

    ranked_df = snapshot.rank_sessions(
        enriched_df,
        captures_df,
        **{f"rank_{i}": key for i, key in enumerate(overrides_by_sort_key)},
    )
    rows_by_session = {row.session_id: row for row in ranked_df.collect()}
    assert [
        key
        for i, key in enumerate(overrides_by_sort_key)
        if rows_by_session[52 + i][f"rank_{i}"] != 1
    ] == []


def test_logged_expert_snapshot_matches_component_queries(spark, sample_folder):
    join_keys = "server, captured_at, session_id"
    columns = [
        "query_text",
        "wait_info",
        "isolation",
        "temp_mb",
        "max_dop",
        "pool_name",
        "job_name",
    ]
    component_queries = [
        "session_threshold_filter",
        "session_wait_info",
        "session_transactions",
        "session_resources",
        "job_program_names",
    ]
    expected_sql = f"""
        SELECT {join_keys}, {", ".join(columns)}, coalesce(grant_state, 'N/A') AS grant_state
        FROM ({load_sql_statement("session_snapshot")})
        {" ".join(f"JOIN ({load_sql_statement(name)}) USING ({join_keys})" for name in component_queries)}
        LEFT JOIN ({load_sql_statement("session_memory_grants")}) USING ({join_keys})
    """
    snapshot_df = queries.session_snapshot_expert(spark, sample_folder).filter(
        "database_name <> 'N/A'"
    )
    assert_matches_sql(
        snapshot_df.select(*sessions.SESSION_KEYS, *columns, "grant_state"),
        expected_sql,
        sample_folder,
    )


def test_blocking_chains_do_not_broadcast_unbounded_capture_data(fleet, monkeypatch):
    intermediate_dfs = []
    original_store = ScratchStorage.store
    monkeypatch.setattr(
        ScratchStorage,
        "store",
        lambda scratch, df: intermediate_dfs.append(df) or original_store(scratch, df),
    )
    chains_df = blocking.resolve_blocking_chains(
        fleet("session_captures", {}, {"blocked_by": 51}, {"blocked_by": 52})
    )
    assert values(chains_df, "session_id", "head_session_id", "depth") == [
        (52, 51, 1),
        (53, 51, 2),
    ]
    assert "Broadcast" not in "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*intermediate_dfs, chains_df]
    )
