from fleetlens.operators import workload
from fleetlens.queries import sessions
from fleetlens.queries.plain_sql import load_sql_statement
from tests.comparison import assert_matches_sql
from tests.fleet import JOB_A, ago, values

START = ago(days=9)


def test_request_usage_is_delta_from_last_non_null_value_regardless_of_age(
    fleet, small_limits
):
    readings = [
        (ago(days=8), 100),
        (ago(hours=3), None),
        (ago(hours=2), 250),
        (ago(hours=1), 40),
    ] * 2
    captures = fleet(
        "session_captures",
        *(
            {"session_id": 1, "start_time": START, "captured_at": ts, "cpu_ms": cpu_ms}
            for ts, cpu_ms in readings
        ),
    )
    usage = values(
        workload.compute_request_usage(captures), "captured_at", "cpu_ms", "page_writes"
    )
    assert [row[1:] for row in usage] == [(100, 0), (0, 0), (150, 0), (40, 0)]


def test_hourly_cpu_is_attributed_to_applications_and_jobs(fleet):
    program_name = f"SQLAgent - TSQL JobStep (Job 0x{JOB_A.hex()} : Step 1)"
    captures = fleet(
        "session_captures",
        *(
            {
                "start_time": START,
                "program_name": program_name,
                "database_id": 5,
                "cpu_ms": cpu_ms,
            }
            for cpu_ms in (10, 20)
        ),
        {"start_time": START, "cpu_ms": 10},
        {"start_time": START, "captured_at": ago(hours=1)},
        {"start_time": START, "cpu_ms": 99, "is_collector": True},
        {"cpu_ms": 99},
    )
    usage = workload.aggregate_hourly_usage(
        captures, fleet("server_databases", {}), fleet("agent_jobs", {})
    )
    assert values(usage, "cpu_pct", "application", "database_name", "requests") == [
        (None, None, "N/A", 1),
        (25, None, "N/A", 1),
        (75, "Nightly", "Sales", 2),
    ]


def test_regression_requires_mean_cpu_strictly_above_twice_exact_best_mean(fleet):
    large_cpu_ms = 2**55
    # Each statement's executions as (plan, cpu_ms) pairs, oldest first.
    executions_by_hash = {
        b"twice": [(1, 10), (2, 20)],
        b"single": [(1, 10), (1, 99)],
        b"improved": [(2, 99), (1, 10)],
        b"tied": [(3, 10), (2, 10), (4, 11), (1, 20), (1, 21)],
        b"close": [
            (1, large_cpu_ms + 1),
            (2, large_cpu_ms),
            (2, large_cpu_ms + 1),
            (3, 2 * large_cpu_ms + 2),
        ],
        b"unmeasured": [(1, 10), (2, None)],
    }
    captures = fleet(
        "session_captures",
        *(
            {
                "sql_handle": b"s",
                "query_hash": query_hash,
                "plan_handle": bytes([plan]),
                "cpu_ms": cpu_ms,
                "start_time": START,
            }
            for query_hash, executions in executions_by_hash.items()
            for plan, cpu_ms in executions
        ),
    )
    regressions = workload.find_plan_regressions(captures, fleet("plan_cache"))
    assert values(
        regressions, "current_plan", "current_executions", "best_plan", "eviction_hint"
    ) == [
        ("01", 2, "02", "DBCC FREEPROCCACHE (0x01);"),
        ("03", 1, "02", "DBCC FREEPROCCACHE (0x03);"),
    ]


def test_sample_regressions_match_reference_sql_and_plan_parameters(
    spark, sample_folder
):
    regressions = sessions.plan_regressions(spark, sample_folder)
    metrics = regressions.drop("current_parameters", "best_parameters")
    assert_matches_sql(
        metrics, load_sql_statement("parts/regressed_plans"), sample_folder
    )
    parameters_by_plan = {
        row[:3]: row.parameter_info
        for row in sessions.plan_parameters(spark, sample_folder).collect()
    }
    rows = regressions.collect()
    assert any(row.current_parameters for row in rows)
    for row, plan in ((row, plan) for row in rows for plan in ("current", "best")):
        assert row[f"{plan}_parameters"] == parameters_by_plan.get(
            (row.server, row.sql_handle, row[f"{plan}_plan"])
        )
