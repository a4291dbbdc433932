from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetlens import Table
from fleetlens.operators.sketches import estimate_distinct_callers
from fleetlens.plans import collectors, cpu_rollup, session_history, upkeep
from fleetlens.sources import arrivals
from fleetlens.sources.arrivals import unseen_rows
from tests.fleet import (
    NOW,
    FleetBuilder,
    ago,
    create_df,
    make_ple_counter,
    started,
    values,
)
from tests.stops import corrupt_files, stopped_after


def test_wait_collection_resumes_from_stored_counters_after_failure(fleet, output):
    fleet.deliver("wait_stats", {"captured_at": ago(days=1), "wait_ms": 1000})
    collectors.collect_waits(fleet.exports, output)
    fleet.deliver("wait_stats", {"wait_ms": 4000, "tasks": 2})
    with stopped_after(writes=1):
        collectors.collect_waits(fleet.exports, output)
    for _ in range(2):
        assert values(collectors.collect_waits(fleet.exports, output), "wait_s") == [
            1,
            3,
        ]


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_late_wait_capture_is_merged_in_event_time_order(fleet, output, writes):
    def make_capture(days_ago, wait_s):
        return {
            "captured_at": ago(days=days_ago),
            "wait_ms": 1000 * wait_s,
            "tasks": wait_s,
        }

    fleet.deliver("wait_stats", make_capture(40, 1), make_capture(1, 7))
    collectors.collect_waits(fleet.exports, output)
    fleet.deliver(
        "wait_stats", make_capture(20, 3), make_capture(40, 1), make_capture(0, 15)
    )
    with stopped_after(writes):
        collectors.collect_waits(fleet.exports, output)
    assert values(
        collectors.collect_waits(fleet.exports, output), "captured_at", "wait_s"
    ) == [
        (ago(days=40), 1),
        (ago(days=20), 2),
        (ago(days=1), 4),
        (NOW, 8),
    ]


def test_in_order_captures_are_ranked_without_lookup(spark, fleet, output):
    fleet.deliver("wait_stats", {"captured_at": ago(hours=1), "wait_ms": 1000})
    collectors.collect_waits(fleet.exports, output)
    fleet.deliver("wait_stats", *[{"wait_ms": 4000, "tasks": 2}] * 2)
    with patch.object(Table, "matching", side_effect=AssertionError):
        for _ in range(2):
            history_df = collectors.collect_waits(fleet.exports, output)
    assert values(history_df, "wait_s") == [1, 3]
    assert "Join" not in history_df._jdf.queryExecution().optimizedPlan().toString()


def test_captures_with_null_keys_or_no_top_waits_are_fully_reranked_on_new_rows(
    fleet, output
):
    early_time, idle_time = ago(hours=2), ago(hours=1)
    captures = [
        {"server": None, "captured_at": early_time},
        {"server": "b", "captured_at": None},
    ]
    fleet.deliver(
        "wait_stats",
        *({**capture, "wait_ms": 1000} for capture in captures),
        {"captured_at": idle_time, "wait_ms": 0}
    )
    collectors.collect_waits(fleet.exports, output)
    updated_captures = [*captures, {"captured_at": idle_time}, {"server": "c"}]
    fleet.deliver(
        "wait_stats",
        *(
            {**capture, "wait_type": "OTHER", "wait_ms": 3000}
            for capture in updated_captures
        )
    )
    assert values(
        collectors.collect_waits(fleet.exports, output),
        "server",
        "captured_at",
        "percentage",
    ) == [
        (None, early_time, 25),
        (None, early_time, 75),
        ("a", idle_time, 100),
        ("b", None, 25),
        ("b", None, 75),
        ("c", NOW, 100),
    ]


def test_only_partially_processed_files_are_reread(spark, fleet, output):
    def read_wait_times(max_wait_ms):
        with unseen_rows(
            fleet.exports,
            "wait_stats",
            Table(spark, output),
            F.col("wait_ms") <= max_wait_ms,
        ) as df:
            return values(df, "wait_ms")

    fleet.deliver("wait_stats", {"wait_ms": 1})
    fleet.deliver("wait_stats", {"wait_ms": 2}, {"wait_ms": 3})
    assert [read_wait_times(max_wait_ms) for max_wait_ms in (2, 3, 3)] == [
        [1, 2],
        [2, 3],
        [],
    ]


@pytest.mark.parametrize("most_named", [10, 1])
def test_loads_file_names_with_special_characters_and_skips_processed_files(
    fleet, output, monkeypatch, most_named
):
    monkeypatch.setattr(arrivals, "MOST_NAMED_FILES", most_named)
    processed_file = fleet.deliver(
        "host_polls", {"counters": [make_ple_counter(0)]}, file_name="polls[0].parquet"
    )
    collectors.collect_counter(fleet.exports, output)
    if most_named > 1:
        corrupt_files([processed_file])
    for index, name in enumerate(
        ["polls[1].parquet", "a b+c%41.parquet", "{x,y}*?#.parquet"], start=1
    ):
        fleet.deliver(
            "host_polls",
            {"captured_at": ago(days=index), "counters": [make_ple_counter(index)]},
            file_name=name,
        )
    assert values(collectors.collect_counter(fleet.exports, output), "ple") == [
        0,
        1,
        2,
        3,
    ]


def test_counter_history_accepts_late_polls_and_drops_duplicates(fleet, output):
    fleet.deliver("host_polls", {"counters": [make_ple_counter(7)]})
    collectors.collect_counter(fleet.exports, output)
    fleet.deliver(
        "host_polls",
        {"counters": [make_ple_counter(7)]},
        {"captured_at": ago(days=9), "counters": [make_ple_counter(3)]},
    )
    assert values(collectors.collect_counter(fleet.exports, output), "ple") == [3, 7]


def test_counter_history_append_reads_new_polls_once(fleet, output):
    stored_poll = {"counters": [make_ple_counter(7)]}
    undated_poll = {"captured_at": None, "counters": [make_ple_counter(1)]}
    fleet.deliver("host_polls", stored_poll, undated_poll)
    collectors.collect_counter(fleet.exports, output)
    polls_file = fleet.deliver(
        "host_polls",
        stored_poll,
        undated_poll,
        *[{"server": None, "counters": [make_ple_counter(3)]}] * 2,
        {}
    )
    original_unstored = Table.unstored

    def corrupt_then_look_up(*args):
        corrupt_files([polls_file])
        return original_unstored(*args)

    with patch.object(Table, "unstored", corrupt_then_look_up):
        assert values(collectors.collect_counter(fleet.exports, output), "ple") == [
            1,
            3,
            7,
        ]


def test_archived_job_run_keeps_first_seen_timestamp(fleet, output):
    fleet.deliver("agent_jobs", {})
    fleet.deliver("job_history", started(ago(days=3)), started(ago(hours=1)))
    for as_of in (ago(days=2), ago(days=1), NOW):
        archive_df = collectors.archive_job_runs(fleet.exports, output, as_of)
    assert values(archive_df, "row_id", "archived_at") == [(1, ago(days=2)), (2, NOW)]


def test_each_shrink_is_logged_once(fleet, output):
    for age, size_mb in [(2, 9), (1, 5), (0, 4)]:
        file = {"file_id": 1, "size_pages": size_mb * 128}
        fleet.deliver(
            "storage_snapshots", {"captured_at": ago(days=age), "db_files": [file]}
        )
        log_df = collectors.audit_file_shrinks(fleet.exports, output)
    assert values(log_df, "shrunk_mb") == [1, 4]


def test_caller_sketches_are_retained_without_source_sessions(spark, fleet, output):
    for age, hosts in [(1, ["one", "two"]), (0, ["TWO", ""])]:
        daily_fleet = FleetBuilder(spark, Path(fleet.exports.folder, str(age)))
        daily_fleet.deliver("fleet_servers", {})
        daily_fleet.deliver(
            "session_captures",
            *({"captured_at": ago(days=age), "host_name": host} for host in hosts)
        )
        collectors.collect_caller_sketches(daily_fleet.exports, output)
    estimates_df = estimate_distinct_callers(
        collectors.collect_caller_sketches(daily_fleet.exports, output)
    )
    assert values(estimates_df, "scope", "captures", "hosts") == [
        ("all", 2, 3),
        ("day", 1, 2),
        ("day", 1, 2),
    ]


def test_capture_is_appended_once_per_server(spark, output):
    collectors.append_capture(
        create_df(spark, "server string, n int", [("a", 1), ("a", 1)]), output, NOW
    )
    history_df = collectors.append_capture(
        create_df(spark, "server string, n int", [("a", 2), ("b", 3)]), output, NOW
    )
    assert values(history_df, "n") == [1, 1, 3]


def test_rollup_loads_are_idempotent_and_order_independent(fleet, output):
    on_time_poll = {
        "captured_at": ago(hours=9),
        "received_at": ago(hours=9),
        "engine_cpu": 10,
        "other_cpu": 1,
    }
    late_poll = {"captured_at": ago(hours=8.5), "engine_cpu": 30, "other_cpu": 0}
    fleet.deliver("host_polls", on_time_poll, on_time_poll, late_poll, {})
    for day in (10, 9, 10):
        rollup_df = cpu_rollup.merge_cpu_rollup(
            fleet.exports, output, date(2025, 3, day)
        )
    assert values(rollup_df, *rollup_df.columns[1:]) == [
        (ago(hours=9), 2, 2, 41, 11, 30, NOW),
        (NOW, 1, 0, None, None, None, NOW),
    ]


@pytest.fixture
def history(spark, output):
    return Table(spark, output, "captured_at")


def test_expiry_preserves_other_servers_rows_including_duplicates(fleet, history):
    cutoff = ago(days=3, hours=8)
    rows = [
        ("a", ago(days=9)),
        ("a", ago(days=3, hours=8, microseconds=1)),
        ("a", cutoff),
        *[("b", ago(days=4))] * 2,
    ]
    history.append(
        fleet(
            "session_captures",
            *(
                {"server": server, "captured_at": ts, "session_id": 1}
                for server, ts in rows
            )
        )
    )
    for servers in (["a"], fleet("fleet_servers", {})):
        session_history.expire_history(history, NOW, servers=servers)
        assert values(history.read(), "server", "captured_at") == rows[2:]
    assert set(upkeep.count_writes_per_period(history)) == {20250306, 20250307}


def test_log_sessions_completes_expiry_after_failure(fleet, history):
    captures_df = fleet(
        "session_captures",
        *({"captured_at": ago(days=age), "command": "x"} for age in (4, 2, 0, -1))
    )
    session_history.log_sessions(captures_df.drop("command"), history, ago(days=2))
    with stopped_after(writes=1):
        session_history.log_sessions(captures_df, history, NOW)
    session_history.log_sessions(captures_df, history, NOW)
    assert values(history.read(), "session_id", "logged_at", "command") == [
        (52, ago(days=2), None),
        (53, NOW, "x"),
    ]
