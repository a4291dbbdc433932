"""Streaming job tests. The replay fixture interrupts and retries a second delivery of late and duplicate rows."""

import json
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from fleetlens import Table
from fleetlens.commands import STREAMS, run_stream
from fleetlens.operators import documents
from fleetlens.plans.upkeep import list_partitions, count_writes_per_period
from fleetlens.sources.table import GRAIN_CONF_KEY, UNDATED_PERIOD
from fleetlens.streaming import batches
from tests.fleet import NOW, ago, make_ple_counter, started, values
from tests.stops import corrupt_files, stopped_after


@pytest.fixture
def replay(spark, fleet, output):
    def run(job, table_name, first_delivery, second_delivery, stop_after=1):
        for name, rows in first_delivery.items():
            fleet.deliver(name, *rows)
        run_stream(fleet.exports, job, output)
        for name, rows in second_delivery.items():
            fleet.deliver(name, *rows)
        with stopped_after(stop_after):
            run_stream(fleet.exports, job, output)
        run_stream(fleet.exports, job, output)
        return Table(spark, f"{output}/{table_name}").read()

    return run


@pytest.mark.parametrize("job", STREAMS)
def test_empty_input_creates_empty_tables(spark, fleet, output, job):
    _, streaming_sources, static_sources = STREAMS[job]
    for name in streaming_sources + static_sources:
        fleet.deliver(name)
    run_stream(fleet.exports, job, output)
    tables = [
        Table(spark, str(commits_dir.parent))
        for commits_dir in Path(output).glob("*/_commits")
    ]
    assert {table.read().count() for table in tables} == {0}


def make_wait_reading(minutes, wait_ms, wait_type="WRITELOG"):
    return {
        "captured_at": ago(minutes=minutes),
        "wait_ms": wait_ms,
        "wait_type": wait_type,
        "tasks": wait_ms,
    }


def test_wait_intervals(replay):
    first = {"wait_stats": [make_wait_reading(9000, 100)]}
    second = {
        "wait_stats": [
            make_wait_reading(20, 250),
            make_wait_reading(9000, 100),
            make_wait_reading(10, 40),
        ]
    }
    intervals = replay("wait-intervals", "intervals", first, second)
    assert values(intervals, "previous_at", "wait_ms") == [
        (None, 100),
        (ago(minutes=9000), 150),
        (ago(minutes=20), 40),
    ]


@pytest.mark.parametrize("stop_after", [1, 2])
def test_wait_health_recomputes_status_of_open_hour(replay, stop_after):
    first = {
        "wait_stats": [make_wait_reading(50, 15), make_wait_reading(50, 85, "OTHER")]
    }
    second = {
        "wait_stats": [make_wait_reading(20, 25), make_wait_reading(20, 175, "OTHER")]
    }
    hours = replay("wait-health", "hours", first, second, stop_after)
    assert values(hours, "log_io_pct", "status") == [(25, "ACTION")]


def test_wait_health_writes_only_new_top_waits_and_changed_hours(spark, replay, output):
    first = {
        "wait_stats": [make_wait_reading(110, 15), make_wait_reading(110, 85, "OTHER")]
    }
    second = {
        "wait_stats": [
            make_wait_reading(50, 40),
            make_wait_reading(50, 160, "OTHER"),
            {**make_wait_reading(50, 1), "server": None},
        ]
    }
    hours = replay("wait-health", "hours", first, second)
    assert values(hours, "hour_start", "log_io_pct") == [
        (ago(hours=2), 15),
        (ago(hours=1), 25),
    ]
    assert Table(spark, f"{output}/hours").written(range(1, 9)).count() == 2
    assert not Table(spark, f"{output}/top_waits").commits.last().keys


def test_wait_intervals_handle_late_captures_lagging_servers_and_long_gaps(replay):
    minutes_per_day = 24 * 60
    lagging_reading = {**make_wait_reading(2 * 24 * 60, 5), "server": "lagging"}
    first = {
        "wait_stats": [
            make_wait_reading(42 * minutes_per_day, 900),
            make_wait_reading(40 * minutes_per_day, 1000),
        ]
    }
    second = {
        "wait_stats": [
            make_wait_reading(0, 1010),
            lagging_reading,
            make_wait_reading(41 * minutes_per_day, 930),
        ]
    }
    assert values(
        replay("wait-intervals", "intervals", first, second), "captured_at", "wait_ms"
    ) == [
        (ago(days=42), 900),
        (ago(days=41), 30),
        (ago(days=40), 70),
        (ago(days=2), 5),
        (NOW, 10),
    ]


def test_wait_health_merges_capture_split_across_batches(replay):
    first = {"wait_stats": [make_wait_reading(50, 15)]}
    second = {"wait_stats": [make_wait_reading(50, 85, "OTHER")]}
    assert values(
        replay("wait-health", "hours", first, second), "log_io_pct", "status"
    ) == [(15, "OK")]


def test_ple_history(replay):
    poll = {"counters": [make_ple_counter(7)]}
    second = {
        "host_polls": [
            poll,
            {"captured_at": ago(days=400), "counters": [make_ple_counter(3)]},
        ]
    }
    assert values(
        replay("ple", "samples", {"host_polls": [poll, poll]}, second), "ple"
    ) == [3, 7]


@pytest.mark.parametrize("stop_after, grain", [(1, "day"), (3, "hour")])
def test_late_poll_updates_all_overlapping_windows(
    replay, configure, stop_after, grain
):
    configure(GRAIN_CONF_KEY, grain)
    poll = {"engine_cpu": 40, "other_cpu": 0}
    second = {"host_polls": [{**poll, "captured_at": ago(hours=20)}] * 2}
    windows = replay(
        "metric-summary", "windows", {"host_polls": [poll]}, second, stop_after
    )
    assert values(windows, "window_start", "max_hits") == [
        (ago(hours=age), 2 if 20 <= age < 24 else 1) for age in range(43, -1, -1)
    ]


def test_alert_keeps_lowest_free_pct_per_capture(replay):
    def make_snapshot(name, available_bytes):
        return {
            "database_name": name,
            "db_files": [
                {
                    "mount_point": "D:",
                    "total_bytes": 1000,
                    "available_bytes": available_bytes,
                }
            ],
        }

    first = {
        "storage_snapshots": [make_snapshot("One", 15)],
        "host_polls": [{"ping_ok": False}],
    }
    second = {
        "storage_snapshots": [make_snapshot("Two", 90)],
        "host_polls": [{"ping_ok": False}, {"server": "up"}],
    }
    assert values(replay("alerts", "alerts", first, second), "alert", "free_pct") == [
        ("LOW DISK", Decimal("1.5")),
        ("SERVER DOWN", None),
    ]


def test_late_observation_merges_episodes_across_midnight(replay):
    first = {
        "slow_queries": [
            {"logged_at": ago(hours=8, minutes=age)} for age in (5000, 9, -9)
        ]
    }
    second = {"slow_queries": [{"row_id": 4, "logged_at": ago(hours=8)}]}
    assert values(
        replay("blocking-episodes", "episodes", first, second), "sightings"
    ) == [1, 3]


def test_late_entries_update_hourly_digest(replay):
    error = {"logged_at": ago(minutes=5), "line_text": "second"}
    event = {"log_name": "event", "line_text": '"3/10/2025 7:30:00 AM","SQL","paused"'}
    step = started(ago(minutes=5), step_no=1)
    first = {"agent_jobs": [{}], "log_lines": [error, event], "job_history": [step]}
    second = {
        "log_lines": [
            event,
            error,
            {"logged_at": ago(minutes=50), "line_text": "first"},
        ],
        "job_history": [step, step],
    }
    bodies = dict(
        values(replay("log-digest", "digests", first, second), "log_name", "body")
    )
    assert [
        text.text for text in ElementTree.fromstring(bodies["error"]).iter("Text")
    ] == ["first", "second"]
    assert bodies["event"].count("Message: paused") == 1
    assert len(json.loads(bodies["job"])["AgentJobLogs"]) == 2


@pytest.mark.parametrize("stop_after", [1, 2])
def test_late_success_shortens_failure_streak(replay, stop_after):
    failures = [started(ago(hours=age), run_status=0) for age in (99, 30, 26, 0)]
    second = {"job_history": [*failures[:2], started(ago(hours=28), row_id=9)]}
    status = replay(
        "job-status", "status", {"job_history": failures}, second, stop_after
    )
    assert values(
        status, "last_run_at", "runs", "last_success_at", "failures_since"
    ) == [(NOW, 5, ago(hours=28), 2)]


@pytest.mark.parametrize(
    "job, result, name, row_at",
    [
        (
            "log-digest",
            "digests",
            "log_lines",
            lambda timestamp: {"logged_at": timestamp, "line_text": "entry"},
        ),
        (
            "blocking-episodes",
            "episodes",
            "slow_queries",
            lambda timestamp: {"logged_at": timestamp},
        ),
    ],
)
def test_late_row_updates_only_its_partition(
    spark, fleet, output, job, result, name, row_at
):
    for export in ("agent_jobs", "job_history"):
        fleet.deliver(export)
    fleet.deliver(name, *(row_at(ago(days=age)) for age in range(30)))
    run_stream(fleet.exports, job, output)
    table = Table(spark, f"{output}/{result}")
    partitions_before = list_partitions(table)
    fleet.deliver(name, row_at(ago(days=25, minutes=-1)))
    run_stream(fleet.exports, job, output)
    assert {period for period, _ in partitions_before ^ list_partitions(table)} == {
        table.period_of(ago(days=25))
    }


def test_new_log_entry_does_not_scan_earlier_hour_partitions(spark, fleet, output):
    for export in ("agent_jobs", "job_history"):
        fleet.deliver(export)
    for ages in ([200, 20], [10]):
        fleet.deliver(
            "log_lines",
            *({"logged_at": ago(minutes=age), "line_text": "entry"} for age in ages),
        )
        run_stream(fleet.exports, "log-digest", output)
        corrupt_files(Path(output).glob("*/row_period=2025031004/*/*.parquet"))
    assert values(
        Table(spark, f"{output}/digests").read({2025031007}), "line_count"
    ) == [2]


def test_new_job_outcome_skips_other_days_and_writes_only_changed_status(
    spark, fleet, output
):
    for server, first_id in [("a", 0), ("b", 100)]:
        runs = (
            started(ago(days=age), server=server, row_id=first_id + age, run_status=0)
            for age in range(1, 30)
        )
        fleet.deliver("job_history", *runs)
        run_stream(fleet.exports, "job-status", output)
    corrupt_files(Path(output).glob("outcomes/*/*/*.parquet"))
    fleet.deliver("job_history", started(NOW, row_id=999, run_status=0))
    run_stream(fleet.exports, "job-status", output)

    status = Table(spark, f"{output}/status")
    assert values(status.written([status.commits.last().number]), "server") == ["a"]
    assert values(status.read(), "server", "runs", "failures_since") == [
        ("a", 30, 30),
        ("b", 29, 29),
    ]


def test_backlog_is_processed_in_bounded_micro_batches(spark, fleet, output):
    files = [
        fleet.deliver(
            "host_polls",
            {"captured_at": ago(days=age), "counters": [make_ple_counter(age)]},
        )
        for age in range(6)
    ]
    run_stream(
        fleet.exports, "ple", output, batch_bytes=5 * files[0].stat().st_size // 2
    )
    samples = Table(spark, f"{output}/samples")
    assert [
        values(samples.written([commit_number]), "ple") for commit_number in (1, 2, 3)
    ] == [[0, 1], [2, 3], [4, 5]]
    assert values(samples.read(), "ple") == list(range(6))


def test_running_stream_compacts_superseded_rows(spark, fleet, output, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    monkeypatch.setattr(batches, "MOST_WRITES", 1)
    for age in range(2):
        fleet.deliver("job_history", started(ago(days=age), row_id=age))
    run_stream(fleet.exports, "job-status", output, batch_bytes=1)
    status = Table(spark, f"{output}/status")
    assert (values(status.read(), "runs"), count_writes_per_period(status)) == (
        [2],
        {UNDATED_PERIOD: 1},
    )


def test_cumulative_sizes_are_computed_only_for_oversized_digests(
    spark, fleet, output, configure, monkeypatch
):
    configure(documents.PART_BYTES_CONF, 100)
    measured_servers = []
    original_running = documents.running

    def running_spy(df, *args):
        measured_servers.extend(values(df, "server"))
        return original_running(df, *args)

    monkeypatch.setattr(documents, "running", running_spy)
    for export in ("agent_jobs", "job_history"):
        fleet.deliver(export)
    entries = [("short", "a"), ("long", "a"), ("long", "b"), ("long", "c")]
    fleet.deliver(
        "log_lines",
        *(
            {"server": server, "logged_at": NOW, "line_text": text}
            for server, text in entries
        ),
    )
    run_stream(fleet.exports, "log-digest", output)
    parts = values(
        Table(spark, f"{output}/digests").read(),
        "server",
        "part_no",
        "line_count",
        "body",
    )
    assert [part[:3] for part in parts] == [
        ("long", 1, 2),
        ("long", 2, 1),
        ("long", 3, 0),
        ("short", 1, 1),
    ]
    document = ElementTree.fromstring("".join(part[3] for part in parts[:3]))
    assert [text.text for text in document.iter("Text")] == ["a", "b", "c"]
    assert set(measured_servers) == {"long"}
