from datetime import datetime, timedelta

from fleetlens.operators import availability, hosts
from tests.fleet import NOW, ago, make_ple_counter, values


def test_uptime_counts_calendar_days_and_uses_latest_agent_start(fleet):
    services = [
        {
            "service_name": "sql server (MAIN)",
            "status": "RUNNING",
            "last_startup": datetime(2025, 3, 9, 23, 59),
        },
        {"service_name": "SQL Server Agent (MAIN)", "last_startup": NOW},
        {"service_name": "Printer", "status": "Running"},
    ]
    servers = fleet(
        "fleet_servers",
        {"services": services, "agent_starts": [ago(days=9), None, ago(days=4)]},
    )
    uptime = hosts.service_uptime(servers, datetime(2025, 3, 10, 0, 1))
    assert values(uptime, "kind", "uptime_days", "is_healthy") == [
        ("agent", 4, False),
        ("engine", 1, True),
    ]


def test_cpu_summary_truncates_average_and_includes_servers_without_polls(fleet):
    cpu_samples = [(24, 10), (1, 90), (1, 90), (0, 90), (25, 99), (2, None)]
    polls = fleet(
        "host_polls",
        *(
            {"captured_at": ago(hours=age), "engine_cpu": cpu, "other_cpu": 0}
            for age, cpu in cpu_samples
        ),
    )
    summary = hosts.cpu_summary(
        polls, fleet("fleet_servers", {}, {"server": "silent"}), NOW
    )
    assert values(summary, *summary.columns) == [
        ("a", 3, 10, 90, 63, 2),
        ("silent", 0, None, None, None, None),
    ]


def test_ple_matches_padded_names_but_not_other_instances(fleet):
    polls = fleet(
        "host_polls",
        {
            "captured_at": ago(hours=1),
            "counters": [
                make_ple_counter(299, "SQLSERVER:BUFFER MANAGER  "),
                make_ple_counter(5),
            ],
        },
        {
            "captured_at": ago(hours=2),
            "counters": [
                make_ple_counter(300),
                make_ple_counter(9999, "MSSQL$APP:Buffer Manager"),
            ],
        },
        {"captured_at": ago(hours=3), "counters": [make_ple_counter(None)]},
        {"captured_at": ago(hours=4)},
    )
    summary = hosts.ple_summary(polls, fleet("fleet_servers", {}), NOW)
    assert values(hosts.counter_samples(polls), "ple") == [None, 299, 300]
    assert values(summary, "samples", "avg_ple", "low_samples") == [(2, 299, 1)]


def test_sliding_windows_span_hours_without_polls(fleet):
    cpu_samples = [(9, 50), (8, 50), (7.5, 20), (1, None)]
    polls = fleet(
        "host_polls",
        *(
            {"captured_at": ago(hours=age), "engine_cpu": cpu, "other_cpu": 0}
            for age, cpu in cpu_samples
        ),
    )
    windows = hosts.sliding_window_summary(
        hosts.hourly_metrics(hosts.poll_metrics(polls)), hours=2
    )
    assert values(windows, "window_start", "polls", "max_cpu", "max_hits") == [
        (ago(hours=10), 1, 50, 1),
        (ago(hours=9), 3, 50, 2),
        (ago(hours=8), 2, 50, 1),
        (ago(hours=2), 1, None, 0),
        (ago(hours=1), 1, None, 0),
    ]


def test_detects_outages_at_start_and_end_of_poll_history(fleet):
    probes = [(False, True), (True, None), (None, True), (True, True), (True, False)]
    rows = [
        {"captured_at": ago(minutes=50 - 10 * i), "ping_ok": ping, "port_ok": port}
        for i, (ping, port) in enumerate(probes)
    ]
    outages = availability.outage_episodes(fleet("host_polls", *rows, rows[0]))
    assert values(outages, "started_at", "duration_s", "down_polls", "status") == [
        (ago(minutes=50), 1200, 2, "SERVER DOWN"),
        (ago(minutes=10), None, 1, "SQL SERVER DOWN"),
    ]


def test_gaps_are_open_only_without_a_later_capture(fleet):
    polls = fleet(
        "host_polls",
        {"captured_at": ago(hours=5)},
        {"captured_at": ago(hours=4, microseconds=-1)},
        {},
    )
    servers = fleet("fleet_servers", {}, {"server": "silent"})
    gaps = availability.collector_gaps(
        servers, polls, "polls", ago(hours=6), NOW, timedelta(hours=1)
    )
    assert values(gaps, "server", "gap_s", "is_open") == [
        ("a", 3600, False),
        ("a", 14_399, False),
        ("silent", 21_600, True),
    ]


def test_scorecard_distinguishes_null_client_from_fleet_total(fleet):
    servers = fleet("fleet_servers", {}, {"server": "b", "client": "Shop"})
    polls = fleet(
        "host_polls",
        {},
        {"captured_at": ago(hours=1), "port_ok": False},
        {"server": "unlisted"},
    )
    scorecard = availability.client_scorecard(
        servers, polls, fleet("job_history"), fleet("slow_queries"), NOW
    )
    assert values(
        scorecard.filter("scope <> 'server'"),
        "scope",
        "client",
        "silent_servers",
        "availability_pct",
    ) == [
        ("client", None, 0, 50),
        ("client", "Shop", 1, None),
        ("fleet", None, 1, 50),
    ]
