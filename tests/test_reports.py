import re
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from fleetlens import Exports, Table
from fleetlens.operators.documents import (
    PART_BYTES_CONF,
    RED,
    Section,
    render_html_documents,
    render_section_parts,
)
from fleetlens.plans import (
    alerts,
    archival,
    backup_report,
    findings,
    health_report,
    log_digests,
    size_report,
)
from fleetlens.queries.health import health_findings_ledger
from fleetlens.queries.plain_sql import load_sql_statement
from fleetlens.sources.schemas import SCHEMAS
from tests.comparison import assert_matches_sql
from tests.fleet import NOW, FleetBuilder, ago, create_df, make_ple_counter, values

FLAGS = {
    "replica_status": "false",
    "log_shipping_status": "status <> 'Healthy'",
    "mirroring_status": "false",
    "service_uptime": "NOT is_healthy",
    "cpu_summary": "false",
    "ple_summary": "false",
    "drive_usage": "is_flagged",
    "temp_file_usage": "is_flagged",
    "user_file_usage": "is_flagged",
    "backup_freshness": "full_stale OR diff_stale OR log_stale",
    "job_failures": "false",
    "hourly_wait_health": "status = 'ACTION'",
    "long_query_histogram": "false",
    "head_blockers": "status = 'ACTION REQUIRED'",
    "maintenance_status": "false",
    "error_log_summary": "false",
}
HIDDEN_WHEN_EMPTY = {
    "job_failures",
    "replica_status",
    "log_shipping_status",
    "mirroring_status",
}


def parse_html_tables(html):
    """Return each table as rows of cell text, header row first. Parsing fails on unescaped markup."""
    return [
        [[cell.text for cell in row] for row in table]
        for table in ElementTree.fromstring(html).iter("table")
    ]


@pytest.fixture
def stored(spark, output):
    return lambda name: Table(spark, f"{output}/{name}").read()


def test_long_report_content_is_independent_of_part_size(
    spark, small_limits, configure
):
    notes = [("a", n, "<b>&" if n == 2 else None) for n in range(10_001)]
    df = create_df(spark, "server string, n int, note string", notes)
    sections = {
        Section("absent_first", "Absent", when_empty=None): df.limit(0),
        Section("long", "Long", order=["n"]): df,
        Section("empty", "Empty", columns=["n"], when_empty="All quiet."): df.limit(0),
        Section("short", "Short", order=["n"], columns=["n"]): df.filter("n < 2"),
        Section("absent_last", "Absent", when_empty=None): df.limit(0),
    }

    def render_bodies(part_bytes):
        configure(PART_BYTES_CONF, part_bytes)
        parts_df = render_section_parts(
            create_df(spark, "server string, subject string", [("a", "R&D")]), sections
        )
        return [row.body for row in sorted(render_html_documents(parts_df).collect())]

    (full_body,) = render_bodies(10**9)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    split_bodies = render_bodies(20)
    assert len(split_bodies) > 10_000 and "".join(split_bodies) == full_body
    long_table = [["N", "Note"], *([str(n), note] for _, n, note in notes)]
    assert parse_html_tables(full_body) == [long_table, [["N"]], [["N"], ["0"], ["1"]]]
    assert full_body.count("All quiet.") == 1 and "Absent" not in full_body


def test_health_report_shows_every_row_of_every_section(
    spark, sample_folder, output, stored
):
    exports = Exports(spark, sample_folder)
    sections_df = health_report.run_health_report(
        exports, output, NOW, extra=health_report.OPTIONAL_SECTIONS
    )

    count_queries = [
        "SELECT server, 1 AS section_no, 'server_details' AS section_name,"
        " 1::BIGINT AS line_count, 0::BIGINT AS flagged_rows FROM fleet_servers"
    ]
    for section_number, (name, flag_condition) in enumerate(FLAGS.items(), start=2):
        join_type = "JOIN" if name in HIDDEN_WHEN_EMPTY else "LEFT JOIN"
        count_queries.append(
            f"SELECT server, {section_number}, '{name}', count(s.server), count(*) FILTER ({flag_condition})"
            f" FROM fleet_servers {join_type} ({load_sql_statement(name)}) s(server) USING (server) GROUP BY server"
        )
    rendered_df = sections_df.filter("body <> ''").select(
        "server", "section_no", "section_name", "line_count", "flagged_rows"
    )
    assert_matches_sql(rendered_df, " UNION ALL ".join(count_queries), sample_folder)
    assert_matches_sql(
        stored("head_blockers").drop("as_of"),
        load_sql_statement("head_blockers"),
        sample_folder,
    )

    expected = values(rendered_df, "server", "section_no", "line_count", "flagged_rows")
    documents = values(stored("documents"), "server", "body")
    assert [server for server, _ in documents] == sorted({row[0] for row in expected})
    for server, body in documents:
        assert [len(table) - 1 for table in parse_html_tables(body)] == [
            row[2] for row in expected if row[0] == server
        ]
        assert body.count(f'<tr class="{RED}">') == sum(
            row[3] for row in expected if row[0] == server
        )


def test_size_report_has_dated_headings_and_one_run_per_day(fleet, output, stored):
    fleet.deliver(
        "storage_snapshots",
        {"captured_at": ago(days=2), "size_mb": Decimal(5)},
        {"size_mb": Decimal(2048)},
    )
    size_report.run_size_report(fleet.exports, output, ago(hours=1))
    size_report.run_size_report(fleet.exports, output, NOW)
    ((subject, body),) = values(stored("documents"), "subject", "body")
    assert subject.endswith("10-03-2025")
    assert parse_html_tables(body)[0] == [
        ["Database", "08-03-2025", "10-03-2025"],
        ["Sales", "5.00 MB", "2.00 GB"],
    ]
    assert values(stored("top_databases"), "sizes_mb") == [[5, 2048]]


def test_digest_rerun_overwrites_only_target_hour(fleet, output, stored):
    fleet.deliver("fleet_servers", {})
    fleet.deliver("log_lines", {"log_name": "event", "line_text": '"cut off'})
    log_digests.run_event_digest(fleet.exports, output, ago(hours=1))
    log_digests.run_event_digest(fleet.exports, output, NOW)
    fleet.deliver(
        "log_lines",
        {
            "log_name": "event",
            "line_no": 2,
            "line_text": '"3/10/2025 7:30:00 AM","SQL","late"',
        },
    )
    log_digests.run_event_digest(fleet.exports, output, NOW)
    assert values(stored("documents"), "as_of", "line_count") == [
        (ago(hours=1), 0),
        (NOW, 1),
    ]
    assert values(stored("unparsed_lines"), "as_of", "verdict", "line_count") == [
        (NOW, "malformed", 1)
    ]


def test_low_disk_alert_is_idempotent_and_skips_healthy_servers(fleet, output, stored):
    for server, free_bytes in [("a", 5), ("roomy", 50)]:
        db_file = {
            "mount_point": "<D>",
            "total_bytes": 100,
            "available_bytes": free_bytes,
        }
        fleet.deliver("storage_snapshots", {"server": server, "db_files": [db_file]})
    for _ in range(2):
        alerts.run_low_disk_alert(fleet.exports, output, NOW)
    ((subject, body),) = values(stored("alerts"), "subject", "body")
    assert subject == "Local Disk Space Alert: a (Mar 10, 2025)"
    assert parse_html_tables(body)[0][1][0] == "<D>"


def test_every_poll_is_logged_and_every_failure_alerted_once(fleet, output, stored):
    fleet.deliver("host_polls", {}, {"captured_at": ago(hours=1), "ping_ok": False})
    alerts.run_availability_alerts(fleet.exports, output)
    fleet.deliver("host_polls", {"captured_at": ago(days=3), "port_ok": None})
    alerts_df = alerts.run_availability_alerts(fleet.exports, output)
    assert values(stored("status_log"), "status") == [
        "SERVER DOWN",
        "SQL SERVER DOWN",
        "UP",
    ]
    assert [parse_html_tables(body)[0][1][1] for body in values(alerts_df, "body")] == [
        "SERVER DOWN",
        "SQL SERVER DOWN",
    ]


def test_backup_report_shows_the_refreshed_task_list(fleet, output, stored):
    tasks = [("a", 6, 1), ("a", 6, 2), ("a", 1, 3), ("b", 6, 4)]
    fleet.deliver(
        "admin_log",
        *(
            {
                "kind": "task",
                "server": server,
                "captured_at": ago(hours=age_hours),
                "task_id": task_id,
            }
            for server, age_hours, task_id in tasks
        ),
    )
    fleet.deliver("session_captures", {"command": "BACKUP <LOG>"})
    fleet.deliver("plan_cache")
    fleet.deliver("server_databases")
    assert values(
        backup_report.refresh_backup_tasks(fleet.exports, output, ago(hours=2)),
        "task_id",
    ) == [1, 2, 4]

    backup_report.run_backup_report(fleet.exports, output, NOW)
    running_table, task_table = parse_html_tables(
        dict(values(stored("documents"), "server", "body"))["a"]
    )
    assert values(stored("tasks"), "task_id") == [3, 4]
    assert [row[running_table[0].index("Command")] for row in running_table[1:]] == [
        "BACKUP <LOG>"
    ]
    assert [row[task_table[0].index("Task id")] for row in task_table[1:]] == ["3"]


def test_archival_report_lists_nonempty_runs_for_report_date(fleet, output, stored):
    runs = [
        ("a", 32, 2**40, None),
        ("a", 9, 1, "at < 5"),
        ("a", 8, 1, "next day"),
        ("idle", 9, 0, None),
    ]
    fleet.deliver(
        "admin_log",
        *(
            {
                "kind": "archival",
                "server": server,
                "last_updated": ago(hours=age_hours),
                "row_count": row_count,
                "filter_text": filter_text,
            }
            for server, age_hours, row_count, filter_text in runs
        ),
    )
    archival.run_archival_report(fleet.exports, output, date(2025, 3, 9))
    (body,) = values(stored("documents"), "body")
    assert [row[3:5] for row in parse_html_tables(body)[0][1:]] == [
        ["at < 5", "1"],
        ["No Filter", str(2**40)],
    ]


def test_health_report_reads_waits_and_memory_from_history_tables(
    spark, fleet, tmp_path, output, stored
):
    histories_path = str(tmp_path / "histories")
    inventory_only_fleet = FleetBuilder(spark, tmp_path / "silent")
    fleet.deliver("fleet_servers", {})
    fleet.deliver(
        "wait_stats", {"wait_ms": 5}, {"wait_ms": 9, "captured_at": ago(hours=-1)}
    )
    late_poll = {
        "counters": [make_ple_counter(1)],
        "captured_at": ago(hours=1),
        "received_at": ago(hours=-1),
    }
    fleet.deliver("host_polls", {"counters": [make_ple_counter(7)]}, late_poll)
    health_report.run_daily_cycle(
        fleet.exports, histories_path, str(tmp_path / "cycle"), NOW
    )
    for name in SCHEMAS:
        inventory_only_fleet.deliver(name, *[{}] * (name == "fleet_servers"))
    health_report.run_health_report(
        inventory_only_fleet.exports, output, NOW, histories=histories_path
    )
    assert values(
        stored("hourly_wait_health"), "hour_start", "log_io_pct", "status"
    ) == [(NOW, 100, "ACTION")]
    assert values(stored("ple_summary"), "samples", "min_ple") == [(1, 7)]


def test_finding_that_recurs_after_clearing_gets_new_ledger_row(fleet, output):
    free_mb_by_age = {3: 1, 2: 1, 1: 50, 0: 1}
    drive_rows = [
        {
            "server": server,
            "log_name": "drive",
            "captured_at": ago(days=age_days),
            "line_text": f"C:|100%{free_mb}*",
        }
        for server in ("a", "unlisted")
        for age_days, free_mb in free_mb_by_age.items()
    ]
    for name in findings.INPUTS:
        fleet.deliver(
            name, *{"fleet_servers": [{}], "log_lines": drive_rows}.get(name, [])
        )
    for age_days in (3, 2, 2, 1, 0):
        ledger_df = findings.update_findings(fleet.exports, output, ago(days=age_days))
    assert values(ledger_df, *ledger_df.columns) == [
        ("a", "drive_usage", "C:", ago(days=3), ago(days=2), 2, ago(days=1)),
        ("a", "drive_usage", "C:", NOW, NOW, 1, None),
    ]
    with pytest.raises(ValueError, match="later check"):
        findings.update_findings(fleet.exports, output, ago(days=1))


def test_ledger_groups_consecutive_findings_across_three_health_checks(
    spark, sample_folder
):
    def build_findings_sql(name, days_back):
        item_expr = (
            " || '/' || ".join(
                f"{column}::VARCHAR"
                for column in findings.ITEM_COLUMNS_BY_SECTION[name]
            )
            or "''"
        )
        sql = f"SELECT server, '{name}', {item_expr}, TIMESTAMP '{NOW}' FROM ({load_sql_statement(name)}) WHERE {FLAGS[name]}"
        return re.sub(
            r"2025-03-(\d\d)",
            lambda match: f"2025-03-{int(match[1]) - days_back:02d}",
            sql,
        )

    findings_sql = " UNION ".join(
        build_findings_sql(name, days_back)
        for name in findings.ITEM_COLUMNS_BY_SECTION
        for days_back in range(3)
    )
    expected_sql = f"""
        SELECT server, section_name, item, min(seen) AS first_seen_at, max(seen) AS last_seen_at,
               count(*)::INT AS checks, if(max(seen) < '{NOW}', max(seen) + INTERVAL 1 DAY, NULL) AS cleared_at
        FROM (
            SELECT *, day(seen) - row_number() OVER (PARTITION BY server, section_name, item ORDER BY seen) AS series
            FROM ({findings_sql}) found(server, section_name, item, seen) SEMI JOIN fleet_servers USING (server)
        )
        GROUP BY server, section_name, item, series
    """
    assert_matches_sql(
        health_findings_ledger(spark, sample_folder), expected_sql, sample_folder
    )


def test_archive_job_report_reads_from_audit_trail(spark, tmp_path, output, stored):
    source_table, archive_table = (
        Table(spark, str(tmp_path / name), "at") for name in ("orders", "old")
    )
    source_table.append(
        create_df(
            spark, "at timestamp_ntz", [(ago(days=200),), (ago(days=200),), (NOW,)]
        )
    )
    for as_of in (ago(days=1), NOW):
        archival.archive_rows(
            source_table,
            archive_table,
            archival.AuditTrail(spark, str(tmp_path)),
            "at",
            as_of,
        )
        archival.run_audit_report(spark, str(tmp_path), output, as_of.date())
    (body,) = values(stored("documents"), "body")
    assert [(row[1], row[4]) for row in parse_html_tables(body)[0][1:]] == [
        ("orders", "2")
    ]
