"""Tests against hand-calculated results, covering ties, nulls and boundary values."""

from decimal import Decimal

from fleetlens.operators import (
    capacity,
    growth,
    logs,
    replication,
    sessions,
    statements,
)
from tests.fleet import NOW, ago, values

# SQL Server pages are 8 KB.
PAGES_PER_GB = 128 * 1024


def test_only_known_secondary_replicas_are_listed(fleet):
    replicas = [("r1", "g"), ("r2", "g"), ("r3", "g"), ("r4", "gone")]
    servers = fleet(
        "fleet_servers",
        {
            "ag_groups": [{"group_id": "g", "name": "Group", "primary_replica": "a"}],
            "replicas": [
                {
                    "replica_id": name,
                    "group_id": group,
                    "replica_server": f"host-{name}",
                }
                for name, group in replicas
            ],
        },
    )
    states = {"r1": True, "r2": False, "r3": None, "r4": False, "R2": False}
    databases = fleet(
        "server_databases",
        {
            "replica_states": [
                {"replica_id": name, "is_primary": states[name], "lag_seconds": 9}
                for name in states
            ],
        },
    )
    columns = [
        "replica_id",
        "group_name",
        "primary_server",
        "secondary_server",
        "sync_state",
        "lag_seconds",
    ]
    assert values(replication.replica_status(databases, servers), *columns) == [
        ("r2", "Group", "a", "host-r2", None, 9)
    ]


def test_mirroring_status_requires_only_mirroring_id(fleet):
    databases = fleet(
        "server_databases",
        {
            "database_id": 1,
            "state": "RESTORING",
            "mirroring": {"mirroring_id": "m", "mirror_role": "MIRROR"},
        },
        {"database_id": 6, "mirroring": {"mirror_role": "PRINCIPAL"}},
        {"database_id": 7},
    )
    mirrors = replication.mirroring_status(databases)
    assert values(mirrors, "database_id", "mirror_role", "partner") == [
        (1, "MIRROR", None)
    ]


def test_user_files_are_flagged_when_rounded_usage_exceeds_threshold(fleet):
    files = [
        {
            "file_type": 0,
            "size_pages": 100_000,
            "used_pages": 80_004,
            "growth": PAGES_PER_GB,
            "max_size_pages": 2048 * PAGES_PER_GB,
        },
        {
            "file_type": 1,
            "size_pages": 100_000,
            "used_pages": 80_005,
            "growth": 10,
            "is_percent_growth": True,
        },
        {
            "file_type": 2,
            "size_pages": 0,
            "used_pages": 0,
            "growth": 0,
            "max_size_pages": -1,
        },
        {"mount_point": None},
    ]
    files = [
        {"file_id": file_id, "mount_point": "D:", **file}
        for file_id, file in enumerate(files, start=1)
    ]
    states = {4: "ONLINE", 5: "ONLINE", 6: "online"}
    snapshots = fleet(
        "storage_snapshots",
        *({"database_id": db_id, "db_files": files} for db_id in [*states, 5]),
    )
    databases = fleet(
        "server_databases",
        *({"database_id": db_id, "state": states[db_id]} for db_id in states),
    )
    columns = [
        "file_id",
        "file_type",
        "size_gb",
        "pct_full",
        "is_flagged",
        "auto_growth",
        "growth_step",
        "max_size",
    ]
    assert values(capacity.user_file_usage(snapshots, databases, NOW), *columns) == [
        (
            1,
            "DATA",
            Decimal("0.76"),
            Decimal("80.00"),
            False,
            "ON",
            "1,024 MB",
            "2,048.00 GB",
        ),
        (2, "LOG", Decimal("0.76"), Decimal("80.01"), True, "ON", "10%", None),
        (3, None, 0, None, False, "OFF", "0 MB", "UNLIMITED"),
    ]


def test_messages_are_counted_exactly_and_ties_sort_by_code_point(fleet):
    entries = [
        (24, "b"),
        (24, "b"),
        (0, "b"),
        (24.01, "b"),
        (-0.01, "b"),
        (1, "a"),
        (1, "B"),
        (1, ""),
        (1, None),
    ]
    lines = fleet(
        "log_lines",
        *({"logged_at": ago(hours=age), "line_text": text} for age, text in entries),
    )
    assert values(
        logs.error_log_summary(lines, NOW),
        "line_no",
        "message",
        "occurrences",
        "first_at",
    ) == [
        (1, "b", 2, ago(hours=24)),
        (2, "", 1, ago(hours=1)),
        (3, "B", 1, ago(hours=1)),
        (4, "a", 1, ago(hours=1)),
    ]


def test_frequent_errors_include_messages_at_one_percent_but_not_below_error_margin(
    fleet,
):
    texts = (
        ["flood"] * 10
        + ["Flood"] * 7
        + [f"other {index}" for index in range(983)]
        + [None] * 50
    )
    rows = [
        {"logged_at": ago(minutes=age), "line_text": text}
        for age, text in enumerate(texts)
    ]
    assert logs.find_frequent_errors(
        fleet("log_lines", *rows, *rows[10:17])
    ).collect() == [("flood", 10, 1000)]


def test_archive_candidates_are_existing_growing_tables_with_date_columns(fleet):
    sizes = {
        "B": (1, 6),
        "A": (2, 7),
        "C": (1, 2),
        "shrunk": (9, 1),
        "gone": (1, None),
        "clock": (1, 99),
    }
    snapshots = fleet(
        "storage_snapshots",
        *(
            {
                "captured_at": captured_at,
                "table_sizes": [
                    {
                        "schema_name": "dbo",
                        "table_name": name,
                        "size_mb": size_history[index] and Decimal(size_history[index]),
                    }
                    for name, size_history in sizes.items()
                ],
            }
            for index, captured_at in enumerate([ago(days=3), NOW])
        ),
    )
    databases = fleet(
        "server_databases",
        {
            "cat_schemas": [{"schema_id": 1, "name": "dbo"}],
            "cat_types": [
                {"type_id": 0, "name": "DateTime2"},
                {"type_id": 1, "name": "time"},
            ],
            "cat_tables": [
                {"object_id": object_id, "schema_id": 1, "name": name}
                for object_id, name in enumerate(sizes)
            ],
            "cat_columns": [
                {
                    "object_id": object_id,
                    "column_id": 1,
                    "name": "at",
                    "type_id": int(name == "clock"),
                }
                for object_id, name in enumerate(sizes)
            ],
        },
    )
    candidates = growth.find_archive_candidates(snapshots, databases, NOW, top=2)
    assert values(
        candidates,
        "growth_rank",
        "table_name",
        "growth_mb",
        "first_seen_at",
        "date_columns",
    ) == [
        (1, "A", 5, ago(days=3), 1),
        (2, "B", 5, ago(days=3), 1),
    ]


def test_top_statements_use_latest_capture_per_execution(fleet):
    records = [
        ("a", 51, b"\2", 9, 100, -7),
        ("a", 51, b"\2", 1, 30, -9),
        ("a", 52, b"\2", 1, None, 2),
        ("a", 53, b"\1", 1, 30, None),
        ("a", 54, b"\3", 1, 29, 1),
        ("b", 51, b"\2", 1, 1, 1),
        ("a", 55, None, 1, 999, 1),
    ]
    captures = fleet(
        "session_captures",
        *(
            {
                "server": server,
                "session_id": session_id,
                "query_hash": query_hash,
                "start_time": ago(hours=1),
                "captured_at": ago(minutes=age),
                "cpu_ms": cpu_ms,
                "elapsed_ms": elapsed_ms,
            }
            for server, session_id, query_hash, age, cpu_ms, elapsed_ms in records
        ),
    )
    columns = [
        "cpu_rank",
        "query_hash",
        "executions",
        "cpu_ms",
        "max_elapsed_ms",
        "plans",
        "fleet_servers_seen",
    ]
    assert values(
        statements.top_statements(captures, top=2).filter("server = 'a'"), *columns
    ) == [
        (1, "01", 1, 30, None, 0, 1),
        (2, "02", 2, 30, 9, 0, 2),
    ]


def test_isolation_levels_map_to_labels(fleet):
    labels = {
        (0, 5): "Unspecified",
        (1, 5): "Read Uncommitted",
        (2, 5): "Read Committed Snapshot Isolation",
        (2, 6): "Read Committed",
        (2, None): "Read Committed",
        (3, 5): "Repeatable Read",
        (4, 5): "Serializable",
        (5, 5): "Snapshot",
        (6, 5): "WHAT HAVE YOU DONE?",
        (None, 5): "WHAT HAVE YOU DONE?",
    }
    captures = fleet(
        "session_captures",
        *({"isolation_level": level, "database_id": db_id} for level, db_id in labels),
    )
    enriched_df = sessions.with_database(
        captures, fleet("server_databases", {"is_read_committed_snapshot": True})
    )
    assert [
        row.isolation for row in sessions.with_transactions(enriched_df).collect()
    ] == [*labels.values()]


def test_memory_grant_is_insufficient_only_when_less_than_requested(fleet):
    grants = [(None, 1), (NOW, 9), (NOW, 10), (NOW, 11), (NOW, None)]
    captures = fleet(
        "session_captures",
        *(
            {
                "memory_grant": {
                    "grant_time": ts,
                    "requested_kb": 10,
                    "granted_kb": granted_kb,
                }
            }
            for ts, granted_kb in grants
        ),
    )
    rows = (
        sessions.with_memory_grant(captures, captures).orderBy("session_id").collect()
    )
    assert [row.grant_labels.grant_state for row in rows] == [
        "N/A",
        "Query Granted Less Than Query Requested",
        *["Memory Request Granted"] * 3,
    ]
