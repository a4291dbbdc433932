from datetime import datetime
from decimal import Decimal

import pytest

from fleetlens.operators import backups
from tests.fleet import NOW, ago, values


@pytest.mark.parametrize(
    "ended, as_of, is_stale", [((9, 59), (12, 0), True), ((10, 0), (12, 59), False)]
)
def test_log_backup_age_counts_hour_boundaries_crossed(fleet, ended, as_of, is_stale):
    as_of = datetime(2025, 3, 10, *as_of)
    log_df = fleet(
        "admin_log",
        {
            "op_type": "L",
            "ended_at": datetime(2025, 3, 10, *ended),
            "compressed_bytes": 4 << 20,
        },
    )
    freshness_df = backups.backup_freshness(
        fleet("server_databases", {}), log_df, as_of
    )
    assert values(freshness_df, "log_mb", "log_stale", "full_at", "full_stale") == [
        (4, is_stale, None, True)
    ]


def test_latest_backups_include_only_usable_backups_of_user_databases(fleet):
    databases_df = fleet(
        "server_databases",
        {},
        {"database_id": 4},
        {"database_id": 6, "database_name": "DBADB"},
    )
    log_df = fleet(
        "admin_log",
        {"op_type": "D", "ended_at": ago(days=3), "database_name": "SALES"},
        {"op_type": "D", "ended_at": ago(days=1), "media_set_id": None},
        {"op_type": "D", "ended_at": ago(days=-1)},
    )
    assert values(
        backups.get_latest_backups(databases_df, log_df, NOW), "database_id", "full_at"
    ) == [(5, ago(days=3))]


def test_backup_gap_starting_before_window_is_counted_in_full(fleet):
    log_df = fleet(
        "admin_log",
        *({"op_type": "L", "ended_at": ago(hours=age)} for age in (99, 40, 22, 20, 2)),
    )
    databases_df = fleet(
        "server_databases", {}, {"database_id": 6, "database_name": "Never"}
    )
    assert values(
        backups.backup_exposure(databases_df, log_df, NOW),
        "worst_gap_start",
        "worst_gap_s",
        "long_gaps",
    ) == [
        (None, None, None),
        (ago(hours=40), 18 * 3600, 2),
    ]


def test_restore_chains_skip_superseded_backups(fleet):
    history = {
        "Sales": [("D", 9), ("L", 8), ("I", 7), ("I", 6), ("L", 6), ("L", 5), ("L", 5)],
        "Tied": [("D", 4), ("I", 4)],
        "NoFull": [("I", 2), ("L", 1)],
    }
    log_df = fleet(
        "admin_log",
        *(
            {
                "database_name": name,
                "op_type": op_type,
                "ended_at": ago(hours=age),
                "compressed_bytes": None if op_type == "I" else 10,
            }
            for name, steps in history.items()
            for op_type, age in steps
        ),
    )
    assert values(
        backups.restore_chains(log_df, NOW),
        "database_name",
        "step_no",
        "row_id",
        "chain_bytes",
    ) == [
        ("sales", 1, 1, 10),
        ("sales", 2, 4, 10),
        ("sales", 3, 7, 20),
        ("tied", 1, 8, 10),
    ]


def test_backup_progress_uses_only_latest_capture(fleet):
    captures_df = fleet(
        "session_captures",
        {
            "command": "backup log",
            "remaining_ms": 90_300,
            "elapsed_ms": -300,
            "percent_complete": float("nan"),
        },
        {"server": "b", "captured_at": ago(hours=1), "command": "BACKUP DATABASE"},
        {"server": "b", "command": "SELECT"},
    )
    progress_df = backups.backup_progress(
        captures_df, fleet("plan_cache"), fleet("server_databases"), NOW
    )
    assert values(
        progress_df,
        "finish_at",
        "elapsed_min",
        "remaining_min",
        "percent_complete",
        "statement_text",
    ) == [
        (ago(milliseconds=-90_300), Decimal("-0.01"), Decimal("1.51"), None, ""),
    ]
