from decimal import Decimal

from fleetlens.operators import capacity, catalog, growth
from tests.fleet import NOW, ago, values


def test_drive_usage_rounds_values_with_any_number_of_decimals(fleet):
    lines = [
        "C:\\|102400%9830*",
        "e:\\ | 1535.99999999999999999999999999999999999999999 % 0.5 * note",
        "F:|0.4%0*",
        "G:\\|2047,5%11*",
        "H:|%*",
        "I:|5.%1*",
        "J:|1234567890123456%1*",
        "\\\\?\\Volume|1%1*",
        None,
    ]
    rows = [{"log_name": "drive", "line_text": line} for line in lines]
    stale_row = {
        "log_name": "drive",
        "captured_at": ago(days=1),
        "line_text": "Z:|1%1*",
    }
    usage_df = capacity.drive_usage(fleet("log_lines", *rows, stale_row), NOW)
    assert values(
        usage_df, "drive", "total_gb", "used_gb", "free_gb", "pct_full", "is_flagged"
    ) == [
        ("C:\\", 100, 90, 10, 90, False),
        ("F:", 0, 0, 0, None, False),
        ("e:\\", 1, 1, 0, 100, True),
    ]


def test_low_disk_check_uses_rounded_free_percentage(fleet):
    volumes = {
        "alerts": (100_000, 9994),
        "quiet": (100_000, 9995),
        "unsized": (0, 0),
        "huge": (2**62, 2**55),
    }
    files = [
        {"mount_point": name, "total_bytes": total, "available_bytes": free}
        for name, (total, free) in volumes.items()
    ]
    snapshots_df = fleet(
        "storage_snapshots",
        {"db_files": files},
        {"database_name": "Other", "db_files": files},
    )
    assert values(
        capacity.find_low_disk_volumes(snapshots_df, NOW), "mount_point", "free_pct"
    ) == [
        ("alerts", Decimal("9.99")),
        ("huge", Decimal("0.78")),
    ]


def test_temp_file_usage_formats_growth_settings(fleet):
    files = [
        {"size_pages": 0, "used_pages": 0, "growth": 0, "max_size_pages": -1},
        {"size_pages": 100, "used_pages": 81, "growth": 10, "is_percent_growth": True},
        {
            "size_pages": 100,
            "used_pages": 80,
            "growth": 131_136,
            "max_size_pages": 268_435_456,
        },
    ]
    files = [
        {"file_id": file_id, "mount_point": "T:", **file}
        for file_id, file in enumerate(files)
    ]
    usage_df = capacity.temp_file_usage(
        fleet("storage_snapshots", {"database_name": "tempdb", "db_files": files}), NOW
    )
    assert values(
        usage_df,
        "file_id",
        "pct_full",
        "is_flagged",
        "auto_growth",
        "growth_step",
        "max_size",
    ) == [
        (0, None, False, "OFF", "0 MB", "UNLIMITED"),
        (1, 81, True, "ON", "10%", None),
        (2, 80, False, "ON", "1,025 MB", "2,048.00 GB"),
    ]


def test_target_free_space_is_percentage_of_used_space(fleet):
    files = [
        {"file_id": mb, "size_pages": mb * 128, "used_pages": 101 * 128}
        for mb in (122, 123)
    ]
    candidates_df = capacity.shrink_candidates(
        fleet("storage_snapshots", {"db_files": files}), NOW
    )
    assert values(candidates_df, "size_mb", "target_free_mb", "excess_mb") == [
        (123, 21, 1)
    ]


def test_shrink_history_ignores_null_sizes_and_decreases_within_same_megabyte(fleet):
    pages = [(1300, 1280), (1281, 768), (None, 5), (640, None)]
    rows = [
        {
            "captured_at": ago(days=9 - day),
            "db_files": [{"file_id": 1, "size_pages": size, "used_pages": used}],
        }
        for day, (size, used) in enumerate(pages)
    ]
    shrinks_df = capacity.shrink_history(fleet("storage_snapshots", *rows))
    assert values(shrinks_df, "before_mb", "after_mb", "used_mb", "target_free_mb") == [
        (10, 5, None, 2)
    ]


def test_size_trends_use_latest_daily_snapshot_and_leave_gaps_null(fleet):
    table = {
        "schema_name": "dbo",
        "table_name": "Orders",
        "row_count": 7,
        "size_mb": Decimal(2),
    }
    snapshots_df = fleet(
        "storage_snapshots",
        {"captured_at": ago(days=6), "size_mb": Decimal(1)},
        {
            "captured_at": ago(days=6),
            "database_name": "Dropped",
            "size_mb": Decimal(99),
        },
        {"captured_at": ago(days=3), "database_name": "MSDB", "size_mb": Decimal(99)},
        {"captured_at": ago(hours=5), "size_mb": Decimal(2)},
        {"size_mb": Decimal(3), "table_sizes": [table]},
        {"database_name": "Unsized"},
    )
    trends_df = growth.size_trends(snapshots_df, NOW)
    assert values(
        growth.database_size_trend(trends_df), "size_rank", "database_name", "sizes_mb"
    ) == [
        (1, "Sales", [1, None, 3]),
        (2, "Unsized", [None, None, None]),
    ]
    assert values(growth.table_size_trend(trends_df), "row_count", "sizes_mb") == [
        (7, [None, None, 2])
    ]


def test_catalog_lists_only_temporal_columns_of_known_tables(fleet):
    columns = [
        (1, 3, "placed", 1),
        (1, 1, "opens", 2),
        (1, 2, "version", 3),
        (1, 4, None, 1),
        (1, 5, "untyped", None),
    ]
    columns += [(2, 1, "orphan", 1), (9, 1, "of_view", 1)]
    database = {
        "cat_schemas": [{"schema_id": 1, "name": None}],
        "cat_types": [
            {"type_id": type_id, "name": name}
            for type_id, name in enumerate(["DateTime2", "time", "timestamp"], start=1)
        ],
        "cat_tables": [
            {"object_id": 1, "schema_id": 1, "name": "Orders"},
            {"object_id": 2, "schema_id": None},
        ],
        "cat_columns": [
            dict(zip(("object_id", "column_id", "name", "type_id"), column))
            for column in columns
        ],
    }
    temporal_df = catalog.temporal_columns(
        fleet("server_databases", database, {"database_id": 6})
    )
    assert values(catalog.column_inventory(temporal_df), "line_no", "column_name") == [
        (1, "opens"),
        (2, "placed"),
        (3, None),
    ]
    assert values(catalog.temporal_columns_by_table(temporal_df), "date_columns") == [
        "opens (time), placed (DateTime2)"
    ]
