"""Tests for the index of latest captures and backups, with a different server ceasing to report each day."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetlens import Exports
from fleetlens.commands import partition_exports
from fleetlens.operators.backups import get_latest_backups
from fleetlens.operators.keyed import get_latest_capture
from fleetlens.plans import layout
from fleetlens.sources import latest
from tests.fleet import NOW, ago, values
from tests.stops import corrupt_files

NAME, AGES = "storage_snapshots", range(1, 6)


def make_snapshot(server, captured_at, database="Sales"):
    return {"server": server, "captured_at": captured_at, "database_name": database}


def get_latest_rows(snapshots, as_of):
    return values(
        get_latest_capture(snapshots, as_of), "server", "captured_at", "database_name"
    )


def test_latest_captures_skip_files_with_only_superseded_captures(
    spark, fleet, output, monkeypatch
):
    batches = [
        [make_snapshot(f"gone-{age}", ago(days=age)) for age in AGES],
        [
            make_snapshot(server, ago(days=age, hours=1), "unread")
            for age in AGES[1:]
            for server in ("a", f"gone-{age}")
        ],
        [
            make_snapshot("a", ago(hours=-1)),
            make_snapshot("a", ago(hours=1)),
            make_snapshot("gone-3", ago(days=3), "second half"),
        ],
    ]
    for rows in batches:
        fleet.deliver(NAME, *rows)
        partition_exports(fleet.exports, output, only=[NAME])
    fleet.deliver(
        NAME, make_snapshot("gone-4", ago(days=4, hours=-1), "not indexed yet")
    )
    layout.partition_export(fleet.exports, NAME, output).awaitTermination()
    files = Path(output).glob(f"{NAME}.parquet/*/*.parquet")
    corrupt_files(
        file
        for file in files
        if pq.read_table(file)["database_name"][0].as_py() == "unread"
    )

    partitioned_exports = Exports(spark, output)
    expected = get_latest_rows(fleet.exports[NAME], NOW)
    assert get_latest_rows(partitioned_exports.latest(NAME, NOW), NOW) == expected
    assert {row[2] for row in expected} == {"Sales", "second half", "not indexed yet"}
    monkeypatch.setattr(latest, "MOST_PICKED_FILES", 5)
    assert get_latest_rows(partitioned_exports.latest(NAME, NOW), NOW) == expected
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        get_latest_rows(partitioned_exports[NAME], NOW)


def test_latest_backups_prune_old_partitions_and_use_end_time(spark, fleet, output):
    def make_backup(op_type, started_at, ended_at, **fields):
        return {
            "op_type": op_type,
            "started_at": started_at,
            "ended_at": ended_at,
            **fields,
        }

    fleet.deliver(
        "admin_log",
        *(
            make_backup("L", ago(days=age, hours=2), ago(days=age, hours=1))
            for age in range(30)
        ),
        make_backup("L", NOW, ago(hours=-1)),
        make_backup("L", NOW, None),
        make_backup("D", ago(days=25), ago(days=25), database_name="SALES"),
        make_backup("D", ago(days=9), ago(days=9), media_set_id=None),
        make_backup("I", ago(days=4), ago(days=1)),
        make_backup("I", ago(days=3), ago(days=2)),
    )
    partition_exports(fleet.exports, output, only=["admin_log"])
    required_partitions = {
        f"row_date={ago(days=age).date()}" for age in (0, 2, 3, 4, 25)
    }
    corrupt_files(
        file
        for file in Path(output).glob("admin_log.parquet/*/*.parquet")
        if file.parent.name not in required_partitions
    )

    def get_latest_backup_times(as_of):
        backups = get_latest_backups(
            fleet("server_databases", {}),
            Exports(spark, output).latest("backups", as_of),
            as_of,
        )
        return values(backups, "full_at", "diff_at", "log_at")

    assert get_latest_backup_times(NOW) == [(ago(days=25), ago(days=1), ago(hours=1))]
    assert get_latest_backup_times(ago(days=2)) == [
        (ago(days=25), ago(days=2), ago(days=2, hours=1))
    ]
