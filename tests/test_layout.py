"""Tests that capture indexing and session bucketing preserve results while reducing file reads and shuffles."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from fleetlens import Exports
from fleetlens.commands import partition_exports
from fleetlens.plans import layout
from fleetlens.queries.index import QUERIES
from fleetlens.sources.schemas import SNAPSHOT_ROWS
from tests.fleet import NOW, FleetBuilder, ago, values
from tests.stops import corrupt_files

LOOKUP_TABLES = ("fleet_servers", "server_databases", "plan_cache")
# As of the report time, server "b" has no capture for today and server "silent" stopped reporting three weeks ago.
CAPTURES = [
    *(("a", ago(days=age, minutes=10)) for age in range(-1, 30)),
    *(("b", ago(days=age, hours=-1)) for age in range(30)),
    *(("silent", ago(days=age)) for age in range(21, 30)),
]
REQUIRED_PARTITIONS = {f"row_date={ago(days=age).date()}" for age in (0, 1, 21)}


def deliver_snapshots(fleet, captures):
    capture_ages = [
        ({"server": server, "captured_at": ts}, (NOW - ts).days + 2)
        for server, ts in captures
    ]
    file = {
        "file_id": 1,
        "size_pages": 128_000,
        "used_pages": 128,
        "mount_point": "D:",
        "total_bytes": 1000,
    }
    fleet.deliver(
        "storage_snapshots",
        *(
            {
                **capture,
                "database_name": name,
                "db_files": [{**file, "available_bytes": age, "growth": age}],
            }
            for capture, age in capture_ages
            for name in ("Sales", "tempdb")
        ),
    )
    fleet.deliver(
        "log_lines",
        *(
            {**capture, "log_name": "drive", "line_text": f"C:|99%{age}*"}
            for capture, age in capture_ages
        ),
    )
    fleet.deliver(
        "admin_log",
        *(
            {**capture, "kind": "task", "task_id": age, "started_at": NOW}
            for capture, age in capture_ages
        ),
    )
    fleet.deliver(
        "session_captures",
        *(
            {**capture, "command": "BACKUP", "remaining_ms": age}
            for capture, age in capture_ages
        ),
    )


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return raw and partitioned folders of the same exports. Partitions without a latest capture are corrupted."""
    raw, partitioned = (
        FleetBuilder(spark, tmp_path_factory.mktemp(name))
        for name in ("flat", "laid_out")
    )
    deliver_snapshots(raw, CAPTURES)
    for fleet in (raw, partitioned):
        for name in LOOKUP_TABLES:
            fleet.deliver(
                name, *({"server": server} for server in ("a", "b", "silent"))
            )
    partition_exports(
        raw.exports, partitioned.exports.folder, only=list(SNAPSHOT_ROWS), buckets=2
    )
    files = Path(partitioned.exports.folder).glob("*/row_date=*/*.parquet")
    corrupt_files(file for file in files if file.parent.name not in REQUIRED_PARTITIONS)
    return raw.exports.folder, partitioned.exports.folder


@pytest.mark.parametrize(
    "name",
    [
        "drive_usage",
        "low_disk_alert",
        "temp_file_usage",
        "user_file_usage",
        "shrink_candidates",
        "backup_status_report",
        "backup_task_refresh",
    ],
)
def test_latest_captures_read_only_required_partitions_and_include_stale_server(
    spark, folders, name
):
    raw_rows, partitioned_rows = (
        sorted(QUERIES[name](spark, folder).collect()) for folder in folders
    )
    assert partitioned_rows == raw_rows
    assert {row.server for row in partitioned_rows} == {"a", "b", "silent"}


@pytest.mark.parametrize("name", SNAPSHOT_ROWS)
def test_dynamic_partition_pruning_applies_with_auto_broadcast_disabled(
    spark, folders, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = Exports(spark, folders[1]).latest(name, NOW)
    assert {f"row_date={row.row_date}" for row in df.collect()} == REQUIRED_PARTITIONS
    assert "dynamicpruning" in df._jdf.queryExecution().executedPlan().toString()


def test_late_captures_are_indexed_and_unindexed_partitions_are_read(
    spark, fleet, output
):
    def get_latest_capture_times(as_of):
        return values(QUERIES["low_disk_alert"](spark, output, as_of), "captured_at")

    for times in ([ago(days=3), ago(hours=-1)], [ago(hours=1), ago(hours=-2)]):
        deliver_snapshots(fleet, [("a", ts) for ts in times])
        partition_exports(fleet.exports, output, only=["storage_snapshots"])
    assert values(
        Exports(spark, output).index("storage_snapshots").days.read(), "first_at"
    ) == [
        ago(days=3),
        ago(hours=1),
        ago(hours=-1),
    ]
    deliver_snapshots(fleet, [("a", ago(days=-2))])
    layout.partition_export(
        fleet.exports, "storage_snapshots", output
    ).awaitTermination()
    assert get_latest_capture_times(ago(days=1)) + get_latest_capture_times(
        NOW + timedelta(days=5)
    ) == [ago(days=3), ago(days=-2)]


def test_bucketed_sessions_give_the_same_snapshot_with_fewer_shuffles(
    spark, tiny_folder, tmp_path, configure
):
    sample, landing, partitioned = (
        Exports(spark, str(folder))
        for folder in (tiny_folder, tmp_path / "in", tmp_path / "out")
    )
    sample["session_captures"].write.parquet(landing.path("session_captures"))
    for name in LOOKUP_TABLES:
        sample[name].write.parquet(partitioned.path(name))
    partition_exports(landing, partitioned.folder, only=["session_captures"])

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unbucketed_df, bucketed_df = (
        QUERIES["session_snapshot"](spark, exports.folder)
        for exports in (sample, partitioned)
    )
    shuffle_counts = [
        len(
            re.findall(
                "Exchange hashpartitioning",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        for df in (unbucketed_df, bucketed_df)
    ]
    assert shuffle_counts[1] <= shuffle_counts[0] - 4
    assert sorted(bucketed_df.collect()) == sorted(unbucketed_df.collect()) != []
