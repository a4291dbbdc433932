import shutil
import uuid
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from fleetlens import Exports
from fleetlens.cli import main
from fleetlens.operators import waits
from fleetlens.plans.database import MonitoringDatabase, update_database
from fleetlens.queries.plain_sql import load_sql_statement
from fleetlens.scratch import ScratchDirectory
from tests.comparison import assert_matches_sql, connect
from tests.fleet import NOW, ago, make_ple_counter, started, values
from tests.scans import count_scanned_rows


def generate_database_name():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def exports(fleet):
    """Return exports with one distinct row per history dataset on each of three days."""
    timestamps = [ago(days=5), ago(days=2), NOW]
    for name in ("fleet_servers", "server_databases", "agent_jobs"):
        fleet.deliver(name, {})
    fleet.deliver("plan_cache")
    fleet.deliver(
        "host_polls",
        *(
            {
                "captured_at": ts,
                "received_at": ts,
                "counters": [make_ple_counter(ts.day)],
            }
            for ts in timestamps
        ),
    )
    fleet.deliver(
        "wait_stats",
        *(
            {"captured_at": ts, "wait_ms": 1000 * ts.day, "tasks": ts.day}
            for ts in timestamps
        ),
    )
    fleet.deliver(
        "session_captures",
        *(
            {"captured_at": ts, "session_id": 1, "database_id": 5}
            for ts in timestamps * 2
        ),
    )
    fleet.deliver("job_history", *map(started, timestamps))
    return fleet.exports


def test_view_and_tables_match_standalone_jobs(spark, sample_folder, output):
    name = generate_database_name()
    for as_of in (ago(days=2), NOW, ago(hours=-12)):
        update_database(Exports(spark, sample_folder), output, as_of, name=name)
    for table, query in [
        ("request_review", "session_history_review"),
        ("wait_history", "wait_stats_collection"),
    ]:
        with connect(sample_folder) as connection:
            columns = ", ".join(connection.sql(load_sql_statement(query)).columns)
        assert_matches_sql(
            spark.sql(f"SELECT {columns} FROM {name}.{table}"),
            load_sql_statement(query),
            sample_folder,
        )


def test_rerun_after_failure_is_idempotent_and_partition_cleanup_leaves_plain_parquet(
    spark, exports
):
    scratch_dir = ScratchDirectory(spark, "test")
    name = generate_database_name()
    original_append_new = MonitoringDatabase.append_new

    def append_then_fail(*args):
        original_append_new(*args)
        raise InterruptedError

    update_database(
        exports, scratch_dir.path, ago(days=4), name=name, reclaim=scratch_dir.remove
    )
    with patch.object(
        MonitoringDatabase, "append_new", append_then_fail
    ), pytest.raises(InterruptedError):
        update_database(
            exports, scratch_dir.path, NOW, name=name, reclaim=scratch_dir.remove
        )
    database = update_database(
        exports, scratch_dir.path, NOW, name=name, reclaim=scratch_dir.remove
    )

    assert values(database["ple_history"], "ple") == [5, 8, 10]
    assert values(database["wait_history"], "wait_s") == [2, 3, 5]
    assert values(database["job_runs"], "row_id", "archived_at") == [
        (1, ago(days=4)),
        (3, NOW),
    ]
    assert values(database["request_review"], "captured_at", "captures") == [(NOW, 2)]
    parquet_glob = (
        f"{scratch_dir.path.removeprefix('file:')}/session_history/*/*.parquet"
    )
    assert duckdb.sql(
        f"SELECT captured_at FROM '{parquet_glob}' ORDER BY 1"
    ).fetchall() == [(ago(days=2),), (NOW,)]


def test_expired_partitions_awaiting_cleanup_are_hidden_from_all_readers(
    spark, exports, output, capsys
):
    name = generate_database_name()
    command = f"update-database --exports {exports.folder} --location {output} --name {name} --as-of".split()
    for as_of in (ago(days=4), NOW):
        main([*command, str(as_of)])
    expired_path = f"{output}/session_history/row_date=2025-03-05"
    assert (
        capsys.readouterr().out == f"{expired_path}\n" and Path(expired_path).is_dir()
    )

    other_session = spark.newSession()
    script_db_name = generate_database_name()
    for sql in (
        max(Path(output, "_catalog").glob("*.sql"))
        .read_text()
        .replace(name, script_db_name)
        .split(";\n")[:-1]
    ):
        other_session.sql(sql)
    registered_db = MonitoringDatabase(other_session, output, generate_database_name())
    registered_db.register()
    for db_name in (name, script_db_name, registered_db.name):
        assert values(
            other_session.sql(f"SELECT * FROM {db_name}.session_history"), "captured_at"
        ) == [ago(days=2), NOW]
        assert values(
            other_session.sql(f"SELECT * FROM {db_name}.request_review"), "captures"
        ) == [2]
    with pytest.raises(ValueError, match="choose another name"):
        MonitoringDatabase(other_session, f"{output}/elsewhere", name).register()


@pytest.mark.parametrize("inside", ["", "-other/a", "/../a"])
def test_scratch_directory_refuses_to_remove_outside_paths(spark, inside):
    scratch_dir = ScratchDirectory(spark, "test")
    with pytest.raises(ValueError, match="not inside"):
        scratch_dir.remove(scratch_dir.path + inside)


def test_update_ranks_only_new_and_late_captures(fleet, exports, output):
    name = generate_database_name()
    update_database(exports, output, ago(days=1), name=name)
    fleet.deliver(
        "wait_stats", {"captured_at": ago(days=3), "wait_ms": 7000, "tasks": 7}
    )
    with patch.object(waits, "top_waits", wraps=waits.top_waits) as top_waits_spy:
        for _ in range(2):
            database = update_database(exports, output, NOW, name=name)
    # The late capture also changes the next capture's interval.
    assert [
        values(call.args[0], "captured_at") for call in top_waits_spy.call_args_list
    ] == [[ago(days=3), ago(days=2), NOW]]
    assert values(database["wait_history"], "captured_at", "wait_s") == [
        (ago(days=5), 5),
        (ago(days=3), 2),
        (ago(days=2), 3),
        (NOW, 2),
    ]


def test_ranking_does_not_scan_intervals_from_earlier_runs(
    fleet, exports, output, configure
):
    configure("spark.sql.adaptive.enabled", False)
    name = generate_database_name()
    fleet.deliver(
        "wait_stats", {"captured_at": ago(hours=1), "wait_ms": 9000, "tasks": 9}
    )
    update_database(exports, output, ago(hours=1), name=name)
    with patch.object(waits, "top_waits", wraps=waits.top_waits) as top_waits_spy:
        database = update_database(exports, output, NOW, name=name)
    assert count_scanned_rows(top_waits_spy.call_args.args[0]) == 1
    assert values(database["wait_history"], "wait_s") == [1, 1, 3, 5]


def test_inventory_scans_each_file_once_and_counts_hidden_rows_as_stored(
    fleet, exports, output, configure
):
    configure("spark.sql.adaptive.enabled", False)
    name = generate_database_name()
    fleet.deliver(
        "host_polls", {"captured_at": None, "counters": [make_ple_counter(1)]}
    )
    for as_of in (ago(days=4), NOW):
        database = update_database(exports, output, as_of, name=name)
    shutil.copy(
        next(Path(output).glob("job_runs/row_date=2025-03-10/*.parquet")),
        f"{output}/job_runs/stray.parquet",
    )
    inventory_df = database.inventory()
    assert values(
        inventory_df.filter("row_count != stored_rows"),
        "object_name",
        "row_count",
        "stored_rows",
    ) == [
        ("job_runs", 1, 2),
        ("session_history", 0, 1),
    ]
    assert values(
        inventory_df.filter("row_date IS NULL"), "object_name", "stored_rows"
    ) == [("ple_history", 1)]
    # The view rescans the two unexpired session rows.
    assert (
        count_scanned_rows(inventory_df)
        == sum(values(inventory_df.dropna(subset="stored_rows"), "stored_rows")) + 2
    )
