from datetime import datetime

import pytest

from fleetlens import Table
from fleetlens.cli import main, utc_time
from fleetlens.commands import COMMANDS
from tests.fleet import NOW, ago, create_df, values


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: fleetlens" in capsys.readouterr().out


def test_timestamps_with_offset_are_converted_to_utc():
    assert (
        utc_time("2025-03-10T13:30+05:30")
        == utc_time("2025-03-10 08:00")
        == datetime(2025, 3, 10, 8)
    )


def test_query_command_respects_as_of(spark, fleet, output):
    fleet.deliver(
        "log_lines",
        {"logged_at": ago(days=30), "line_text": "then"},
        {"logged_at": NOW, "line_text": "now"},
    )
    path_args = f"--exports {fleet.exports.folder} --output {output}"
    main(f"query --query recent_error_log {path_args} --as-of 2025-02-08T08:30".split())
    assert values(spark.read.parquet(output), "line_text") == ["then"]


def test_snapshot_options_are_passed_to_job(spark, fleet, output):
    fleet.deliver("session_captures", {"cpu_ms": 5000, "input_buffer": "EXEC p"}, {})
    for name in ("server_databases", "fleet_servers", "plan_cache", "agent_jobs"):
        fleet.deliver(name)
    options = "--as-of 2025-03-10T08:00 --sleeping all --show outer_command --minimums cpu_s=5 --order grant"
    main(
        f"session-snapshot --exports {fleet.exports.folder} --output {output} {options}".split()
    )
    assert values(Table(spark, f"{output}/sessions").read(), "outer_command") == [
        "EXEC p"
    ]


def test_parquet_files_can_be_imported_and_archived(spark, output, capsys):
    create_df(
        spark, "n int, at timestamp_ntz", [(1, ago(days=45)), (2, NOW)]
    ).write.parquet(f"{output}/files")
    table_args = f"--table {output}/live --time-column at"
    main(f"import-table --files {output}/files {table_args}".split())
    main(
        f"archive {table_args} --archive {output}/old --audit {output}/audit --as-of 2025-03-10 --months 1".split()
    )
    assert capsys.readouterr().out == "Archived 1 rows.\n"
    assert values(Table(spark, f"{output}/live").read(), "n") == [2]
