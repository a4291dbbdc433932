from datetime import date, datetime
from pathlib import Path

import pytest

from fleetlens import Table
from fleetlens.operators.retention import archive_cutoff
from fleetlens.plans.archival import (
    ArchiveError,
    ArchiveRun,
    AuditTrail,
    archive_rows,
    write_archival_report,
)
from fleetlens.plans.upkeep import compact, build_view_ddl
from fleetlens.sources.catalog import run_statements
from tests.fleet import create_df, values
from tests.stops import corrupt_files, stopped_after

AS_OF = datetime(2024, 5, 31, 10)
MUCH_LATER = datetime(2030, 1, 1)
EXPIRED_ROWS = [
    (1, datetime(2023, 1, 5)),
    (1, datetime(2023, 1, 5)),
    (2, datetime(2024, 2, 28, 23, 59, 59)),
]
RETAINED_ROWS = [(3, datetime(2024, 2, 29)), (4, None), (5, datetime(2024, 5, 1))]
SCHEMA = "n int, at timestamp_ntz"


def make_tables(spark, output, split_by="at"):
    live = Table(spark, f"{output}/live", split_by, "month")
    live.append(create_df(spark, SCHEMA, EXPIRED_ROWS + RETAINED_ROWS))
    return (
        live,
        Table(spark, f"{output}/archive", "at", "month"),
        AuditTrail(spark, f"{output}/audit"),
    )


def read_table_rows(table):
    return values(table.read(), "n", "at") if table.exists() else []


def test_cutoff_uses_calendar_months():
    assert archive_cutoff(AS_OF) == datetime(2024, 2, 29)
    assert archive_cutoff(date(2024, 1, 31), months=14) == datetime(2022, 11, 30)


@pytest.mark.parametrize("split_by", ["at", None])
def test_rerun_archives_no_rows_but_is_audited(spark, output, split_by):
    live, archive, audit = make_tables(spark, output, split_by)
    assert [archive_rows(live, archive, audit, "at", AS_OF) for _ in range(2)] == [3, 0]
    assert (read_table_rows(live), read_table_rows(archive)) == (
        RETAINED_ROWS,
        EXPIRED_ROWS,
    )
    assert values(audit.entries(), "run_no", "entry", "batch_date", "row_count") == [
        (1, "batch", date(2023, 1, 5), 2),
        (1, "batch", date(2024, 2, 28), 1),
        (1, "close", None, 0),
        (1, "master", None, 3),
        (2, "close", None, 0),
        (2, "master", None, 0),
    ]
    assert (
        audit.master.read()
        .filter("contains(filter_text, run_id)")
        .select("run_id")
        .distinct()
        .count()
        == 2
    )


def test_daily_report_is_built_from_audit_trail(spark, output):
    live, archive, audit = make_tables(spark, output)
    archive_rows(live, archive, audit, "at", AS_OF)
    summary_df = write_archival_report(
        audit.runs("lake"), f"{output}/report", AS_OF.date()
    )
    assert values(summary_df, "server", "source_table", "row_count") == [
        ("lake", live.path, 3)
    ]


def test_partitions_after_cutoff_are_not_rewritten(spark, output):
    live, archive, audit = make_tables(spark, output)
    recent_files = live.read({202405}).inputFiles()
    archive_rows(live, archive, audit, "at", AS_OF)
    assert live.read({202405}).inputFiles() == recent_files != []


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_restart_resumes_interrupted_run(spark, output, writes):
    live, archive, audit = make_tables(spark, output)
    with stopped_after(writes):
        archive_rows(live, archive, audit, "at", AS_OF)
    (run_id,) = values(audit.master.read(), "run_id")
    assert set(read_table_rows(live) + read_table_rows(archive)) == set(
        EXPIRED_ROWS + RETAINED_ROWS
    )

    assert archive_rows(live, archive, audit, "at", MUCH_LATER) == 3
    assert (read_table_rows(live), read_table_rows(archive)) == (
        RETAINED_ROWS,
        EXPIRED_ROWS,
    )
    assert values(audit.entries(), "run_id", "row_count") == [
        (run_id, count) for count in (0, 1, 2, 3)
    ]


def test_rows_appended_during_interruption_are_deferred_to_next_run(spark, output):
    live, archive, audit = make_tables(spark, output)
    ArchiveRun.open(live, archive, audit, "at", AS_OF).copy()
    live.append(create_df(spark, SCHEMA, EXPIRED_ROWS[:1]))
    archive_rows(live, archive, audit, "at", AS_OF)
    assert (read_table_rows(live), read_table_rows(archive)) == (
        EXPIRED_ROWS[:1] + RETAINED_ROWS,
        EXPIRED_ROWS,
    )


def test_compaction_during_interruption_does_not_duplicate_rows(spark, output):
    live, archive, audit = make_tables(spark, output)
    ArchiveRun.open(live, archive, audit, "at", AS_OF).copy()
    live.append(create_df(spark, SCHEMA, EXPIRED_ROWS[:1]))
    compact(live)
    assert archive_rows(live, archive, audit, "at", MUCH_LATER) == 4
    assert (read_table_rows(live), read_table_rows(archive)) == (
        RETAINED_ROWS,
        EXPIRED_ROWS[:1] + EXPIRED_ROWS,
    )


def test_rows_expired_during_interruption_remain_in_archive(spark, output):
    live, archive, audit = make_tables(spark, output)
    ArchiveRun.open(live, archive, audit, "at", AS_OF).copy()
    live.replace(create_df(spark, SCHEMA, []), {202301})
    assert archive_rows(live, archive, audit, "at", MUCH_LATER) == 3
    assert (read_table_rows(live), read_table_rows(archive)) == (
        RETAINED_ROWS,
        EXPIRED_ROWS,
    )


def test_unknown_column_raises_without_opening_run(spark, output):
    live, archive, audit = make_tables(spark, output)
    with pytest.raises(ValueError, match="no column created"):
        archive_rows(live, archive, audit, "created", AS_OF)
    assert audit.last_run(live) is None


def test_no_rows_are_deleted_when_archive_is_incomplete(spark, output):
    live, archive, audit = make_tables(spark, output)
    run = ArchiveRun.open(live, archive, audit, "at", AS_OF)
    archive.append(create_df(spark, SCHEMA, EXPIRED_ROWS[:2]), run.run_id)
    with pytest.raises(ArchiveError, match="should keep and move"):
        archive_rows(live, archive, audit, "at", AS_OF)
    assert read_table_rows(live) == EXPIRED_ROWS + RETAINED_ROWS


def test_counts_observed_during_copy_avoid_rescanning_expired_rows(spark, output):
    live, archive, audit = make_tables(spark, output)
    run = ArchiveRun.open(live, archive, audit, "at", AS_OF)
    assert (expected_counts := run.copy()) == [1, 3]
    corrupt_files(Path(live.path).glob("row_period=202301/*/*.parquet"))
    run.remove(expected_counts)
    assert (run.close(), read_table_rows(live), read_table_rows(archive)) == (
        3,
        RETAINED_ROWS,
        EXPIRED_ROWS,
    )


def test_inflated_observed_counts_trigger_recount(spark, output):
    live, archive, audit = make_tables(spark, output)
    run = ArchiveRun.open(live, archive, audit, "at", AS_OF)
    run.remove([2 * count for count in run.copy()])
    assert read_table_rows(live) == RETAINED_ROWS


def test_both_tables_are_readable_by_plain_spark_after_archival(spark, output):
    live, archive, audit = make_tables(spark, output)
    archive_rows(live, archive, audit, "at", AS_OF)
    run_statements(spark, build_view_ddl(live, "live_rows"))
    assert values(spark.sql("SELECT * FROM live_rows"), "n", "at") == RETAINED_ROWS
    assert values(spark.read.parquet(archive.path), "n", "at") == EXPIRED_ROWS
