from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetlens import Table
from fleetlens.plans.upkeep import (
    compact,
    list_obsolete_folders,
    build_view_ddl,
    count_writes_per_period,
)
from tests.fleet import create_df, values

MONDAY = datetime(2025, 3, 3, 9, 5, 7, 500)
TUESDAY = datetime(2025, 3, 4)


@pytest.fixture
def table(spark, output):
    return Table(spark, output, "at")


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, "key string, at timestamp_ntz, n int", records
    )


def test_first_write_creates_table_even_when_empty(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows())
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_read_prunes_partitions_by_period(table, rows):
    table.append(rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)))
    monday_df = table.read({table.period_of(MONDAY)})
    assert values(monday_df, "key") == ["a"]
    assert all("20250303" in path for path in monday_df.inputFiles())
    assert values(table.read(), "key") == ["a", "b", "c"]


@pytest.mark.parametrize(
    "grain, period", [("year", 2025), ("hour", 2025030309), ("second", 20250303090507)]
)
def test_dataframe_and_datetime_periods_match(spark, output, rows, grain, period):
    table = Table(spark, output, "at", grain)
    assert (
        table.periods_of(rows(("a", MONDAY, 1)))
        == {table.period_of(MONDAY)}
        == {period}
    )


def test_append_new_treats_null_keys_as_equal(table, rows):
    table.append_new(rows(("a", MONDAY, 1), (None, None, 2)), ["key", "at"])
    table.append_new(
        rows(("a", MONDAY, 8), (None, None, 9), ("a", TUESDAY, 3)), ["key", "at"]
    )
    assert values(table.read(), "n") == [1, 2, 3]


def test_upsert_appends_only_changed_rows(spark, table, rows):
    table.append(
        rows(
            ("a", MONDAY, 1),
            (None, MONDAY, 2),
            ("a", TUESDAY, 3),
            *[("b", MONDAY, 0)] * 2
        )
    )
    for updated_row in [("a", MONDAY, 7), ("a", MONDAY, 4), (None, MONDAY, 5)]:
        table.upsert(rows(updated_row), ["key", "at"])
    table.upsert(
        rows(("c", MONDAY, 6)),
        ["key", "at"],
        removing=rows(*((key, MONDAY, 0) for key in "bcd")),
    )
    assert values(table.read(), "n") == [3, 4, 5, 6]
    assert spark.read.parquet(table.path).count() == 5 + 3 + 2
    with pytest.raises(ValueError, match="already changed by key, at"):
        table.upsert(rows(), ["n"])


def test_append_only_table_reads_as_plain_parquet_after_partial_write_retry(
    spark, table, rows
):
    input_df = rows(("a", MONDAY, 1), ("b", TUESDAY, 2))
    original_save = Table._save
    with patch.object(
        Table,
        "_save",
        lambda self, df, commit: original_save(self, df.filter("n = 1"), commit),
    ):
        table.append_new(input_df, ["key"])
    table.append_new(input_df, ["key"])
    assert values(spark.read.parquet(table.path), "n") == [1, 2]


def test_catalog_view_returns_current_rows(spark, table, rows):
    table.append(rows(("a", MONDAY, 1), ("b", MONDAY, 2), ("c", TUESDAY, 3)))
    table.write(rows(("never", MONDAY, 0)))
    table.upsert(rows(("a", MONDAY, 4)), ["key"])
    table.replace(rows(("d", TUESDAY, 5)), {20250304})
    new_session = spark.newSession()
    for statement in build_view_ddl(table, "changed_rows"):
        new_session.sql(statement)
    assert sorted(new_session.sql("SELECT * FROM changed_rows").collect()) == sorted(
        table.read().collect()
    )
    assert values(table.read(), "n") == [2, 4, 5]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows(("a", MONDAY, 1)))
    table.append(rows(("b", MONDAY, 2)).withColumn("note", F.lit("new")))
    assert values(table.read(), "key", "note") == [("a", None), ("b", "new")]
    with pytest.raises(ValueError, match="Column n is stored as int"):
        table.append(rows(("c", MONDAY, 3)).withColumn("n", F.lit("three")))


def test_reads_use_snapshot_isolation(spark, table, rows):
    table.append(rows(("a", MONDAY, 1)))
    snapshot_df = table.read()
    table.write(rows(("never", MONDAY, 0)))
    assert values(table.read(), "key") == ["a"]
    table.replace(rows(("b", MONDAY, 2)))
    assert values(snapshot_df, "key") == ["a"]
    assert values(table.read(), "key") == ["b"]
    assert values(spark.read.parquet(*list_obsolete_folders(table)), "key") == [
        "a",
        "never",
    ]


def test_conflicting_concurrent_commit_fails(table, rows):
    stale_commit = table.write(rows(("second", MONDAY, 2)))
    table.append(rows(("first", MONDAY, 1)))
    with pytest.raises(FileExistsError):
        table.commit(stale_commit)
    assert values(table.read(), "key") == ["first"]


def test_latest_commit_is_found_after_any_number_of_writes(table):
    for commit_number in range(1, 19):
        table.commit(table.commits.start(table.commits.last(), None))
        assert table.commits.last().number == commit_number


def test_table_persists_partition_spec(spark, output, table, rows):
    table.append(rows(("a", MONDAY, 1)))
    assert Table(spark, output).time_column == "at"
    with pytest.raises(ValueError, match="split by day of at"):
        Table(spark, output, "at", "month")


def test_compaction_preserves_rows_and_load_idempotency(table, rows):
    for version in range(3):
        table.upsert(rows(("a", MONDAY, version)), ["key"])
    table.append(rows(("b", MONDAY, 3)), load="named/..")
    compact(table)
    table.append(rows(("b", MONDAY, 3)), load="named/..")
    assert values(table.read(), "n") == [2, 3]
    assert count_writes_per_period(table) == {20250303: 1}
