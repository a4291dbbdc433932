"""Output table maintenance: generating view DDL, compacting writes and listing obsolete folders."""

from __future__ import annotations

from collections import Counter

from fleetlens.sources.catalog import identifier, build_external_table_ddl
from fleetlens.sources.table import (
    PERIOD,
    WRITE,
    Table,
    build_current_rows_sql,
    get_stored_columns,
)

# Jobs that repeatedly update the same rows compact a period once its write count exceeds this threshold.
MOST_WRITES = 50


def build_view_ddl(table: Table, view_name: str) -> list[str]:
    """Build the DDL for a view of the table's current rows, backed by the external table `<view_name>_files`."""
    last_commit = table.commits.last()
    external_table = f"{view_name}_files"
    column_defs = ", ".join(
        f"{identifier(column)} {data_type}"
        for column, data_type in get_stored_columns(last_commit).items()
    )
    view_ddl = f"CREATE OR REPLACE VIEW {view_name} AS {build_current_rows_sql(last_commit, external_table)}"
    return [
        *build_external_table_ddl(
            external_table, column_defs, table.files, [PERIOD, WRITE]
        ),
        view_ddl,
    ]


def list_partitions(table: Table) -> set[tuple[int, int]]:
    """Return the (period, write) pair of every partition folder, including inactive ones."""
    folders = table.files.matching(f"{PERIOD}=*/{WRITE}=*")
    return {
        tuple(int(segment.partition("=")[2]) for segment in folder.split("/"))
        for folder in folders
    }


def count_writes_per_period(table: Table) -> Counter[int]:
    """Count the active writes in each period."""
    last_commit = table.commits.last()
    return Counter(
        period
        for period, write in list_partitions(table)
        if last_commit.counts(period, write)
    )


def compact(table: Table, most_writes: int = 1) -> None:
    """Rewrite the periods that have more than `most_writes` active writes."""
    if fragmented_periods := {
        period
        for period, count in count_writes_per_period(table).items()
        if count > most_writes
    }:
        table.replace(
            table.read(fragmented_periods).hint("rebalance"), fragmented_periods
        )


def list_obsolete_folders(table: Table) -> list[str]:
    """List the folders of overwritten periods and aborted writes, which the table will never read again."""
    last_commit = table.commits.last()
    obsolete = (
        partition
        for partition in list_partitions(table)
        if partition[1] < last_commit.number and not last_commit.counts(*partition)
    )
    return [
        f"{table.path}/{PERIOD}={period}/{WRITE}={write}"
        for period, write in sorted(obsolete)
    ]
