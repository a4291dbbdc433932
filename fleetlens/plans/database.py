"""Expose all collected histories as a database of Spark tables that can be queried with SQL.

Each table is append-only Parquet partitioned by `row_date`, so stored rows are immutable. The DDL that registers the
database is also saved in its folder, as `_catalog/<first retained session date>.sql`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators import hosts, jobs, snapshot, waits
from fleetlens.operators.keyed import CAPTURE_KEYS, null_safe_filter_join
from fleetlens.operators.retention import expiry_cutoff
from fleetlens.operators.sessions import SESSION_KEYS
from fleetlens.plans.session_history import RETENTION_DAYS, filter_retained_sessions
from fleetlens.plans.wait_log import log_batch, read_unprocessed_intervals
from fleetlens.session import materialize, run_concurrently
from fleetlens.sources.arrivals import unseen_rows
from fleetlens.sources.catalog import (
    identifier,
    build_location_clause,
    run_statements,
    format_sql_script,
    build_external_table_ddl,
)
from fleetlens.sources.exports import Exports
from fleetlens.sources.files import FileStore
from fleetlens.sources.schemas import ROW_DATE
from fleetlens.sources.table import WRITE, Table

DATABASE_NAME = "monitoring"


@dataclass(frozen=True)
class HistoryTableSpec:
    """A table with one row per `key`, partitioned by the date of `time_column`."""

    time_column: str
    key: list[str]
    columns: str


HISTORY_TABLES = {
    "ple_history": HistoryTableSpec(
        "captured_at",
        CAPTURE_KEYS,
        """
        server string, captured_at timestamp_ntz, counter_name string, ple bigint, received_at timestamp_ntz""",
    ),
    "wait_history": HistoryTableSpec(
        "captured_at",
        waits.READING_KEYS,
        """
        server string, captured_at timestamp_ntz, wait_type string, wait_rank int, tasks bigint,
        wait_s decimal(16,2), signal_s decimal(16,2), resource_s decimal(16,2), percentage decimal(5,2),
        avg_wait_s decimal(16,4), avg_signal_s decimal(16,4), avg_resource_s decimal(16,4)""",
    ),
    "session_history": HistoryTableSpec(
        "captured_at",
        SESSION_KEYS,
        """
        server string, captured_at timestamp_ntz, session_id bigint, logged_at timestamp_ntz, elapsed string,
        blocker_id bigint, database_name string, query_text string, open_transactions int, status string,
        wait_resource string, host_name string, login_name string,
        request_time timestamp_ntz, start_time timestamp_ntz, sql_handle string,
        cpu_ms bigint, logical_reads bigint, physical_reads bigint, page_writes bigint,
        session_cpu_ms bigint, session_logical_reads bigint, session_physical_reads bigint,
        session_page_writes bigint""",
    ),
    "job_runs": HistoryTableSpec(
        "run_at",
        ["row_id"],
        """
        row_id bigint, server string, job_id string, job_name string, run_status string, run_at timestamp_ntz,
        run_duration int, duration_s bigint, archived_at timestamp_ntz""",
    ),
}

# The latest logged state of each request, with its page counters converted to MB.
REQUEST_REVIEW_SQL = """
    SELECT * EXCEPT (cpu_ms), coalesce(cpu_ms, session_cpu_ms) AS cpu_ms, left(query_text, 1000) AS query_snippet,
        coalesce(logical_reads, session_logical_reads) / 128 AS logical_reads_mb,
        coalesce(physical_reads, session_physical_reads) / 128 AS physical_reads_mb,
        coalesce(page_writes, session_page_writes) / 128 AS page_writes_mb,
        session_logical_reads / 128 AS session_logical_reads_mb,
        session_physical_reads / 128 AS session_physical_reads_mb,
        session_page_writes / 128 AS session_page_writes_mb
    FROM (
        SELECT latest.*, captures FROM (
            SELECT max_by(struct(*), captured_at) AS latest, count(*) AS captures FROM {history}
            GROUP BY server, session_id, database_name, request_time, start_time, sql_handle
        )
    )
"""


@dataclass(frozen=True)
class MonitoringDatabase:
    """The Spark database `name`, containing the `HISTORY_TABLES` stored at `location` and the `request_review` view."""

    spark: SparkSession
    location: str
    name: str = DATABASE_NAME

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def register(self) -> None:
        """Register or refresh the four tables and the view in the session catalog, without modifying any files."""
        for table in HISTORY_TABLES:
            if self.spark.catalog.tableExists(self._qualified(table)):
                self._require_own(table)
        run_statements(self.spark, self._statements(self.kept_since()))

    def kept_since(self) -> date:
        """Return the earliest date whose sessions have not expired."""
        scripts = (
            name
            for name in self._files("_catalog").names_in(".")
            if name.endswith(".sql")
        )
        return max(
            (date.fromisoformat(name.removesuffix(".sql")) for name in scripts),
            default=date.min,
        )

    def append_new(
        self,
        table: str,
        df: DataFrame,
        between: tuple[datetime, datetime] | None = None,
    ) -> None:
        """Append rows whose key is not in the table yet, scanning only the matching date partitions.

        Passing the rows' time range as `between` avoids materializing `df` and lets Spark filter out existing rows
        before fully computing them.
        """
        spec = HISTORY_TABLES[table]
        existing_df = self[table]
        time_col = F.col(spec.time_column)
        date_col = F.col(ROW_DATE)
        df = df.withColumn(ROW_DATE, time_col.cast("date"))
        if self._files(table).partitions(ROW_DATE):
            if between:
                pruning_filter = date_col.between(
                    *map(datetime.date, between)
                ) & time_col.between(*map(moment, between))
            else:
                df = materialize(df)
                pruning_filter = date_col.isin(
                    [row[0] for row in df.select(date_col).distinct().collect()]
                )
            df = df.join(existing_df.filter(pruning_filter), spec.key, "left_anti")
        df.select(*existing_df.columns).hint("rebalance", ROW_DATE).write.insertInto(
            self._qualified(table)
        )

    def expire_sessions(self, cutoff_date: date) -> list[str]:
        """Permanently drop `session_history` partitions before `cutoff_date` from the catalog; return their paths."""
        if cutoff_date > self.kept_since():
            self._files("_catalog").create_text(
                f"{cutoff_date}.sql", format_sql_script(self._statements(cutoff_date))
            )
        run_statements(self.spark, self._expiry_statements(self.kept_since()))
        return [
            f"{self.location}/session_history/{ROW_DATE}={day}"
            for day in self._days_before(self.kept_since())
        ]

    def inventory(self) -> DataFrame:
        """Return the queryable row count and time range, and the stored row count, per object, server and date."""

        def tag_rows(name: str, df: DataFrame, is_visible: bool) -> DataFrame:
            time_col = F.col(
                HISTORY_TABLES[name].time_column
                if name in HISTORY_TABLES
                else "captured_at"
            ).alias("at")
            return df.select(
                F.lit(name).alias("object_name"),
                "server",
                time_col,
                F.lit(is_visible).alias("is_seen"),
            )

        for table in HISTORY_TABLES:
            self.spark.catalog.refreshTable(self._qualified(table))
        tagged_dfs = [
            tag_rows(name, self[name], True)
            for name in (*HISTORY_TABLES, "request_review")
        ]
        tagged_dfs += [
            tag_rows(table, self._hidden_rows(table), False) for table in HISTORY_TABLES
        ]
        is_visible = F.col("is_seen")
        date_col = F.col("at").cast("date").alias(ROW_DATE)
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("object_name", "server", date_col)
            .agg(
                F.count_if(is_visible).alias("row_count"),
                F.when(F.col("object_name").isin(*HISTORY_TABLES), F.count("*")).alias(
                    "stored_rows"
                ),
                F.min(F.when(is_visible, F.col("at"))).alias("first_at"),
                F.max(F.when(is_visible, F.col("at"))).alias("last_at"),
            )
        )

    def _hidden_rows(self, table: str) -> DataFrame:
        """Read rows stored outside the table's registered partitions. Files in registered partitions are not opened."""
        registered = [
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._qualified(table)}"
            ).collect()
        ]
        reader = self.spark.read.schema(HISTORY_TABLES[table].columns)
        stored_df = reader.parquet(f"{self.location}/{table}", recursiveFileLookup=True)
        return stored_df.filter(
            ~F.regexp_extract(
                "_metadata.file_path", f"/{table}/([^/]+)/[^/]+$", 1
            ).isin(registered)
        )

    def _statements(self, cutoff_date: date) -> list[str]:
        statements = [
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} {build_location_clause(self._files('.'))}"
        ]
        for table, spec in HISTORY_TABLES.items():
            columns = f"{spec.columns}, {ROW_DATE} date"
            statements += build_external_table_ddl(
                self._qualified(table), columns, self._files(table), [ROW_DATE]
            )
        review_sql = REQUEST_REVIEW_SQL.format(
            history=self._qualified("session_history")
        )
        view_ddl = f"CREATE OR REPLACE VIEW {self._qualified('request_review')} AS {review_sql}"
        return [*statements, *self._expiry_statements(cutoff_date), view_ddl]

    def _expiry_statements(self, cutoff_date: date) -> list[str]:
        drop_prefix = (
            f"ALTER TABLE {self._qualified('session_history')} DROP IF EXISTS PARTITION"
        )
        return [
            f"{drop_prefix} ({ROW_DATE} = '{day}')"
            for day in self._days_before(cutoff_date)
        ]

    def _days_before(self, cutoff_date: date) -> list[str]:
        return sorted(
            day
            for day in self._files("session_history").partitions(ROW_DATE)
            if day < str(cutoff_date)
        )

    def _require_own(self, table: str) -> None:
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self._qualified(table)}"
        ).collect()
        details = {row.col_name: row.data_type for row in metadata_rows}
        if (
            details["Type"] != "EXTERNAL"
            or FileStore(self.spark, details["Location"]).uri != self._files(table).uri
        ):
            raise ValueError(
                f"{self.name}.{table} is not the table at {self.location}; choose another name"
            )

    def _files(self, folder: str) -> FileStore:
        return FileStore(self.spark, f"{self.location}/{folder}")

    def _qualified(self, table: str) -> str:
        return f"{identifier(self.name)}.{table}"


def update_database(
    exports: Exports,
    location: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    name: str = DATABASE_NAME,
    reclaim: Callable[[str], None] | None = None,
) -> MonitoringDatabase:
    """Incrementally load data that had arrived by `as_of`, and expire sessions older than `retention_days`.

    Missing tables are created. A rerun, even after an interruption, appends only the missing rows. The library never
    deletes files at a caller-supplied location: each expired partition path is passed to the `reclaim` callback on
    every run until it is deleted. Collector state is stored in `_collectors`.
    """
    database = MonitoringDatabase(exports.spark, location.rstrip("/"), name)
    state_path = f"{location}/_collectors"
    for table in HISTORY_TABLES:
        FileStore(exports.spark, location).create_folder(table)
    database.register()
    now = moment(as_of)
    cutoff = expiry_cutoff(as_of, retention_days)

    def collect_ple() -> None:
        processed_files = Table(exports.spark, f"{state_path}/poll_files")
        with unseen_rows(
            exports, "host_polls", processed_files, F.col("received_at") <= now
        ) as polls_df:
            database.append_new("ple_history", hosts.counter_samples(polls_df))

    def collect_waits() -> None:
        processed_files = Table(exports.spark, f"{state_path}/wait_files")
        with unseen_rows(
            exports, "wait_stats", processed_files, F.col("captured_at") <= now
        ) as batch_df:
            intervals = log_batch(waits.exclude_wait_types(batch_df), state_path)
            _rank_new_captures(
                database,
                batch_df,
                intervals,
                Table(exports.spark, f"{state_path}/ranked"),
                as_of,
            )

    def collect_sessions() -> None:
        lookups = ("server_databases", "fleet_servers", "plan_cache")
        exports.require("session_captures", *lookups, between=(cutoff, as_of))
        captures_df = filter_retained_sessions(
            exports["session_captures"], as_of, retention_days
        )
        captures_df = captures_df.filter(
            F.col("captured_at") >= moment(database.kept_since())
        )
        active_df = snapshot.get_active_sessions(
            captures_df, *(exports[lookup] for lookup in lookups)
        )
        states_df = snapshot.select_request_states(active_df).withColumn(
            "logged_at", now
        )
        database.append_new("session_history", states_df, (cutoff, as_of))

    def collect_job_runs() -> None:
        exports.require("job_history", "agent_jobs")
        latest_runs_df = jobs.get_latest_job_runs(
            exports["job_history"], exports["agent_jobs"], as_of
        )
        database.append_new("job_runs", latest_runs_df.withColumn("archived_at", now))

    collectors = [collect_ple, collect_waits, collect_sessions, collect_job_runs]
    run_concurrently(exports.spark, lambda collect: collect(), collectors)
    for partition_path in database.expire_sessions(cutoff.date()):
        if reclaim:
            reclaim(partition_path)
    return database


def _rank_new_captures(
    database: MonitoringDatabase,
    batch_df: DataFrame,
    intervals: Table,
    checkpoint: Table,
    as_of: datetime,
) -> None:
    """Append the top waits for captures in `batch_df` that have intervals written since `checkpoint`."""
    (unprocessed_df, offset), time_col = read_unprocessed_intervals(
        intervals, checkpoint
    ), F.col("captured_at")
    min_time, max_time = unprocessed_df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return
    captures_df, watermark = (
        intervals.read(
            intervals.periods_between(min_time, max_time), with_partitions=True
        ),
        max_time,
    )
    if checkpoint.exists():
        # All captures after the watermark (the latest ranked capture) are new, so only late arrivals need a lookup.
        watermark = checkpoint.read().agg(F.max(time_col)).first()[0]
        captures_df = captures_df.filter(
            (F.col(WRITE) > int(checkpoint.commits.last().load))
            & (time_col > moment(watermark))
        )
        if min_time <= watermark:
            late_df = null_safe_filter_join(
                *(
                    df.filter(time_col <= moment(watermark))
                    for df in (unprocessed_df, batch_df)
                ),
                CAPTURE_KEYS,
                "left_semi",
            )
            captures_df = captures_df.select(*unprocessed_df.columns).union(
                intervals.matching(late_df, CAPTURE_KEYS)
            )
    database.append_new(
        "wait_history",
        waits.top_waits(captures_df.filter(time_col <= moment(as_of))),
        (min_time, max_time),
    )
    # An interrupted run with a later `as_of` can leave future intervals; do not advance the checkpoint past them.
    if max_time <= as_of:
        checkpoint.append(
            database.spark.range(0, 1, 1, 1).select(
                moment(max(watermark, max_time)).alias("captured_at")
            ),
            offset,
        )
