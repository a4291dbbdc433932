"""Daily health check that writes a table per severity-rated section and one HTML report per server."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import code_to_label
from fleetlens.functions.text import concat
from fleetlens.functions.times import moment, in_lookback_window
from fleetlens.operators import (
    backups,
    capacity,
    hosts,
    jobs,
    logs,
    replication,
    slow_queries,
    waits,
)
from fleetlens.operators.documents import (
    RED,
    YELLOW,
    Section,
    render_html_documents,
    render_section_parts,
)
from fleetlens.plans.collectors import collect_counter, collect_waits
from fleetlens.plans.raw_files import read_stored_drive_usage
from fleetlens.plans.report_store import ReportStore
from fleetlens.session import materialize, run_concurrently
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table

INPUTS = (
    "fleet_servers",
    "server_databases",
    "host_polls",
    "log_lines",
    "storage_snapshots",
    "admin_log",
    "agent_jobs",
    "job_history",
    "wait_stats",
    "slow_queries",
)
WINDOWED_INPUTS = ("host_polls", "wait_stats", "slow_queries")
OPTIONAL_SECTIONS = (
    "replica_status",
    "log_shipping_status",
    "mirroring_status",
    "error_log_summary",
)
HISTORY_SECTIONS = ("hourly_wait_health", "ple_summary")


def health_sections() -> list[Section]:
    """Return the display settings for each section, in report order."""
    flagged_severity = F.when(F.col("is_flagged"), RED)
    backup_severity = F.when(
        F.col("full_stale") | F.col("diff_stale") | F.col("log_stale"), RED
    )
    lag_severity = F.when(F.col("status") != "Healthy", RED)
    status_severity = code_to_label(
        F.col("status"), {"ACTION": RED, "ACTION REQUIRED": RED, "WATCH": YELLOW}
    )
    no_blockers_message = "No session blocked others in the last 24 hours."
    return [
        Section("server_details", "Server"),
        Section(
            "replica_status",
            "Secondary replicas",
            ["database_id", "replica_id"],
            when_empty=None,
        ),
        Section(
            "log_shipping_status",
            "Log shipping",
            replication.LOG_SHIPPING_KEYS,
            lag_severity,
            when_empty=None,
        ),
        Section("mirroring_status", "Mirrors", ["database_id"], when_empty=None),
        Section(
            "service_uptime",
            "Services",
            ["service_name", "kind"],
            F.when(~F.col("is_healthy"), RED),
        ),
        Section("cpu_summary", "CPU use, last 24 hours"),
        Section("ple_summary", "Page life expectancy, last 24 hours"),
        Section("drive_usage", "Drives", ["line_no"], flagged_severity),
        Section(
            "temp_file_usage", "Temporary database files", ["file_id"], flagged_severity
        ),
        Section(
            "user_file_usage",
            "User database files",
            ["database_name", "file_id"],
            flagged_severity,
        ),
        Section(
            "backup_freshness",
            "Latest backups",
            ["database_name", "database_id"],
            backup_severity,
        ),
        Section(
            "job_failures", "Failed jobs, last 24 hours", ["line_no"], when_empty=None
        ),
        Section("hourly_wait_health", "Waits by hour", ["hour_start"], status_severity),
        Section("long_query_histogram", "Long-running queries"),
        Section(
            "head_blockers",
            "Head blockers",
            ["logged_at", "session_id"],
            status_severity,
            when_empty=no_blockers_message,
        ),
        Section("maintenance_status", "Maintenance", ["command_type"]),
        Section("error_log_summary", "Error log, last 24 hours", ["line_no"]),
    ]


@dataclass
class HealthSources:
    """Builds the DataFrame for each report section, using the same `as_of` for all of them.

    If `histories` (the output folder of the wait and counter collectors) is set, waits and page life expectancy are
    read from it instead of the exports. `drives` (the output folder of `load_drive_files`) does the same for drives.
    """

    exports: Exports
    as_of: datetime
    histories: str | None = None
    drives: str | None = None

    def __post_init__(self) -> None:
        self._export = cache(self.exports.__getitem__)
        self._latest = partial(self.exports.latest, as_of=self.as_of)
        self._metrics = _memoize(
            lambda: hosts.recent_metrics(self._export("host_polls"), self.as_of)
        )
        self._files = _memoize(
            lambda: capacity.get_mounted_files(
                self._latest("storage_snapshots"), self.as_of
            )
        )

    def rows_of(self, section_name: str) -> DataFrame:
        read_export = self._export
        as_of = self.as_of
        primary_server = F.col("primary_server")
        servers_df = read_export("fleet_servers")
        read_databases = partial(read_export, "server_databases")
        builders = {
            "server_details": lambda: servers_df.select(
                "server", "version", "edition", "product_level"
            ),
            "replica_status": lambda: replication.replica_status(
                read_databases(), servers_df
            ),
            "log_shipping_status": lambda: replication.log_shipping_status(
                read_databases()
            ).withColumn("server", primary_server),
            "mirroring_status": lambda: replication.mirroring_status(read_databases()),
            "service_uptime": lambda: hosts.service_uptime(servers_df, as_of),
            "cpu_summary": lambda: hosts.summarize_cpu(self._metrics(), servers_df),
            "ple_summary": lambda: hosts.summarize_ple(self._ple_samples(), servers_df),
            "drive_usage": self._drive_usage,
            "temp_file_usage": lambda: capacity.compute_temp_file_usage(self._files()),
            "user_file_usage": lambda: capacity.compute_user_file_usage(
                self._files(), read_databases()
            ),
            "backup_freshness": lambda: backups.backup_freshness(
                read_databases(), self._latest("backups"), as_of
            ),
            "job_failures": lambda: jobs.job_failures(
                read_export("job_history"), read_export("agent_jobs"), as_of
            ),
            "hourly_wait_health": self._wait_health,
            "long_query_histogram": lambda: slow_queries.long_query_histogram(
                read_export("slow_queries"), servers_df, as_of
            ),
            "head_blockers": lambda: slow_queries.head_blockers(
                read_export("slow_queries"), as_of
            ),
            "maintenance_status": lambda: jobs.maintenance_status(
                read_export("admin_log"), servers_df, as_of
            ),
            "error_log_summary": lambda: logs.error_log_summary(
                read_export("log_lines"), as_of
            ),
        }
        return builders[section_name]()

    def _drive_usage(self) -> DataFrame:
        if self.drives is None:
            return capacity.drive_usage(self._latest("log_lines"), self.as_of)
        return read_stored_drive_usage(self.exports.spark, self.drives, self.as_of)

    def _ple_samples(self) -> DataFrame:
        if self.histories is None:
            return self._metrics()
        return self._last_day("samples").filter(
            F.col("received_at") <= moment(self.as_of)
        )

    def _wait_health(self) -> DataFrame:
        if self.histories is None:
            return waits.recent_wait_health(self._export("wait_stats"), self.as_of)
        return waits.wait_health(waits.wait_categories(self._last_day("top_waits")))

    def _last_day(self, name: str) -> DataFrame:
        history = Table(self.exports.spark, f"{self.histories}/{name}")
        df = history.read(
            history.periods_between(self.as_of - timedelta(hours=24), self.as_of)
        )
        return df.filter(in_lookback_window("captured_at", self.as_of, 24))


def _memoize(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Lazily materialize a DataFrame shared by several sections. The first thread computes it while others block."""
    lock = Lock()
    cached_build = cache(lambda: materialize(build()))

    def get() -> DataFrame:
        with lock:
            return cached_build()

    return get


def validate_inputs(exports: Exports, names: Collection[str], as_of: datetime) -> None:
    """Validate the schemas of the named exports. For `WINDOWED_INPUTS`, only the last two days are checked."""
    exports.require(*(name for name in names if name not in WINDOWED_INPUTS))
    exports.require(
        *(name for name in names if name in WINDOWED_INPUTS),
        between=(as_of - timedelta(days=2), as_of),
    )


def run_daily_cycle(
    exports: Exports, histories: str, output: str, as_of: datetime
) -> None:
    """Collect waits and page life expectancy up to `as_of`, then report on both using only the history tables.

    Writes a table for each of `HISTORY_SECTIONS`, filtered to `fleet_servers`. Reports from earlier runs are retained.
    """
    collectors = [collect_waits, collect_counter]
    run_concurrently(
        exports.spark,
        lambda collect: collect(exports, histories, until=as_of),
        collectors,
    )
    store = ReportStore(exports.spark, output, as_of)
    sources = HealthSources(exports, as_of, histories)
    servers_df = exports["fleet_servers"]
    store.publish_all(
        {
            name: sources.rows_of(name).join(servers_df, "server", "left_semi")
            for name in HISTORY_SECTIONS
        }
    )


def run_health_report(
    exports: Exports,
    output: str,
    as_of: datetime,
    extra: Collection[str] = (),
    histories: str | None = None,
    drives: str | None = None,
) -> DataFrame:
    """Run the daily health check for the whole fleet.

    Writes a table per section, the rendered `sections` and the final `documents`, and returns the rendered sections.
    `extra` enables any of `OPTIONAL_SECTIONS`; see `HealthSources` for `histories` and `drives`. A rerun for the same
    `as_of` overwrites that run's rows.
    """
    skip_validation = {
        "wait_stats": histories,
        "log_lines": drives and "error_log_summary" not in extra,
    }
    validate_inputs(
        exports, [name for name in INPUTS if not skip_validation.get(name)], as_of
    )
    store = ReportStore(exports.spark, output, as_of)
    sources = HealthSources(exports, as_of, histories, drives)
    sections = [
        section
        for section in health_sections()
        if section.name not in OPTIONAL_SECTIONS or section.name in extra
    ]
    section_dfs = run_concurrently(
        exports.spark,
        lambda section: store.publish(section.name, sources.rows_of(section.name)),
        sections,
    )

    client = F.coalesce("client", F.lit("ClientName"))
    subject = concat(
        client, " Database Server Health Check Report (", F.col("server"), ")"
    )
    servers_df = exports["fleet_servers"].select("server", subject.alias("subject"))
    parts_df = store.publish(
        "sections", render_section_parts(servers_df, dict(zip(sections, section_dfs)))
    )
    store.publish("documents", render_html_documents(parts_df))
    return parts_df
