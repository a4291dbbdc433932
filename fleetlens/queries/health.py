"""Queries for server health and availability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.models import forecasts
from fleetlens.operators import availability, hosts
from fleetlens.operators.documents import concat_parts
from fleetlens.plans.alerts import run_availability_alerts
from fleetlens.plans.collectors import collect_counter
from fleetlens.plans.cpu_rollup import merge_cpu_rollup
from fleetlens.plans.findings import update_findings
from fleetlens.plans.health_report import (
    HISTORY_SECTIONS,
    OPTIONAL_SECTIONS,
    run_daily_cycle,
    run_health_report,
)
from fleetlens.queries.defaults import AS_OF, MONITORED_SINCE
from fleetlens.session import new_work_dir
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table

# Maximum expected gap between records for each feed.
FEED_TOLERANCES = {"wait_stats": timedelta(hours=3), "host_polls": timedelta(hours=1)}


def _assemble_sections(parts: DataFrame) -> DataFrame:
    section_keys = ["server", "section_no", "section_name"]
    count_aggs = F.sum("line_count").alias("row_count"), F.sum("flagged_rows").alias(
        "flagged_rows"
    )
    sections_df = concat_parts(
        parts.filter(F.col("body") != ""), [*section_keys, "subject"], *count_aggs
    )
    return sections_df.select(
        *section_keys,
        "row_count",
        "flagged_rows",
        "subject",
        F.col("body").alias("html"),
    )


def health_check_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's daily health check sections with their row counts and HTML."""
    return _assemble_sections(
        run_health_report(
            Exports(spark, folder), new_work_dir(spark, "health-report"), as_of
        )
    )


def health_check_extended(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily health check with its replica, log shipping, mirroring and error log sections."""
    output_dir = new_work_dir(spark, "extended-health-report")
    return _assemble_sections(
        run_health_report(Exports(spark, folder), output_dir, as_of, OPTIONAL_SECTIONS)
    )


def _get_daily_run_times_with_retry(as_of: datetime) -> list[datetime]:
    return [as_of - timedelta(days=days_ago) for days_ago in (2, 1, 0, 0)]


def health_from_history(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return three daily reports on waits and page life expectancy, each using the history as of its run time."""
    exports = Exports(spark, folder)
    history_dir = new_work_dir(spark, "histories")
    output_dir = new_work_dir(spark, "reports")
    for run_time in _get_daily_run_times_with_retry(as_of):
        run_daily_cycle(exports, history_dir, output_dir, run_time)
    hourly_waits_df, ple_df = (
        Table(spark, f"{output_dir}/{name}")
        .read()
        .withColumn("section_name", F.lit(name))
        for name in HISTORY_SECTIONS
    )
    reports_df = hourly_waits_df.unionByName(
        ple_df, allowMissingColumns=True
    ).withColumnRenamed("as_of", "report_at")
    key_columns = ["report_at", "server", "section_name"]
    return reports_df.select(*key_columns, *reports_df.drop(*key_columns).columns)


def health_findings_ledger(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the new, ongoing and resolved findings from three daily health checks."""
    exports = Exports(spark, folder)
    output_dir = new_work_dir(spark, "findings")
    return [
        update_findings(exports, output_dir, run_time)
        for run_time in _get_daily_run_times_with_retry(as_of)
    ][-1]


def service_uptime(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last start time and status of the engine and scheduler services."""
    return hosts.service_uptime(Exports(spark, folder)["fleet_servers"], as_of)


def cpu_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Summarize each server's total CPU usage over the last day."""
    exports = Exports(spark, folder)
    return hosts.cpu_summary(exports["host_polls"], exports["fleet_servers"], as_of)


def ple_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Summarize each server's page life expectancy over the last day."""
    exports = Exports(spark, folder)
    return hosts.ple_summary(exports["host_polls"], exports["fleet_servers"], as_of)


def ple_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page life expectancy history across all polls."""
    return collect_counter(Exports(spark, folder), new_work_dir(spark, "ple")).drop(
        "received_at"
    )


def cpu_rollup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the hourly CPU rollup one arrival date at a time and return it.

    The latest date may still be receiving polls during the backfill, so it is merged again at the end.
    """
    exports = Exports(spark, folder)
    output_dir = new_work_dir(spark, "cpu-rollup")
    exports.require("host_polls")
    arrival_dates = sorted(
        row[0]
        for row in exports["host_polls"]
        .select(F.col("received_at").cast("date"))
        .distinct()
        .collect()
    )
    for arrival_date in arrival_dates:
        merge_cpu_rollup(exports, output_dir, arrival_date)
    return merge_cpu_rollup(
        exports, output_dir, max(arrival_dates, default=AS_OF.date())
    )


def cpu_anomalies(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the last day's polls with each server's CPU baseline for the same hour."""
    return forecasts.cpu_anomalies(Exports(spark, folder)["host_polls"], as_of)


def availability_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each failed ping or port probe."""
    return run_availability_alerts(
        Exports(spark, folder), new_work_dir(spark, "availability")
    ).drop("body")


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive failed probes into outages."""
    return availability.outage_episodes(Exports(spark, folder)["host_polls"])


def collector_gaps(
    spark: SparkSession,
    folder: str,
    since: datetime = MONITORED_SINCE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the collection gaps in each server's wait stats and host polls."""
    exports = Exports(spark, folder)
    servers = exports["fleet_servers"]
    wait_gaps_df, poll_gaps_df = (
        availability.collector_gaps(
            servers, exports[feed], feed, since, as_of, tolerance
        )
        for feed, tolerance in FEED_TOLERANCES.items()
    )
    return wait_gaps_df.union(poll_gaps_df)


def client_scorecard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the last day's availability, job failures and blocking at server, client and fleet level."""
    exports = Exports(spark, folder)
    return availability.client_scorecard(
        exports["fleet_servers"],
        exports["host_polls"],
        exports["job_history"],
        exports["slow_queries"],
        as_of,
    )
