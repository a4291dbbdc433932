"""Track health check findings in a ledger that distinguishes new, ongoing and cleared findings."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators.documents import RED, Section
from fleetlens.plans.health_report import (
    HealthSources,
    health_sections,
    validate_inputs,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import UNDATED_PERIOD, Table

FINDING_KEYS = ["server", "section_name", "item"]
INPUTS = (
    "fleet_servers",
    "server_databases",
    "log_lines",
    "storage_snapshots",
    "admin_log",
    "wait_stats",
    "slow_queries",
)

# The columns that identify the flagged item in each section. An empty list means the finding is server-wide.
ITEM_COLUMNS_BY_SECTION = {
    "service_uptime": ["service_name"],
    "drive_usage": ["drive"],
    "temp_file_usage": ["file_id"],
    "user_file_usage": ["database_name", "file_id"],
    "backup_freshness": ["database_id"],
    "hourly_wait_health": [],
    "head_blockers": [],
}


def health_findings(exports: Exports, as_of: datetime) -> DataFrame:
    """Return the distinct findings with `RED` severity at `as_of` for the servers in `fleet_servers`."""
    sources = HealthSources(exports, as_of)

    def get_section_findings(section: Section) -> DataFrame:
        item = F.concat_ws("/", *ITEM_COLUMNS_BY_SECTION[section.name])
        return (
            sources.rows_of(section.name)
            .filter(section.severity == RED)
            .select("server", F.lit(section.name), item)
        )

    sections = [
        section
        for section in health_sections()
        if section.name in ITEM_COLUMNS_BY_SECTION
    ]
    findings_df = (
        reduce(
            DataFrame.union,
            run_concurrently(exports.spark, get_section_findings, sections),
        )
        .toDF(*FINDING_KEYS)
        .distinct()
    )
    return findings_df.join(exports["fleet_servers"], "server", "left_semi")


def update_findings(exports: Exports, output: str, as_of: datetime) -> DataFrame:
    """Upsert current health findings into the `ledger` table and mark resolved ones as cleared.

    Returns the ledger, which has one row per finding and run of consecutive checks. Only open rows are rewritten.
    Rerunning the latest check is a no-op, and an earlier `as_of` raises `ValueError`.
    """
    ledger = Table(exports.spark, f"{output}/ledger", "cleared_at", grain="month")
    last_check = (
        datetime.fromisoformat(load_id)
        if (load_id := ledger.commits.last().load)
        else datetime.min
    )
    if as_of < last_check:
        raise ValueError(f"{ledger.path} already holds the later check of {last_check}")
    if as_of == last_check:
        return ledger.read()

    validate_inputs(exports, INPUTS, as_of)
    now = moment(as_of)
    findings_df = health_findings(exports, as_of).withColumns(
        {"first_seen_at": now, "last_seen_at": now, "checks": F.lit(1)}
    )
    updated_df = (
        (
            findings_df.union(
                ledger.read({UNDATED_PERIOD}).select(*findings_df.columns)
            )
            if ledger.exists()
            else findings_df
        )
        .groupBy(*FINDING_KEYS)
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("checks").cast("int").alias("checks"),
        )
        .withColumn("cleared_at", F.when(F.col("last_seen_at") < now, now))
    )
    ledger.replace(updated_df, {UNDATED_PERIOD}, as_of.isoformat())
    return ledger.read()
