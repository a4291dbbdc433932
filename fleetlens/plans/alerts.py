"""Low-disk and availability alerts. Each is appended once to the `alerts` table for a mailer to pick up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import concat
from fleetlens.functions.times import moment
from fleetlens.operators import availability, capacity
from fleetlens.operators.documents import (
    Section,
    html_cells,
    render_html_documents,
    html_page,
    html_table,
    render_section_parts,
)
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.session import materialize
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table


def run_low_disk_alert(
    exports: Exports,
    output: str,
    as_of: datetime,
    min_free_pct: float = capacity.MIN_FREE_PCT,
) -> DataFrame:
    """Raise one HTML alert per server with a nearly full volume.

    Returns the readings below the free space threshold, with their alert's `subject`.
    """
    exports.require("storage_snapshots")
    subject = concat(
        "Local Disk Space Alert: ", F.col("server"), f" ({as_of:%b %d, %Y})"
    )
    snapshots = exports.latest("storage_snapshots", as_of)
    readings = materialize(
        capacity.find_low_disk_volumes(snapshots, as_of, min_free_pct).withColumn(
            "subject", subject
        )
    )
    volumes_section = Section(
        "volumes",
        f"Volumes with under {min_free_pct:g}% free",
        order=["mount_point", "total_bytes", "available_bytes"],
        columns=[
            "mount_point",
            "total_gb",
            "used_gb",
            "free_gb",
            "free_pct",
            "captured_at",
        ],
    )
    documents = render_html_documents(
        render_section_parts(
            readings.select("server", "subject").distinct(), {volumes_section: readings}
        )
    )
    alerts_table = Table(exports.spark, f"{output}/alerts", "as_of")
    alerts = documents.withColumn("as_of", moment(as_of))
    alerts_table.append(
        alerts_table.unstored(
            alerts, ["server", "as_of"], {alerts_table.period_of(as_of)}
        )
    )
    return readings


def run_availability_alerts(exports: Exports, output: str) -> DataFrame:
    """Raise one HTML alert per failed ping or port probe.

    The `status_log` table records every poll, whether the host is up or down. Returns all alerts.
    """
    exports.require("host_polls")
    statuses = availability.availability_status(exports["host_polls"])
    Table(exports.spark, f"{output}/status_log", "captured_at").append_new(
        statuses, CAPTURE_KEYS
    )

    failures = availability.availability_alerts(statuses)
    display_cols = ["server", "status", "captured_at", "alert_type"]
    body = html_page(
        F.col("subject"),
        html_table(
            display_cols, concat("<tr>", html_cells(failures, display_cols), "</tr>")
        ),
    )
    alerts_table = Table(exports.spark, f"{output}/alerts", "captured_at")
    alerts_table.append_new(failures.withColumn("body", body), CAPTURE_KEYS)
    return alerts_table.read()
