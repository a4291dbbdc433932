"""Collectors that each append to a history table and return its contents.

Rows are matched by key, so reruns do not create duplicates.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators import capacity, hosts, jobs, sketches, waits
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.plans.wait_log import log_batch, update_top_waits
from fleetlens.session import materialize
from fleetlens.sources.arrivals import unseen_rows
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table


def append_capture(
    df: DataFrame, history_path: str, captured_at: datetime
) -> DataFrame:
    """Add `captured_at` to per-server rows and append them to a history table, skipping captures already stored."""
    table = Table(df.sparkSession, history_path, "captured_at")
    captures = df.withColumn("captured_at", moment(captured_at))
    table.append(table.unstored(captures, CAPTURE_KEYS, {table.period_of(captured_at)}))
    return table.read()


def collect_waits(
    exports: Exports,
    output: str,
    cutoff_pct: float = waits.CUTOFF_PCT,
    ignore: Collection[str] = waits.BENIGN_WAITS,
    until: datetime | None = None,
) -> DataFrame:
    """Add the top waits of new captures to the `top_waits` table, optionally limited to those taken by `until`.

    Each run reads only files that are not yet fully processed. A late-arriving capture is inserted and
    the following capture is recomputed, so the history does not depend on arrival order.
    """
    history = Table(exports.spark, f"{output}/top_waits", "captured_at")
    processed_files = Table(exports.spark, f"{output}/wait_files")
    with unseen_rows(
        exports, "wait_stats", processed_files, _cutoff_predicate("captured_at", until)
    ) as wait_stats:
        update_top_waits(
            log_batch(waits.exclude_wait_types(wait_stats, ignore), output),
            history,
            cutoff_pct,
            ignore,
        )
    return history.read()


def collect_counter(
    exports: Exports,
    output: str,
    object_name: str = hosts.PLE_OBJECT,
    counter_name: str = hosts.PLE_COUNTER,
    value: str = "ple",
    until: datetime | None = None,
) -> DataFrame:
    """Append one performance counter from new polls to `samples`, optionally limited to polls received by `until`."""
    history = Table(exports.spark, f"{output}/samples", "captured_at")
    counter_id = zlib.crc32(f"{object_name}/{counter_name}".encode())
    processed_files = Table(exports.spark, f"{output}/poll_files_{counter_id:08x}")
    with unseen_rows(
        exports, "host_polls", processed_files, _cutoff_predicate("received_at", until)
    ) as polls:
        samples = hosts.counter_samples(polls, object_name, counter_name, value)
        # Materialize if the table exists, as the samples are then scanned twice: to find their partitions and to append.
        history.append_new(
            materialize(samples) if history.exists() else samples,
            [*CAPTURE_KEYS, "counter_name"],
        )
    return history.read()


def _cutoff_predicate(time_column: str, until: datetime | None) -> Column | None:
    return None if until is None else F.col(time_column) <= moment(until)


def archive_job_runs(
    exports: Exports, output: str, as_of: datetime, names: Collection[str] | None = None
) -> DataFrame:
    """Append each job's latest outcome to the `runs` table, preserving it beyond the scheduler's history retention."""
    exports.require("job_history", "agent_jobs")
    latest_runs = jobs.get_latest_job_runs(
        exports["job_history"], exports["agent_jobs"], as_of, names
    )
    archive = Table(exports.spark, f"{output}/runs", "run_at", grain="month")
    archive.append_new(latest_runs.withColumn("archived_at", moment(as_of)), ["row_id"])
    return archive.read()


def audit_file_shrinks(
    exports: Exports, output: str, free_pct: float = capacity.SHRINK_FREE_PCT
) -> DataFrame:
    """Append newly detected file size decreases to the `shrinks` table."""
    exports.require("storage_snapshots")
    log = Table(exports.spark, f"{output}/shrinks", "captured_at", grain="month")
    log.append_new(
        capacity.shrink_history(exports["storage_snapshots"], free_pct),
        [*capacity.FILE_KEYS, "captured_at"],
    )
    return log.read()


def collect_caller_sketches(exports: Exports, output: str) -> DataFrame:
    """Upsert daily sketches of each client's workstations and statements into the `sketches` table.

    Exports must contain complete days, as they replace the stored ones. `sketches.estimate_distinct_callers`
    can then estimate distinct counts for any date range, even after the raw sessions have expired.
    """
    exports.require("session_captures", "fleet_servers")
    daily_sketches = sketches.daily_caller_sketches(
        exports["session_captures"], exports["fleet_servers"]
    )
    history = Table(exports.spark, f"{output}/sketches", "capture_date", grain="month")
    history.upsert(daily_sketches, ["capture_date"])
    return history.read()
