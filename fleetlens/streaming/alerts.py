"""Streaming jobs that detect alerts and blocking episodes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import availability, capacity
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.operators.slow_queries import (
    BLOCKER_KEYS,
    EPISODE_GAP,
    blocking_episodes,
    merge_episodes,
)
from fleetlens.session import materialize
from fleetlens.sources.table import Table, get_batch_load_id
from fleetlens.streaming.batches import start

ALERT_KEY = [*CAPTURE_KEYS, "alert", "mount_point"]


def stream_alerts(
    snapshots: DataFrame,
    polls: DataFrame,
    output: str,
    every: timedelta | None = None,
    min_free_pct: float = capacity.MIN_FREE_PCT,
) -> StreamingQuery:
    """Upsert `LOW DISK` and failed-probe alerts into the `alerts` table.

    The databases of one capture may arrive in different micro-batches, so a volume's alert keeps the minimum `free_pct`.
    """
    low_disk_df = (
        capacity.volume_readings(snapshots)
        .filter(F.col("free_pct") < min_free_pct)
        .select(
            *CAPTURE_KEYS, F.lit("LOW DISK").alias("alert"), "mount_point", "free_pct"
        )
    )
    probes_df = polls.select(
        *CAPTURE_KEYS,
        availability.probe_status().alias("alert"),
        F.lit("").alias("mount_point"),
    )
    alerts_df = low_disk_df.unionByName(
        probes_df.filter(F.col("alert") != availability.UP), allowMissingColumns=True
    )

    def aggregate_min_free_pct(df: DataFrame) -> DataFrame:
        return df.groupBy(*ALERT_KEY).agg(F.min("free_pct").alias("free_pct"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table = Table(batch_df.sparkSession, f"{output}/alerts", "captured_at")
        new_df = materialize(batch_df)
        table.upsert(
            aggregate_min_free_pct(
                new_df.unionByName(table.matching(new_df, ALERT_KEY))
            ),
            ALERT_KEY,
        )

    return start(alerts_df, output, process_batch, every)


def stream_blocking_episodes(
    slow_queries: DataFrame,
    output: str,
    every: timedelta | None = None,
    gap: timedelta = EPISODE_GAP,
) -> StreamingQuery:
    """Sessionize blocking events into the `episodes` table. A late event may merge two existing episodes.

    Counts are additive, so the table records each processed micro-batch and skips replays to avoid double counting.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(batch_df.sparkSession, f"{output}/episodes", "last_at")
        load_id = get_batch_load_id(batch_id)
        if table.has_load(load_id):
            return
        new_df = materialize(blocking_episodes(batch_df, gap))
        earliest_start = new_df.agg(F.min("first_at")).first()[0] or datetime.max
        # An episode that ended more than `gap` before the earliest new event cannot change.
        affected_periods = table.periods_between(earliest_start - gap, datetime.max)
        existing_df = (
            table.read(affected_periods).join(new_df, BLOCKER_KEYS, "left_semi")
            if table.exists()
            else new_df.limit(0)
        )
        existing_df = materialize(existing_df)
        merged_df = materialize(merge_episodes(existing_df.unionByName(new_df), gap))
        table.upsert(
            merged_df.subtract(existing_df),
            [*BLOCKER_KEYS, "last_at"],
            removing=existing_df.subtract(merged_df),
            load=load_id,
        )

    return start(
        slow_queries.select(
            "kind", *BLOCKER_KEYS, "logged_at", "blocked_count", "elapsed"
        ),
        output,
        process_batch,
        every,
    )
