"""Server availability from probe results, and gaps in data collection."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.logic import code_to_label
from fleetlens.functions.numbers import percentage
from fleetlens.functions.text import concat
from fleetlens.functions.times import moment, seconds_between, time_bucket_index
from fleetlens.operators import jobs
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.operators.slow_queries import filter_blockers
from fleetlens.operators.windows import prune_date_partitions, filter_lookback_window

UP = "UP"
SERVER_DOWN = "SERVER DOWN"
ENGINE_DOWN = "SQL SERVER DOWN"

# Alert text for each failure status.
ALERT_TYPES = {
    SERVER_DOWN: "Database Server Unreachable",
    ENGINE_DOWN: "TCP Port 1433 Unreachable",
}
ALERT_SUBJECTS = {
    SERVER_DOWN: "ALERT - Database Server Down - ",
    ENGINE_DOWN: "ALERT - SQL Server Down - ",
}


def probe_status() -> Column:
    """Derive a poll's status. A failed ping takes precedence over the port check; a null `port_ok` counts as failed."""
    return (
        F.when(~F.col("ping_ok"), SERVER_DOWN)
        .when(F.col("port_ok"), UP)
        .otherwise(ENGINE_DOWN)
    )


def availability_status(polls: DataFrame) -> DataFrame:
    """Return the probe results and `status` for each distinct poll."""
    return (
        polls.select(*CAPTURE_KEYS, "ping_ok", "port_ok")
        .distinct()
        .withColumn("status", probe_status())
    )


def availability_alerts(statuses: DataFrame) -> DataFrame:
    """Return an alert for every failing row of `availability_status`, including repeats during an ongoing outage."""
    status = F.col("status")
    return statuses.filter(status != UP).select(
        *CAPTURE_KEYS,
        "status",
        code_to_label(status, ALERT_TYPES).alias("alert_type"),
        concat(code_to_label(status, ALERT_SUBJECTS), F.col("server")).alias("subject"),
    )


def outage_episodes(polls: DataFrame) -> DataFrame:
    """Group consecutive failed polls into outages, each ending at the next successful poll.

    An outage's failed polls and its recovery poll share the same preceding successful poll, so that
    poll's timestamp is the grouping key.
    """
    captured_at = F.col("captured_at")
    is_up = probe_status() == UP
    probes = running(
        polls.select(*CAPTURE_KEYS, "ping_ok", "port_ok"),
        detect_skewed_groups(polls, ["server"]),
        WindowColumns([captured_at], latest={"last_up_at": F.when(is_up, captured_at)}),
        drop_copies=True,
    )
    episodes = probes.groupBy("server", "last_up_at").agg(
        F.min(captured_at).alias("started_at"),
        F.max(F.when(~is_up, captured_at)).alias("last_down_at"),
        F.max(F.when(is_up, captured_at)).alias("recovered_at"),
        F.count_if(~is_up).alias("down_polls"),
        F.count_if(~F.col("ping_ok")).alias("ping_failures"),
    )
    return episodes.filter(F.col("down_polls") > 0).select(
        "server",
        "started_at",
        "last_down_at",
        "recovered_at",
        seconds_between(F.col("started_at"), F.col("recovered_at")).alias("duration_s"),
        "down_polls",
        "ping_failures",
        F.when(F.col("ping_failures") > 0, SERVER_DOWN)
        .otherwise(ENGINE_DOWN)
        .alias("status"),
    )


def collector_gaps(
    servers: DataFrame,
    captures: DataFrame,
    feed: str,
    start: datetime,
    end: datetime,
    tolerance: timedelta,
) -> DataFrame:
    """Find gaps longer than `tolerance` between `start` and `end` in which a listed server has no captures.

    No such gap fits inside a time bucket of width `tolerance`, so each bucket is reduced to its first and
    last capture before the shuffle. A server's window partition then holds at most one row per bucket.
    """
    captured_at = F.col("captured_at")
    buckets = (
        prune_date_partitions(captures, start, end)
        .filter(captured_at.between(moment(start), moment(end)))
        .groupBy("server", time_bucket_index(captured_at, tolerance))
        .agg(F.min(captured_at).alias("gap_end"), F.max(captured_at).alias("last_at"))
        .join(servers, "server", "left_semi")
        .select("server", "gap_end", "last_at", F.lit(False).alias("is_open"))
    )
    end_sentinels = servers.select(
        "server", moment(end).alias("gap_end"), F.lit(True).alias("is_open")
    )
    previous_capture_at = F.lag("last_at").over(
        Window.partitionBy("server").orderBy("gap_end", "is_open")
    )
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    return (
        buckets.unionByName(end_sentinels, allowMissingColumns=True)
        .withColumn("gap_start", F.coalesce(previous_capture_at, moment(start)))
        .filter(gap_end - gap_start > F.lit(tolerance))
        .select(
            "server",
            F.lit(feed).alias("feed"),
            gap_start,
            gap_end,
            seconds_between(gap_start, gap_end).alias("gap_s"),
            "is_open",
        )
    )


def client_scorecard(
    servers: DataFrame,
    polls: DataFrame,
    job_history: DataFrame,
    slow_queries: DataFrame,
    as_of: datetime,
    hours: float = 24,
) -> DataFrame:
    """Roll up availability, failed job runs and blocker observations by listed server, client and fleet."""
    poll_counts = (
        availability_status(filter_lookback_window(polls, "captured_at", as_of, hours))
        .groupBy("server")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(F.col("status") != UP).alias("down_polls"),
        )
    )
    failed_run_counts = (
        jobs.get_job_outcomes(
            job_history,
            jobs.started_within(as_of, hours) & (F.col("run_status") == jobs.FAILED),
        )
        .groupBy("server")
        .agg(F.count("*").alias("failed_runs"))
    )
    blocker_counts = (
        filter_lookback_window(filter_blockers(slow_queries), "logged_at", as_of, hours)
        .groupBy("server")
        .agg(F.count("*").alias("blocker_sightings"))
    )
    count_columns = ["polls", "down_polls", "failed_runs", "blocker_sightings"]
    per_server = servers.select("server", "client")
    for metrics in (poll_counts, failed_run_counts, blocker_counts):
        per_server = per_server.join(metrics, "server", "left")
    totals = (
        per_server.fillna(0, count_columns)
        .rollup("client", "server")
        .agg(
            code_to_label(
                F.grouping_id(), {0: "server", 1: "client", 3: "fleet"}
            ).alias("scope"),
            F.count("*").alias("servers"),
            F.count_if(F.col("polls") == 0).alias("silent_servers"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    availability = percentage(
        F.col("polls") - F.col("down_polls"), F.col("polls")
    ).alias("availability_pct")
    return totals.select(
        "scope",
        "client",
        "server",
        "servers",
        "silent_servers",
        "polls",
        "down_polls",
        availability,
        "failed_runs",
        "blocker_sightings",
    )
