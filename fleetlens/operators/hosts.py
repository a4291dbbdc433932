"""Host service status, CPU usage and memory pressure.

Page life expectancy (PLE) is the number of seconds a data page stays in memory. Low values indicate memory pressure.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.functions.numbers import array_sum, integer_divide
from fleetlens.functions.text import normalize_name, contains_ignore_case
from fleetlens.functions.times import hour_start, time_bucket_index
from fleetlens.operators.keyed import CAPTURE_KEYS, fill_missing_servers
from fleetlens.operators.windows import filter_lookback_window

PLE_OBJECT = "SQLServer:Buffer Manager"
PLE_COUNTER = "Page life expectancy"
MIN_PLE = 300
SERVER_HOUR_KEYS = ["server", "hour_start"]

# Service name substring that identifies each kind of service.
SERVICE_KINDS = {"engine": "SQL Server (", "agent": "SQL Server Agent"}

# Function used to merge each column's partial aggregates.
_MERGE_AGGREGATES = {
    **dict.fromkeys(
        ["polls", "cpu_samples", "cpu_sum", "ple_samples", "ple_sum", "low_ple"], F.sum
    ),
    **dict.fromkeys(["min_cpu", "min_ple"], F.min),
    **dict.fromkeys(["max_cpu", "max_ple"], F.max),
}


def service_uptime(servers: DataFrame, as_of: datetime) -> DataFrame:
    """Return the start time, uptime in calendar days and health of the engine and job scheduler services.

    The start time in the scheduler's service entry is unreliable, so its latest session start is used instead.
    """
    kinds = F.array(
        *(
            F.when(contains_ignore_case(F.col("service_name"), text), kind)
            for kind, text in SERVICE_KINDS.items()
        )
    )
    started_at = F.when(F.col("kind") == "engine", F.col("last_startup")).otherwise(
        F.col("agent_start")
    )
    return (
        servers.select(
            "server",
            F.array_max("agent_starts").alias("agent_start"),
            F.inline("services"),
        )
        .withColumn("kind", F.explode(F.array_compact(kinds)))
        .select(
            "server",
            "service_name",
            "kind",
            "status",
            started_at.alias("started_at"),
            F.datediff(F.lit(as_of.date()), started_at.cast("date")).alias(
                "uptime_days"
            ),
            is_true(F.lower("status") == "running").alias("is_healthy"),
        )
    )


def total_cpu() -> Column:
    return F.col("engine_cpu").cast("long") + F.col("other_cpu")


def _counter_values(object_name: str, counter_name: str) -> Column:
    def matches_counter(counter: Column) -> Column:
        name_matches = normalize_name(counter["counter_name"]) == normalize_name(
            F.lit(counter_name)
        )
        return name_matches & (
            normalize_name(counter["object_name"]) == normalize_name(F.lit(object_name))
        )

    return F.filter("counters", matches_counter)["counter_value"]


def counter_samples(
    polls: DataFrame,
    object_name: str = PLE_OBJECT,
    counter_name: str = PLE_COUNTER,
    value_col: str = "ple",
) -> DataFrame:
    """Extract a performance counter's time series into `value_col`, with one row per poll that reports it."""
    readings = polls.select(
        *CAPTURE_KEYS,
        "received_at",
        F.explode(_counter_values(object_name, counter_name)).alias(value_col),
    )
    return readings.groupBy(*CAPTURE_KEYS, "received_at").agg(
        F.lit(counter_name).alias("counter_name"), F.max(value_col).alias(value_col)
    )


def poll_metrics(polls: DataFrame) -> DataFrame:
    """Extract `total_cpu` and `ple` from each poll, without deduplicating."""
    return polls.select(
        *CAPTURE_KEYS,
        total_cpu().alias("total_cpu"),
        F.array_max(_counter_values(PLE_OBJECT, PLE_COUNTER)).alias("ple"),
    )


def recent_metrics(polls: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    """Return deduplicated `poll_metrics` for the lookback window."""
    metrics = poll_metrics(filter_lookback_window(polls, "captured_at", as_of, hours))
    return metrics.groupBy(*CAPTURE_KEYS).agg(
        *(F.max(name).alias(name) for name in ("total_cpu", "ple"))
    )


def cpu_summary(
    polls: DataFrame, servers: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return the min, max and truncated mean of total CPU per server, and the number of samples at the max."""
    return summarize_cpu(recent_metrics(polls, as_of, hours), servers)


def summarize_cpu(metrics: DataFrame, servers: DataFrame) -> DataFrame:
    """Compute `cpu_summary` from deduplicated samples, ignoring null `total_cpu` values."""
    histogram = (
        metrics.dropna(subset="total_cpu").groupBy("server", "total_cpu").count()
    )
    summary = histogram.groupBy("server").agg(
        F.sum("count").alias("samples"),
        F.min("total_cpu").alias("min_cpu"),
        F.max("total_cpu").alias("max_cpu"),
        integer_divide(
            F.sum(F.col("total_cpu") * F.col("count")), F.sum("count")
        ).alias("avg_cpu"),
        F.max_by("count", "total_cpu").alias("max_hits"),
    )
    return fill_missing_servers(servers, summary, zero=["samples"])


def ple_summary(
    polls: DataFrame,
    servers: DataFrame,
    as_of: datetime,
    hours: float = 24,
    ple_threshold: int = MIN_PLE,
) -> DataFrame:
    """Return the min, max and truncated mean of PLE per server, and the number of samples below `ple_threshold`."""
    return summarize_ple(recent_metrics(polls, as_of, hours), servers, ple_threshold)


def summarize_ple(
    metrics: DataFrame, servers: DataFrame, ple_threshold: int = MIN_PLE
) -> DataFrame:
    """Compute `ple_summary` from deduplicated samples, ignoring null `ple` values."""
    summary = (
        metrics.dropna(subset="ple")
        .groupBy("server")
        .agg(
            F.count("*").alias("samples"),
            F.min("ple").alias("min_ple"),
            F.max("ple").alias("max_ple"),
            integer_divide(F.sum("ple"), F.count("*")).alias("avg_ple"),
            F.count_if(F.col("ple") < ple_threshold).alias("low_samples"),
        )
    )
    return fill_missing_servers(servers, summary, zero=["samples"])


def hourly_metrics(metrics: DataFrame, ple_threshold: int = MIN_PLE) -> DataFrame:
    """Aggregate deduplicated `poll_metrics` per server and clock hour, for rolling up into longer windows."""
    hour = hour_start(F.col("captured_at")).alias("hour_start")
    per_cpu_value = metrics.groupBy("server", hour, "total_cpu").agg(
        F.count("*").alias("polls"),
        F.count("total_cpu").alias("cpu_samples"),
        F.sum("total_cpu").alias("cpu_sum"),
        F.min("total_cpu").alias("min_cpu"),
        F.max("total_cpu").alias("max_cpu"),
        F.count("ple").alias("ple_samples"),
        F.sum("ple").alias("ple_sum"),
        F.min("ple").alias("min_ple"),
        F.max("ple").alias("max_ple"),
        F.count_if(F.col("ple") < ple_threshold).alias("low_ple"),
    )
    return per_cpu_value.groupBy(*SERVER_HOUR_KEYS).agg(
        *(agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()),
        F.max_by("cpu_samples", "total_cpu").alias("max_hits"),
    )


def sliding_window_summary(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Summarize CPU and PLE for every `hours`-long window that starts on the hour and contains a poll.

    Uses a range frame over each server's `hourly_metrics`, which has one row per hour regardless of
    poll volume. This avoids shuffling a row once for every window it belongs to.
    """
    hour = F.col("hour_start")
    one_hour = F.lit(timedelta(hours=1))
    # Fill gaps: each hour also generates the preceding empty hours whose windows include it.
    gap_start = F.lag(hour).over(Window.partitionBy("server").orderBy(hour)) + one_hour
    window_starts = (
        hourly.withColumn(
            "earliest", F.greatest(gap_start, hour - one_hour * (hours - 1))
        )
        .withColumn("window_start", F.explode(F.sequence("earliest", hour, one_hour)))
        .withColumn(
            "own",
            F.when(
                F.col("window_start") == hour, F.struct(*_MERGE_AGGREGATES, "max_hits")
            ),
        )
    )
    window_spec = (
        Window.partitionBy("server").orderBy("slot").rangeBetween(0, hours - 1)
    )
    window_totals = window_starts.withColumn(
        "slot", time_bucket_index(F.col("window_start"), timedelta(hours=1))
    ).select(
        "server",
        "window_start",
        *(
            agg_func(f"own.{name}").over(window_spec).alias(name)
            for name, agg_func in _MERGE_AGGREGATES.items()
        ),
        F.collect_list(F.struct("own.max_cpu", "own.max_hits"))
        .over(window_spec)
        .alias("peaks"),
    )
    peak_counts = F.filter("peaks", lambda peak: peak["max_cpu"] == F.col("max_cpu"))[
        "max_hits"
    ]
    return window_totals.select(
        "server",
        "window_start",
        "polls",
        "min_cpu",
        "max_cpu",
        integer_divide(F.col("cpu_sum"), F.col("cpu_samples")).alias("avg_cpu"),
        array_sum(peak_counts).alias("max_hits"),
        "min_ple",
        "max_ple",
        integer_divide(F.col("ple_sum"), F.col("ple_samples")).alias("avg_ple"),
        "low_ple",
    )
