"""Incremental hourly CPU rollup that merges daily loads, including late-arriving polls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import hour_start
from fleetlens.operators.hosts import SERVER_HOUR_KEYS, total_cpu
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.session import materialize
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table

# Functions that combine per-load partial aggregates into each hourly metric.
ROLLUP_AGGREGATES = {
    "polls": F.sum,
    "samples": F.sum,
    "cpu_sum": F.sum,
    "min_cpu": F.min,
    "max_cpu": F.max,
    "last_received_at": F.max,
}


def merge_cpu_rollup(exports: Exports, output: str, day: date) -> DataFrame:
    """Merge the polls received on one day into the hourly CPU rollup.

    Returns the `hourly_cpu` table. Each hour also stores per-load partial aggregates. Rerunning a load
    replaces its own aggregates, so loads are idempotent, can run in any order, and never rescan
    earlier polls.
    """
    polls = exports["host_polls"].filter(
        F.col("received_at").cast("date") == F.lit(day)
    )
    daily_load = (
        polls.select(*CAPTURE_KEYS, "received_at", total_cpu().alias("cpu"))
        .distinct()
        .groupBy("server", hour_start(F.col("captured_at")).alias("hour_start"))
        .agg(
            F.lit(day).alias("received_on"),
            F.count("*").alias("polls"),
            F.count("cpu").alias("samples"),
            F.sum("cpu").alias("cpu_sum"),
            F.min("cpu").alias("min_cpu"),
            F.max("cpu").alias("max_cpu"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    rollup = Table(exports.spark, f"{output}/hourly_cpu", "hour_start")
    daily_load = materialize(daily_load)
    other_loads = _explode_loads(
        rollup.matching(_aggregate_loads_by_hour(daily_load), SERVER_HOUR_KEYS)
    ).filter(F.col("received_on") != F.lit(day))
    rollup.upsert(
        _aggregate_loads_by_hour(other_loads.unionByName(daily_load)), SERVER_HOUR_KEYS
    )
    return rollup.read().drop("loads")


def _aggregate_loads_by_hour(loads: DataFrame) -> DataFrame:
    """Aggregate loads by server and hour. Each hour has one load per date on which its polls were received."""
    return loads.groupBy(*SERVER_HOUR_KEYS).agg(
        *(agg_func(name).alias(name) for name, agg_func in ROLLUP_AGGREGATES.items()),
        F.collect_list(F.struct("received_on", *ROLLUP_AGGREGATES)).alias("loads"),
    )


def _explode_loads(hourly_rollup: DataFrame) -> DataFrame:
    return hourly_rollup.select(*SERVER_HOUR_KEYS, F.inline("loads"))
