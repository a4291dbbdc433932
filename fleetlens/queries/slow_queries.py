"""Long-running queries and head blockers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import slow_queries
from fleetlens.queries.defaults import AS_OF
from fleetlens.sources.exports import Exports


def long_query_histogram(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each server's distinct long-running queries in the last day by duration bucket."""
    exports = Exports(spark, folder)
    return slow_queries.long_query_histogram(
        exports["slow_queries"], exports["fleet_servers"], as_of
    )


def head_blockers(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's head blockers with their severity, excluding maintenance sessions."""
    return slow_queries.head_blockers(Exports(spark, folder)["slow_queries"], as_of)


def slow_query_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the fleet's slow queries by normalized query text, with literals removed."""
    return slow_queries.summarize_slow_query_patterns(
        Exports(spark, folder)["slow_queries"]
    )


def blocking_host_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return host CPU and memory pressure at the time of each blocker observation."""
    exports = Exports(spark, folder)
    return slow_queries.blocking_host_context(
        exports["slow_queries"], exports["host_polls"]
    )


def blocking_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge blocker observations into incidents."""
    return slow_queries.blocking_episodes(Exports(spark, folder)["slow_queries"])
