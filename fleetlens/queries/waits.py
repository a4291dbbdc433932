"""Queries for server wait statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.models import incident_causes, wait_profiles
from fleetlens.operators import waits
from fleetlens.plans.collectors import collect_waits
from fleetlens.queries.defaults import AS_OF
from fleetlens.session import new_work_dir
from fleetlens.sources.exports import Exports


def wait_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative wait counters to deltas between consecutive captures and flag restarts."""
    return waits.wait_intervals(Exports(spark, folder)["wait_stats"])


def wait_stats_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the waits that account for 99.9% of each capture's wait time."""
    return collect_waits(Exports(spark, folder), new_work_dir(spark, "waits"))


def hourly_wait_health(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which servers needed action in each hour of the last day, and for which resource."""
    return waits.recent_wait_health(Exports(spark, folder)["wait_stats"], as_of)


def wait_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group servers into six clusters by wait profile."""
    return wait_profiles.cluster_profiles(
        wait_profiles.wait_profiles(Exports(spark, folder)["wait_stats"])
    )


def incident_cause_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most likely causes of each unhealthy server-hour."""
    exports = Exports(spark, folder)
    wait_stats = exports["wait_stats"]
    polls = exports["host_polls"]
    time_range = incident_causes.observed_window(wait_stats, polls)
    candidate_causes = incident_causes.get_hourly_candidate_causes(
        polls,
        exports["job_history"],
        exports["admin_log"],
        exports["slow_queries"],
        exports["log_lines"],
        *time_range,
    )
    return incident_causes.rank_causes(
        incident_causes.get_hourly_symptoms(wait_stats, polls, *time_range),
        candidate_causes,
    )
