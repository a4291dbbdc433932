"""Queries for replicas, log shipping and mirroring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import replication
from fleetlens.sources.exports import Exports


def replica_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state, queue sizes and lag of each secondary database replica."""
    exports = Exports(spark, folder)
    return replication.replica_status(
        exports["server_databases"], exports["fleet_servers"]
    )


def read_intent_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the databases that are readable secondaries."""
    exports = Exports(spark, folder)
    return replication.read_intent_databases(
        exports["server_databases"], exports["fleet_servers"]
    )


def log_shipping_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log shipping pairs and their restore lag."""
    return replication.log_shipping_status(Exports(spark, folder)["server_databases"])


def mirroring_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each mirrored database."""
    return replication.mirroring_status(Exports(spark, folder)["server_databases"])


def replication_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clusters of servers connected by replication."""
    exports = Exports(spark, folder)
    return replication.replication_clusters(
        exports["fleet_servers"], exports["server_databases"]
    )
